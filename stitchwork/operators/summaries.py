"""Mergeable aggregates that can be computed on partial data and combined later.

Sessions are aggregated incrementally by time bucket, micro-batch or day. Each aggregate has
fixed-size state and is associative and commutative, so the result does not depend on how rows
are grouped.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, expr, greatest, least, struct, when


class Aggregator(NamedTuple):
    """A per-row input value, its aggregate function, and a function to merge two partial results."""

    value: Column
    combine: Callable[[Column | str], Column]
    combine_two: Callable[[Column, Column], Column]


Aggregators = Mapping[str, Aggregator]


def max_agg(value: Column) -> Aggregator:
    return Aggregator(value, F.max, greatest)


def min_agg(value: Column) -> Aggregator:
    return Aggregator(value, F.min, least)


def sum_agg(value: Column) -> Aggregator:
    return Aggregator(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def row_count() -> Aggregator:
    return sum_agg(expr("1L"))


def bit_or_agg(value: Column) -> Aggregator:
    return Aggregator(value, bit_or, lambda a, b: coalesce(a.bitwiseOR(b), a, b))


def with_sort_key(value: Column, *order_by: Column | str) -> Column:
    """Wrap the value in a struct that sorts by ``order_by`` and exposes it as the ``value`` field."""
    return struct(*order_by, value.alias("value"))


def last_where_agg(
    condition: Column, value: Column, *order_by: Column | str
) -> Aggregator:
    """Aggregate to the last :func:`with_sort_key` struct among the rows matching the condition.

    Ties in ``order_by`` resolve to the greatest value, so the result never depends on row order.
    """
    return max_agg(when(condition, with_sort_key(value, *order_by)))


def build_partial_aggs(aggregators: Aggregators) -> list[Column]:
    """Build the expressions that compute partial aggregates from raw rows."""
    return [
        aggregator.combine(aggregator.value).alias(name)
        for name, aggregator in aggregators.items()
    ]


def build_merge_aggs(aggregators: Aggregators) -> list[Column]:
    """Build the expressions that merge previously computed partial aggregates."""
    return [
        aggregator.combine(name).alias(name) for name, aggregator in aggregators.items()
    ]

"""Merges rows by taking the last non-empty value of each column or field independently.

Zero, false, a single space and empty containers count as non-empty. Nested values are replaced
as a whole, not deep-merged.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    expr,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from stitchwork.functions import fields, text
from stitchwork.functions.times import from_utc_wall_time, to_local_time
from stitchwork.operators.sessions import END, START, SessionConfig, aggregate_sessions
from stitchwork.operators.summaries import (
    Aggregators,
    build_partial_aggs,
    max_agg,
    last_where_agg,
    row_count,
    with_sort_key,
)

EVENT_COUNT = "event_count"


def has_value(schema: StructType, name: str) -> Column:
    """Return whether a column's value is non-empty and therefore eligible for merging."""
    is_string = isinstance(schema[name].dataType, StringType)
    return (
        text.is_filled(text.named(name)) if is_string else isnotnull(text.named(name))
    )


class FixedSchemaMerge(ABC):
    """Base class for fixed-schema merges. Defines the aggregators and how to finalize them."""

    summaries: Aggregators

    @property
    def with_count(self) -> Aggregators:
        """The aggregators, preceded by an event count."""
        return {EVENT_COUNT: row_count(), **self.summaries}

    @abstractmethod
    def finish(self, aggregated_df: DataFrame) -> DataFrame:
        """Replace the intermediate aggregate columns with the merged values."""


class ColumnMerge(FixedSchemaMerge):
    """Merges columns, taking the last non-empty value as sorted by the ``order`` columns."""

    def __init__(self, schema: StructType, columns: Sequence[str], *order: str):
        self._slots = {name: f"_last_{index}" for index, name in enumerate(columns)}
        self.summaries: Aggregators = {
            agg_name: last_where_agg(has_value(schema, name), text.named(name), *order)
            for name, agg_name in self._slots.items()
        }
        self._values = {
            name: expr(f"{agg_name}.value") for name, agg_name in self._slots.items()
        }

    def summary_of(self, column: str) -> str:
        """Return the name of the aggregate that holds this column's value and sort key."""
        return self._slots[column]

    def finish(self, aggregated_df: DataFrame) -> DataFrame:
        return aggregated_df.withColumns(self._values).drop(*self.summaries)


class FieldMerge(FixedSchemaMerge):
    """Merges known top-level fields of a ``record`` column, using a fixed state schema."""

    def __init__(self, names: Sequence[str], rule: SessionConfig):
        self._rule = rule
        candidates = col("_candidates")
        self.summaries: Aggregators = {
            f"_last_{index}": max_agg(try_element_at(candidates, lit(name)))
            for index, name in enumerate(names)
        }
        values = array(*[f"{agg_name}.value" for agg_name in self.summaries])
        merged = map_from_arrays(lit(list(names)), values)
        self._record = map_filter(merged, lambda _, value: isnotnull(value))

    def prepare(self, records: DataFrame) -> DataFrame:
        """Add the ``_candidates`` column that the aggregators read from."""
        order = self._rule.time, self._rule.order
        candidates = transform_values(
            "record",
            lambda _, value: when(
                fields.is_non_empty(value), with_sort_key(value, *order)
            ),
        )
        return records.withColumn("_candidates", candidates)

    def finish(self, aggregated_df: DataFrame) -> DataFrame:
        return aggregated_df.withColumn("record", self._record).drop(*self.summaries)


def merge_columns(
    events: DataFrame, rule: SessionConfig, columns: Sequence[str]
) -> DataFrame:
    """Return one row per session with its bounds, event count and each column's merged value.

    The time column may be ``TIMESTAMP`` or ``TIMESTAMP_NTZ``; the bounds have the same type.
    """
    if isinstance(events.schema[rule.time].dataType, TimestampNTZType):
        utc_events = events.withColumn(rule.time, from_utc_wall_time(col(rule.time)))
        merged_df = merge_columns(utc_events, rule, columns)
        return merged_df.withColumns(
            {bound: to_local_time(col(bound)) for bound in (START, END)}
        )
    merge = ColumnMerge(events.schema, columns, rule.time, rule.order)
    return merge.finish(aggregate_sessions(events, rule, merge.with_count))


def merge_known_fields(
    records: DataFrame, rule: SessionConfig, names: Sequence[str]
) -> DataFrame:
    """Return one row per session with its bounds, event count and a ``record`` of the named fields."""
    merge = FieldMerge(names, rule)
    return merge.finish(
        aggregate_sessions(merge.prepare(records), rule, merge.with_count)
    )


class DynamicSchemaMerge:
    """Merges record columns whose field names are not known in advance.

    Records are exploded into one row per field, so a large session is still partially aggregated
    before the shuffle and holds one value per field name, regardless of its event count.

    :param records: the record columns to merge; the first must contain the key field in every row
    """

    _PER = ("_column", "field_name")

    def __init__(self, rule: SessionConfig, records: Sequence[str] = ("record",)):
        self._rule = rule
        self._records = list(records)
        value = col("value")
        self._summaries = {
            EVENT_COUNT: row_count(),
            "last": last_where_agg(
                fields.is_non_empty(value), value, rule.time, rule.order
            ),
        }

    def by_field(self, events: DataFrame) -> DataFrame:
        """Return one row per session and ``field_name``, with its value and sort key in ``last``."""
        rule = self._rule
        event_columns = rule.key, rule.time, rule.order
        records = posexplode(array(*self._records)).alias("_column", "_record")
        # Use explode_outer because an event with no fields still extends its session.
        entries_df = events.select(*event_columns, records).select(
            *event_columns,
            "_column",
            explode_outer("_record").alias("field_name", "value"),
        )
        return aggregate_sessions(entries_df, rule, self._summaries, self._PER)

    def by_session(self, events: DataFrame) -> DataFrame:
        """Return one row per session, to be passed to :meth:`finish`."""
        entry = when(isnotnull("field_name"), struct(*self._PER, *self._summaries))
        sessions = self.by_field(events).groupBy(self._rule.key, START)
        return sessions.agg(
            F.max(END).alias(END),
            F.max(EVENT_COUNT).alias(EVENT_COUNT),
            collect_list(entry).alias("_entries"),
        )

    def finish(self, sessions: DataFrame) -> DataFrame:
        """Rebuild the record columns. A field that was always empty is kept with a null value."""

        def build_record(position: int) -> Column:
            column_entries = F.filter(
                "_entries", lambda entry: entry["_column"] == position
            )
            pairs = transform(
                column_entries, lambda e: struct(e["field_name"], e["last"]["value"])
            )
            return map_from_entries(pairs)

        record_columns = {
            name: build_record(position) for position, name in enumerate(self._records)
        }
        return sessions.withColumns(record_columns).drop("_entries")


def merge_rows_by_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key with ``extra_aggs``, then each column's last non-empty value."""
    merge = ColumnMerge(df.schema, columns, *order)
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return merge.finish(
        df.groupBy(key).agg(*aggregates, *build_partial_aggs(merge.summaries))
    )


def compact_sessions(
    sessions: DataFrame, key: str, columns: Sequence[str], row_id: str | None = None
) -> DataFrame:
    """Merge the partial session rows of each key into one current row.

    :param row_id: tie-breaker column for rows with the same end time; only duplicate rows may
        share a value
    """
    bound_aggs = {"first_start": F.min(START), "last_end": F.max(END)}
    if row_id is None:
        return merge_rows_by_key(
            sessions, key, columns, [END], {**bound_aggs, "row_count": count("*")}
        )
    # Count separately to keep the wide rows out of the extra shuffle that a distinct count needs.
    counts_df = sessions.groupBy(key).agg(count_distinct(row_id).alias("row_count"))
    merged_df = merge_rows_by_key(sessions, key, columns, [END, row_id], bound_aggs)
    return merged_df.join(counts_df, key).select(
        key, *bound_aggs, "row_count", *columns
    )

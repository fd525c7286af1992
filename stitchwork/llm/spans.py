"""Position ranges within documents, stored in DataFrames with ``key`` and ``spans`` columns.

Each span is packed into one long, with its start in the high 32 bits and its exclusive stop in the
low 32 bits.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    flatten,
    shiftright,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, LongType

from stitchwork.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    find_run_offsets,
    to_list_array,
)
from stitchwork.llm.words import to_binary_array

SPAN_SCHEMA = "key long, spans array<long>"
_LOW_32_BITS = (1 << 32) - 1


class Spans(NamedTuple):
    """Spans as parallel arrays. An owner is a document key or a row index in the source batch."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Spans":
        packed, offsets = from_list_array(column)
        return cls(offsets_to_row_indices(offsets), packed >> 32, packed & _LOW_32_BITS)

    def united(self, num_rows: int) -> pa.ListArray:
        """Merge overlapping or adjacent spans and return a sorted list of spans per row."""
        starts = np.sort(self.owners << 32 | self.starts)
        stops = np.sort(self.owners << 32 | self.stops)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > stops[:-1]
        starts = starts[is_gap[:-1]]
        stops = stops[is_gap[1:]]
        offsets = np.searchsorted(starts >> 32, np.arange(num_rows + 1))
        return to_list_array(starts << 32 | stops & _LOW_32_BITS, offsets)

    def by_key(self) -> pa.RecordBatch:
        """Group and merge the spans by document key into a ``SPAN_SCHEMA`` batch."""
        keys, row_indices = np.unique(self.owners, return_inverse=True)
        return pa.record_batch(
            {"key": keys, "spans": self._replace(owners=row_indices).united(len(keys))}
        )

    def totals(self, num_rows: int) -> np.ndarray:
        """Return the total span length per row. The spans must be sorted by row."""
        totals = np.zeros(num_rows, np.int64)
        run_starts = find_run_offsets(self.owners)[:-1]
        totals[self.owners[run_starts]] = np.add.reduceat(
            self.stops - self.starts, run_starts
        )
        return totals


def _merge_span_lists(spans: pa.Array) -> pa.Array:
    return Spans.of(spans).united(len(spans))


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge spans into one row per key. Each group holds only a single document's spans."""
    collected_df = spans_df.groupBy("key").agg(
        flatten(collect_list("spans")).alias("spans")
    )
    return collected_df.withColumn(
        "spans", arrow_udf(_merge_span_lists, ArrayType(LongType()))("spans")
    )


def unpack_spans(spans: Column) -> Column:
    """Unpack spans into structs of ``start`` and ``stop``. Null becomes an empty array."""
    return transform(
        coalesce(spans, array()),
        lambda span: struct(
            shiftright(span, 32).alias("start"),
            span.bitwiseAND(_LOW_32_BITS).alias("stop"),
        ),
    )


def remove_spans(data: np.ndarray, offsets: np.ndarray, spans: Spans) -> pa.BinaryArray:
    """Remove spans from the texts. The spans must be sorted, disjoint byte ranges in ``data``."""
    boundaries = np.concatenate(
        [[0], np.column_stack([spans.starts, spans.stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return to_binary_array(
        data[keep_mask], offsets - sizes_to_offsets(spans.totals(len(offsets) - 1))
    )

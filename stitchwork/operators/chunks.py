"""Splits ordered rows into evenly sized chunks so that no window partition holds an entire key.

A running aggregate over a key is computed within each chunk, then combined with the aggregates of
the preceding chunks. Sampling only determines the chunk boundaries and does not affect results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    greatest,
    lit,
    try_element_at,
    unix_micros,
    when,
)

CHUNK_COLUMN = "_chunk"

_SAMPLES_PER_CHUNK = 20
_CHUNKS_PER_PARTITION = 4
_ROWS_PER_CHUNK = 1_000_000
_MAX_CHUNKS = 50_000


def compute_chunk_id(df: DataFrame, time_col: str, order_col: str) -> Column:
    """Return each row's chunk ID, which is non-decreasing in ``(time_col, order_col)``.

    Chunks are roughly equal in size, even when keys or timestamps are skewed.
    """
    num_rows = max(df.count(), 1)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = min(
        max(num_partitions * _CHUNKS_PER_PARTITION, num_rows // _ROWS_PER_CHUNK),
        _MAX_CHUNKS,
    )
    sort_key = array(unix_micros(time_col), col(order_col).cast("long"))
    sample_df = df.select(sort_key).sample(
        min(1.0, num_chunks * _SAMPLES_PER_CHUNK / num_rows), seed=0
    )
    sampled_keys = sorted(row[0] for row in sample_df.collect())
    boundaries = sampled_keys[_SAMPLES_PER_CHUNK::_SAMPLES_PER_CHUNK]
    if not boundaries:
        return lit(0)
    boundary_array = from_json(lit(str(boundaries)), "array<array<long>>")
    binary_search_steps = lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    )
    return aggregate(
        binary_search_steps,
        lit(0),
        lambda acc, step: when(
            try_element_at(boundary_array, acc + step) <= sort_key, acc + step
        ).otherwise(acc),
    )


def add_preceding_max(
    df: DataFrame,
    value_col: str,
    output_col: str,
    time_col: str,
    order_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` over the group's preceding rows, or null.

    ``(time_col, order_col)`` must be unique within each ``by`` group. If ``by`` is empty, all rows
    form one group.
    """
    chunk_keys = [*by, CHUNK_COLUMN]
    chunked_df = df.withColumn(CHUNK_COLUMN, compute_chunk_id(df, time_col, order_col))
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_chunks = (
        Window.partitionBy(*by).orderBy(CHUNK_COLUMN).rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy(time_col, order_col)
        .rowsBetween(*preceding_frame)
    )
    chunk_max_df = chunked_df.groupBy(chunk_keys).agg(
        F.max(value_col).alias(output_col)
    )
    prefix_max_df = chunk_max_df.withColumn(
        output_col, F.max(output_col).over(preceding_chunks)
    )
    joined_df = chunked_df.join(prefix_max_df.hint("merge"), chunk_keys)
    return joined_df.withColumn(
        output_col, greatest(output_col, F.max(value_col).over(preceding_rows))
    )

"""Batch and streaming readers that use an explicit schema instead of schema inference."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    lit,
    map_from_arrays,
    pmod,
    reverse,
    shiftleft,
    shiftright,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stitchwork.sources.folders import Location

MESSAGE_SCHEMA = (
    "seq bigint, message_id bigint, event_time timestamp, arrival_time timestamp, "
    "ordering_key string, attributes map<string,string>, payload binary"
)
REQUIRED_COLUMNS = ("seq", "event_time", "payload")

MAX_SETTINGS_ROWS = 100_000
_ROW_GROUP_BYTES = 128 << 20
_PARTITION_BITS = 16


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any of the columns is missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"the input has no column named {', '.join(missing)}")
    return df


def repartition_small_input(
    df: DataFrame, source: Location, bytes_per_task: int
) -> DataFrame:
    """Repartition by the first column if the input has too few splits to use every core.

    Each Parquet row group is read by a single task, so expensive per-row work on a few files would
    run almost serially. Inputs with enough files or row groups are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, total_bytes = source.usage()
    num_partitions = min(num_cores, total_bytes // bytes_per_task)
    if num_partitions < 2 * max(num_files, total_bytes // _ROW_GROUP_BYTES, 1):
        return df
    return df.repartition(num_partitions, df.columns[0])


def stream_files(
    source: Location,
    schema: StructType | str,
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stream a directory or a single file, processing each file once, oldest first.

    Unless the options set a limit, a backlog is one micro-batch, so its files may overlap in time.
    """
    reader = (
        source.spark.readStream.format(file_format)
        .schema(schema)
        .options(**(options or {}))
    )
    # The file source only accepts a single file if its path is a glob pattern.
    return reader.load(re.sub(r"\.parquet$", ".{parquet}", source.path))


def resolve_message_schema(
    source: Location,
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> StructType:
    """Return the message schema, restricted to the columns present in the files at ``source``.

    A declared column missing from the files would silently read as null, so missing required
    columns raise an error and missing optional ones are omitted. An empty directory is assumed to
    have the full schema.
    """
    declared_schema = StructType.fromDDL(MESSAGE_SCHEMA)
    if not source.names():
        return declared_schema
    source_df = source.spark.read.load(source.path, file_format, **(options or {}))
    require_columns(source_df, REQUIRED_COLUMNS)
    return StructType(
        [field for field in declared_schema if field.name in source_df.columns]
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages, which have no arrival time.

    The offset breaks ties between equal timestamps, and duplicate header keys keep their last
    value. A ``polled_at`` column is preserved, since it lets a restarted run skip records that the
    previous run already read.
    """
    attributes = lit(None).cast("map<string,string>")
    if "headers" in kafka_df.columns:
        headers = reverse(col("headers"))
        header_keys = array_distinct(headers["key"])
        header_values = transform(
            header_keys,
            lambda key: headers[array_position(headers["key"], key) - 1]["value"],
        )
        attributes = map_from_arrays(header_keys, header_values.cast("array<string>"))
    return kafka_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("seq"),
        col("timestamp").alias("event_time"),
        col("key").cast("string").alias("ordering_key"),
        attributes.alias("attributes"),
        col("value").alias("payload"),
        col("partition").alias("source_partition"),
        col("offset").alias("source_offset"),
        *[name for name in kafka_df.columns if name == "polled_at"],
    )


def decode_kafka_position(seq: Column) -> tuple[Column, Column]:
    """Decode a ``seq`` from :func:`from_kafka` into ``source_partition`` and ``source_offset``."""
    partition = (
        pmod(seq, lit(1 << _PARTITION_BITS)).cast("int").alias("source_partition")
    )
    return partition, shiftright(seq, _PARTITION_BITS).alias("source_offset")


def collect_settings(settings_df: DataFrame) -> list[Row]:
    """Collect a manually maintained settings table, raising if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = settings_df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"a settings table may have {MAX_SETTINGS_ROWS} rows at most")
    return rows


def create_settings_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from in-memory settings, for use in joins."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

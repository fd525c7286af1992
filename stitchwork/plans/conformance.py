"""Jobs that cast loosely typed values to column types. Values that cannot be cast become null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stitchwork.operators import records
from stitchwork.operators.conform import (
    RecordConformer,
    ProcessingTimestamp,
    nullify_blanks,
)
from stitchwork.plans.dataset import (
    EVENT_VALUE_COLUMNS,
    QUOTE_COLUMNS,
    QUOTE_JOB,
    Dataset,
    flatten_quotes,
)
from stitchwork.sources.folders import create_run_dir
from stitchwork.sources.tables import AppendTable


def _conform_messages(spark: SparkSession, data_dir: str, columns: str) -> DataFrame:
    conformer = RecordConformer(
        StructType.fromDDL(f"seq bigint, {columns}"), {"seq": col("seq")}
    )
    return conformer(
        records.records(Dataset(spark, data_dir).messages(), conformer.fields)
    )


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank and null-like strings in the events with null."""
    columns = "quote_id", *EVENT_VALUE_COLUMNS
    events = Dataset(spark, data_dir).read("quote_events")
    return nullify_blanks(events, columns).select("seq", *columns)


def conform_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's integer fields to 64-bit integers without losing precision."""
    return _conform_messages(
        spark, data_dir, "age bigint, requestNumber bigint, installments bigint"
    )


def conform_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's score and discount rate to doubles, and its premium to an exact decimal."""
    return _conform_messages(
        spark, data_dir, "score double, discountRate double, premium decimal(38,9)"
    )


def conform_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's boolean fields from booleans, numbers, or English or Spanish words."""
    return _conform_messages(spark, data_dir, "accepted boolean, paperless boolean")


def conform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's dates from year-first or day-first formats, with or without a time."""
    return _conform_messages(
        spark, data_dir, "birthDate date, coverStart date, createdAt date"
    )


def conform_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's time fields as timestamps, applying their UTC offsets."""
    return _conform_messages(spark, data_dir, "createdAt timestamp, localAt timestamp")


def conform_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's time fields as local ``timestamp_ntz`` values, dropping UTC offsets."""
    return _conform_messages(
        spark, data_dir, "createdAt timestamp_ntz, localAt timestamp_ntz"
    )


def conform_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast values of any JSON type to strings or UTF-8 bytes. Times of day are not validated."""
    columns = "product string, documentNumber string, callTime string, token binary"
    return _conform_messages(spark, data_dir, columns)


def conform_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's holder object to a struct and its tags to an array."""
    return _conform_messages(
        spark, data_dir, "holder struct<email:string,city:string>, tags array<string>"
    )


def conform_to_table(
    spark: SparkSession, data_dir: str, stamp: ProcessingTimestamp = QUOTE_JOB.stamp
) -> DataFrame:
    """Conform each keyed record to a target table's schema, without merging or encrypting it.

    The rows contain plaintext PII, so they are returned but not written.
    """
    target = AppendTable(create_run_dir(spark, "conform"))
    target.create(StructType.fromDDL(f"seq bigint, quoteId string, {QUOTE_COLUMNS}"))
    conformer = RecordConformer(target.schema(), {"seq": col("seq")}, stamp)
    keyed_records = records.parse_keyed_records(
        Dataset(spark, data_dir).messages(), conformer.fields
    )
    return flatten_quotes(conformer(keyed_records))

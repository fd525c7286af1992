"""Data quality reports on producer payloads and how well they conform to the target schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from stitchwork.functions.render import to_canonical_json
from stitchwork.operators import field_reports
from stitchwork.operators.merge import merge_columns
from stitchwork.operators.protect import EncryptionPolicy
from stitchwork.operators.records import parse_keyed_records
from stitchwork.operators.sessions import START
from stitchwork.plans.dataset import (
    COLUMN_ENCRYPTION_POLICY,
    EVENT_SESSION_CONFIG,
    EVENT_VALUE_COLUMNS,
    MEDIUM_COST_BYTES_PER_TASK,
    Dataset,
)
from stitchwork.sources.folders import create_run_dir
from stitchwork.sources.landing import JSON_WRITE_OPTIONS


def unknown_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields missing from each target schema, with frequency and first-seen time."""
    data = Dataset(spark, data_dir)
    return field_reports.find_unknown_fields(
        parse_keyed_records(data.messages()), data.catalogue()
    )


def conversion_failures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values lost to type conversion failures, per target column."""
    data = Dataset(spark, data_dir)
    catalogue = data.catalogue()
    keyed_df = parse_keyed_records(data.messages(), catalogue.field_names())
    return field_reports.count_conversion_failures(keyed_df, catalogue)


def repair_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that text repairs alter in valid messages, to decide whether to skip repairs."""
    return field_reports.count_repair_corruptions(Dataset(spark, data_dir).messages())


def field_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: fields and JSON types per day, to detect added, removed or retyped fields."""
    return field_reports.compute_field_drift(
        parse_keyed_records(Dataset(spark, data_dir).messages())
    )


def suggest_target_columns(
    spark: SparkSession, data_dir: str, target_name: str = "quotes"
) -> DataFrame:
    """Infer a column type for each payload field missing from the target, for schema evolution."""
    data = Dataset(spark, data_dir)
    known_fields = data.catalogue().field_names(target_name)
    return field_reports.infer_column_types(
        parse_keyed_records(data.messages()), known_fields
    )


def audit_rows_as_json(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
) -> DataFrame:
    """Write a JSON Lines audit trail of each session after encryption and before type conversion."""
    events = Dataset(spark, data_dir).keyed_events(MEDIUM_COST_BYTES_PER_TASK)
    sessions = protection.encrypt_columns(
        merge_columns(events, EVENT_SESSION_CONFIG, EVENT_VALUE_COLUMNS)
    )
    struct_df = sessions.select(
        "quote_id", START, struct("quote_id", *EVENT_VALUE_COLUMNS).alias("row")
    )
    row_json = to_canonical_json(col("row"), struct_df.schema["row"].dataType)
    audit_df = struct_df.select("quote_id", START, row_json.alias("audit_json"))
    output_path = create_run_dir(spark, "audit-trail").path
    audit_df.write.options(**JSON_WRITE_OPTIONS).json(output_path)
    return (
        spark.read.schema(audit_df.schema)
        .options(**JSON_WRITE_OPTIONS)
        .json(output_path)
    )

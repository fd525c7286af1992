"""Jobs that expose each stage of decoding raw payloads into keyed records as its own table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stitchwork.functions import fields
from stitchwork.operators import conform, records
from stitchwork.operators.field_reports import project_to_targets
from stitchwork.operators.upkeep import replay_rejects
from stitchwork.plans.dataset import (
    HIGH_COST_BYTES_PER_TASK,
    MEDIUM_COST_BYTES_PER_TASK,
    Dataset,
)
from stitchwork.sources.folders import create_run_dir
from stitchwork.sources.tables import AppendTable, SnapshotTable


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload to text and report its encoding: plain, base64 or undecodable."""
    messages = Dataset(spark, data_dir).read(
        "quote_messages", MEDIUM_COST_BYTES_PER_TASK
    )
    return records.decode(messages).select("seq", "encoding", "payload_text")


def repair_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair non-JSON null literals, line feeds and trailing commas in each decodable payload."""
    messages = Dataset(spark, data_dir).read(
        "quote_messages", MEDIUM_COST_BYTES_PER_TASK
    )
    return records.repair(records.filter_decodable(messages)).select(
        "seq", "repaired_text", "changed"
    )


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each JSON object message into one row per top-level field, with its type and text."""
    parsed = records.parse_messages(Dataset(spark, data_dir).messages())
    return records.explode_fields(parsed, "seq").select(
        "seq",
        "field_name",
        fields.json_type(col("value")).alias("json_type"),
        fields.to_text(col("value")).alias("value_text"),
    )


def unwrap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize records received as bytes, text or key-record pairs to canonical JSON."""
    parsed = records.parse_decoded_records(
        Dataset(spark, data_dir).read("handover_records", HIGH_COST_BYTES_PER_TASK)
    )
    return parsed.select(
        "record_id",
        "form",
        "status",
        col("key").alias("quote_id"),
        fields.record_json(col("record")).alias("record_json"),
    )


def key_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key of each record that has one, and report whether it is valid."""
    keyed_records = records.classify_keys(Dataset(spark, data_dir).messages())
    return keyed_records.selectExpr(
        "seq", "event_time", "key AS quote_id", "key_status"
    )


def project_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record onto the fields of each target schema, before any type conversion."""
    dataset = Dataset(spark, data_dir)
    return project_to_targets(records.records(dataset.messages()), dataset.catalogue())


def blank_json_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every null in the JSON documents with "", for consumers that do not accept nulls."""
    documents = Dataset(spark, data_dir).read(
        "quote_documents", HIGH_COST_BYTES_PER_TASK
    )
    cleaned = documents.withColumn("clean_json", conform.blank_json_nulls(col("body")))
    return cleaned.selectExpr(
        "document_id", "clean_json IS NOT NULL AS is_valid", "clean_json"
    )


def rejected_records(
    spark: SparkSession, data_dir: str, with_payloads: bool = False
) -> DataFrame:
    """Write every message rejected before the merge to a dead-letter table, with the reason."""
    classified = records.classify(Dataset(spark, data_dir).messages(), ())
    rejects = records.get_rejected_messages(classified, with_payloads)
    table = AppendTable(create_run_dir(spark, "rejects")).create(rejects.schema)
    table.append(rejects, "rejects")
    return table.read()


def replay_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry undecodable messages with tolerant decoding, and return the outcome for each."""
    run_dir = create_run_dir(spark, "replay-rejects")
    quarantine = SnapshotTable(run_dir / "quarantine", keep=1)
    recovered = AppendTable(run_dir / "recovered")
    classified = records.classify(Dataset(spark, data_dir).messages(), ())
    quarantine.replace(records.get_rejected_messages(classified, with_payloads=True))
    replay_rejects(quarantine, recovered)
    recovered_df = recovered.read().selectExpr(
        "seq", "event_time", "'recovered' AS outcome", "key AS quote_id"
    )
    rejected_df = (
        quarantine.read()
        .filter("retried")
        .selectExpr("seq", "event_time", "reason", "NULL")
    )
    return recovered_df.union(rejected_df)

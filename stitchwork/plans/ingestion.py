"""Streaming jobs that ingest, filter, encrypt and monitor messages without merging them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stitchwork.functions import fields
from stitchwork.functions.times import utc_date
from stitchwork.operators import records
from stitchwork.operators.protect import EncryptionPolicy
from stitchwork.operators.sessions import SessionConfig
from stitchwork.plans.dataset import (
    COLUMN_ENCRYPTION_POLICY,
    HIGH_COST_BYTES_PER_TASK,
    EVENT_SESSION_CONFIG,
    FIELD_ENCRYPTION_POLICY,
    Dataset,
)
from stitchwork.sources.folders import create_run_dir
from stitchwork.sources.inputs import resolve_message_schema, stream_files
from stitchwork.sources.tables import AppendTable, UpsertTable
from stitchwork.streaming.deliveries import DeliveryDeduplicator, start_health_metrics
from stitchwork.streaming.queries import write_stream_to_parquet, start_routing

_PAYLOAD_BYTES = "CAST(length(payload) AS BIGINT) AS payload_bytes"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw message to an archive partitioned by UTC date, for later backfills.

    Returns the archived rows, with sizes and hashes in place of payloads and attributes.
    """
    source = Dataset(spark, data_dir).location("quote_messages")
    messages = stream_files(source, resolve_message_schema(source))
    run_dir = create_run_dir(spark, "archive")
    dated_df = messages.withColumn("event_date", utc_date("event_time"))
    archive_df = write_stream_to_parquet(
        dated_df, run_dir / "messages", run_dir / "checkpoint", ["event_date"]
    )
    return archive_df.selectExpr(
        *(
            "seq",
            "message_id",
            "event_time",
            "arrival_time",
            "ordering_key",
            "event_date",
        ),
        _PAYLOAD_BYTES,
        "sha2(payload, 256) AS payload_sha256",
        "greatest(size(attributes), 0) AS attribute_count",
    )


def read_messages_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the message stream into records, preserving each message's attributes."""
    messages = Dataset(spark, data_dir).stream(
        "quote_messages", HIGH_COST_BYTES_PER_TASK
    )
    parsed_df = records.records(messages).withColumn(
        "channel", col("attributes")["channel"]
    )
    decoded_df = records.attributes_as_record(parsed_df).select(
        "seq",
        "event_time",
        fields.to_text(col("record")[records.DEFAULT_KEY_FIELD]).alias("quote_id"),
        "channel",
        fields.record_json(col("record")).alias("record_json"),
        fields.record_json(col("attributes")).alias("attributes_json"),
    )
    run_dir = create_run_dir(spark, "decoded")
    return write_stream_to_parquet(
        decoded_df, run_dir / "records", run_dir / "checkpoint"
    )


def encrypted_event_archive(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = FIELD_ENCRYPTION_POLICY,
) -> DataFrame:
    """Encrypt keyed records on ingestion and write them to an archive partitioned by UTC date.

    Empty values are converted to null before encryption, so sessions can later be merged from the
    archive without the encryption key.
    """
    messages = Dataset(spark, data_dir).stream(
        "quote_messages", HIGH_COST_BYTES_PER_TASK
    )
    keyed_df = records.parse_keyed_records(messages, secrets=protection.secrets)
    normalized_df = keyed_df.withColumn(
        "record", fields.nullify_empty_values(col("record"))
    )
    events = protection.encrypt_records(normalized_df).select(
        "seq",
        "event_time",
        col("key").alias("quote_id"),
        fields.record_json(col("record")).alias("record_json"),
        utc_date("event_time").alias("event_date"),
    )
    run_dir = create_run_dir(spark, "encrypted-archive")
    return write_stream_to_parquet(
        events, run_dir / "events", run_dir / "checkpoint", ["event_date"]
    ).drop("event_date")


def drop_redeliveries(
    spark: SparkSession, data_dir: str, rule: SessionConfig = EVENT_SESSION_CONFIG
) -> DataFrame:
    """Deduplicate messages, keeping the first delivery so each is counted once downstream."""
    run_dir = create_run_dir(spark, "first-deliveries")
    table = AppendTable(run_dir / "messages")
    columns = "message_id", "ordering_key", "attributes", "payload"
    with Dataset(spark, data_dir).replay("quote_messages", *columns) as replay:
        DeliveryDeduplicator(
            replay.stream(), rule, table, run_dir / "checkpoint"
        ).catch_up(replay)
    return table.read().selectExpr(
        "message_id", "event_time", "seq", "arrival_time", _PAYLOAD_BYTES
    )


def producer_health_stream(
    spark: SparkSession, data_dir: str, rule: SessionConfig = EVENT_SESSION_CONFIG
) -> DataFrame:
    """Maintain hourly counts of repaired, rejected and late messages per channel, to detect a
    broken producer release or an outage."""
    run_dir = create_run_dir(spark, "health")
    metrics_table = UpsertTable(run_dir / "metrics", ["arrival_hour", "channel"])
    with Dataset(spark, data_dir).replay(
        "quote_messages", "attributes", "payload"
    ) as replay:
        query = start_health_metrics(
            replay.stream(), rule, metrics_table, run_dir / "checkpoint", 0
        )
        try:
            replay.feed(query)
        finally:
            query.stop()
    return metrics_table.read()


def bound_lateness(
    spark: SparkSession, data_dir: str, rule: SessionConfig = EVENT_SESSION_CONFIG
) -> DataFrame:
    """Route events within the allowed lateness to an accepted table, the rest to a dropped table.

    Returns the delay and status of the events in both tables.
    """
    events = Dataset(spark, data_dir).stream("quote_events").filter(rule.has_key())
    classified_df = events.withColumns(
        {"delay_us": rule.delay(), "status": rule.timeliness()}
    )
    run_dir = create_run_dir(spark, "lateness")
    accepted_table = AppendTable(run_dir / "accepted")
    dropped_table = AppendTable(run_dir / "dropped")
    routes = {
        accepted_table: lambda df: df.filter("status != 'dropped'"),
        dropped_table: lambda df: df.filter("status = 'dropped'"),
    }
    start_routing(classified_df, routes, run_dir / "checkpoint").awaitTermination()
    return (
        accepted_table.read()
        .union(dropped_table.read())
        .select("seq", "quote_id", "delay_us", "status")
    )


def route_cipher_failures(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
    charset: str = "iso-8859-1",
) -> DataFrame:
    """Encrypt the event stream using a legacy charset and quarantine rows it cannot encode.

    These rows neither fail the stream nor leak plaintext: the quarantine table stores only ``seq``
    and the names of the failed columns.
    """
    legacy_policy = replace(
        protection, cipher=replace(protection.cipher, charset=charset)
    )
    events = Dataset(spark, data_dir).stream("quote_events", HIGH_COST_BYTES_PER_TASK)
    checked_df = events.withColumn(
        "failed_columns", legacy_policy.unencodable_columns(events)
    )
    run_dir = create_run_dir(spark, "legacy-cipher")
    encrypted_table = AppendTable(run_dir / "encrypted")
    quarantine_table = AppendTable(run_dir / "quarantine")
    routes = {
        encrypted_table: lambda df: legacy_policy.encrypt_columns(
            df.filter("failed_columns IS NULL")
        ),
        quarantine_table: lambda df: df.select("seq", "failed_columns").dropna(),
    }
    start_routing(checked_df, routes, run_dir / "checkpoint").awaitTermination()
    encrypted_df = encrypted_table.read().withColumn("status", lit("encrypted"))
    rejected_df = quarantine_table.read().withColumn("status", lit("rejected"))
    combined_df = encrypted_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select("seq", "status", "failed_columns", *protection.names)

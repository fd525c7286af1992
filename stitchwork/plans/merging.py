"""Batch and streaming jobs that sessionize events and merge each session's events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from stitchwork.functions import fields
from stitchwork.operators import records, session_reports
from stitchwork.operators.merge import ColumnMerge, DynamicSchemaMerge, merge_columns
from stitchwork.operators.sessions import END, START, SessionConfig, aggregate_sessions
from stitchwork.operators.summaries import row_count
from stitchwork.plans.dataset import (
    EVENT_SESSION_CONFIG,
    EVENT_VALUE_COLUMNS,
    MEDIUM_COST_BYTES_PER_TASK,
    QUOTE_JOB,
    Dataset,
)
from stitchwork.sources.folders import create_run_dir
from stitchwork.sources.tables import AppendTable
from stitchwork.streaming.prompt import LowLatencySessionStream
from stitchwork.streaming.queries import Checkpoint
from stitchwork.streaming.sessions import build_event_session_stream

_BOUNDS = "quote_id string, session_start timestamp, session_end timestamp"


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every keyed event with its session bounds and its position in the session."""
    events = (
        Dataset(spark, data_dir).keyed_events().select("seq", "quote_id", "event_time")
    )
    numbered_df = session_reports.number_events(events, EVENT_SESSION_CONFIG)
    return numbered_df.select(*events.columns, START, END, "event_number")


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, bounds and event count of each session the main stream should have written.

    The result has no payload values, so it is safe to share when checking a target for missing
    sessions.
    """
    config = QUOTE_JOB.rule
    keyed_df = records.parse_keyed_records(
        Dataset(spark, data_dir).messages().filter(config.in_time()), ()
    )
    sessions = aggregate_sessions(keyed_df, config, {"event_count": row_count()})
    return sessions.withColumnRenamed(config.key, "quote_id")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's key, bounds, event counts, and first and last event name."""
    events = Dataset(spark, data_dir).keyed_events()
    return session_reports.describe_sessions(events, EVENT_SESSION_CONFIG, "event_name")


def merge_last_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with the last non-empty raw value of every column."""
    return merge_columns(
        Dataset(spark, data_dir).keyed_events(MEDIUM_COST_BYTES_PER_TASK),
        EVENT_SESSION_CONFIG,
        EVENT_VALUE_COLUMNS,
    )


def merge_dynamic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged value of every field in a session's messages, one row per session and field."""
    keyed_df = records.parse_keyed_records(Dataset(spark, data_dir).messages())
    value = col("last.value")
    return (
        DynamicSchemaMerge(QUOTE_JOB.rule)
        .by_field(keyed_df)
        .select(
            col("key").alias("quote_id"),
            START,
            "field_name",
            fields.json_type(value).alias("json_type"),
            fields.to_text(value).alias("value_text"),
        )
    )


def user_event_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 21_600
) -> DataFrame:
    """Sessionize site events by user and return each session's last event type and purchase value."""
    config = SessionConfig("user_id", gap_seconds, time="ts", order="event_id")
    events = (
        Dataset(spark, data_dir)
        .read("events", MEDIUM_COST_BYTES_PER_TASK)
        .dropna(subset=["user_id", "ts"])
    )
    columns = {
        "last_event_type": col("event_type"),
        "last_purchase_value": when(col("event_type") == "purchase", col("value")),
    }
    return merge_columns(events.withColumns(columns), config, list(columns))


def running_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged record as of each event, to trace where the final values came from."""
    events = Dataset(spark, data_dir).keyed_events()
    output_columns = "product", "age", "premium", "accepted"
    return session_reports.compute_running_merge(
        events, EVENT_SESSION_CONFIG, output_columns, EVENT_VALUE_COLUMNS
    )


def emit_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events and append each session once it has closed.

    Sessions still open at the end of the input are not emitted; they are saved for the next run.
    """
    columns = "product", "premium", "accepted"
    run_dir = create_run_dir(spark, "closed-sessions")
    schema = f"{_BOUNDS}, event_count bigint, product string, premium string, accepted string"
    table = AppendTable(run_dir / "sessions").create(StructType.fromDDL(schema))
    with Dataset(spark, data_dir).replay(
        "quote_events", "quote_id", *columns
    ) as replay:
        checkpoint = run_dir / "checkpoint"
        stream = build_event_session_stream(
            replay.stream(), EVENT_SESSION_CONFIG, columns, checkpoint, table.append
        )
        stream.catch_up(replay)
    return table.read()


def late_partial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events, append each session as soon as it ends, and append accepted late events
    as delta rows that contain only new data. This trades row completeness for lower latency.
    """
    columns = "product", "premium"
    run_dir = create_run_dir(spark, "prompt-sessions")
    schema = (
        f"last_seq bigint, {_BOUNDS}, fired_at timestamp, event_count bigint, product string, "
        "premium string"
    )
    table = AppendTable(run_dir / "firings").create(StructType.fromDDL(schema))
    with Dataset(spark, data_dir).replay(
        "quote_events", "quote_id", *columns
    ) as replay:
        events = replay.stream()
        merge = ColumnMerge(
            events.schema,
            columns,
            EVENT_SESSION_CONFIG.time,
            EVENT_SESSION_CONFIG.order,
        )
        checkpoint = Checkpoint(run_dir / "checkpoint")
        LowLatencySessionStream(
            events, EVENT_SESSION_CONFIG, merge, checkpoint, table.append
        ).run_to_end(replay)
    return table.read()

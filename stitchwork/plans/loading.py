"""Jobs that load session tables and keep them up to date."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, lit, map_from_arrays
from pyspark.sql.types import StructType

from stitchwork.functions.text import named
from stitchwork.functions.times import utc_date
from stitchwork.operators.conform import ColumnConformer, ProcessingTimestamp
from stitchwork.operators.fan_out import REJECTION_SCHEMA, load_targets
from stitchwork.operators.merge import compact_sessions, merge_columns
from stitchwork.operators.protect import EncryptionPolicy
from stitchwork.operators.session_job import SessionJob
from stitchwork.operators.sessions import END, START
from stitchwork.operators.upkeep import (
    DailySessionTable,
    create_current_rows_table,
    reconcile_late_events,
)
from stitchwork.plans.dataset import (
    COLUMN_ENCRYPTION_POLICY,
    EVENT_SESSION_CONFIG,
    QUOTE_JOB,
    SAMPLE_CLOCK,
    STORED_VALUE_COLUMNS,
    Dataset,
)
from stitchwork.sources.folders import Location, create_run_dir, create_scratch_dir
from stitchwork.sources.inputs import create_settings_df
from stitchwork.sources.tables import AppendTable, SnapshotTable, UpsertTable
from stitchwork.streaming.sessions import build_event_session_stream
from stitchwork.streaming.stateful import BatchSink


def _stream_stored_rows(
    data: Dataset,
    schema: StructType,
    protection: EncryptionPolicy,
    checkpoint: Location,
    sink: BatchSink,
) -> None:
    """Sessionize the event stream and write encrypted rows matching ``schema`` to ``sink``."""
    conformer = ColumnConformer(
        schema, ProcessingTimestamp("process_datetime", clock=SAMPLE_CLOCK)
    )
    protection.check_target(schema)

    def write_batch(sessions: DataFrame, commit_id: str) -> None:
        sink(conformer(protection.encrypt_columns(sessions)), commit_id)

    with data.replay("quote_events", "quote_id", *STORED_VALUE_COLUMNS) as replay:
        stream = build_event_session_stream(
            replay.stream(),
            EVENT_SESSION_CONFIG,
            STORED_VALUE_COLUMNS,
            checkpoint,
            write_batch,
        )
        stream.run_to_end(replay)


def append_to_table(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
) -> DataFrame:
    """Append typed, encrypted sessions from the event stream to a copy of the stored table."""
    data = Dataset(spark, data_dir)
    run_dir = create_run_dir(spark, "append")
    history_df = data.read("stored_quotes")
    table = AppendTable(run_dir / "quotes").create(history_df.schema)
    table.append(history_df, "history")
    _stream_stored_rows(
        data, table.schema(), protection, run_dir / "checkpoint", table.append
    )
    return table.read()


def merge_partial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only table's partial rows into one row per quote."""
    table = SnapshotTable(create_run_dir(spark, "compacted"))
    table.replace(Dataset(spark, data_dir).current_quotes())
    return table.read()


def upsert_current_quotes(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
) -> DataFrame:
    """Maintain one current row per quote by upserting each streamed session as it closes."""
    data = Dataset(spark, data_dir)
    run_dir = create_run_dir(spark, "upsert")
    seed_df = data.current_quotes()
    table = create_current_rows_table(
        run_dir / "quotes", "quote_id", STORED_VALUE_COLUMNS
    ).create(seed_df.schema)
    table.upsert(seed_df, "seed")

    def upsert_batch(sessions: DataFrame, commit_id: str) -> None:
        table.upsert(
            compact_sessions(sessions, "quote_id", STORED_VALUE_COLUMNS), commit_id
        )

    schema = data.read("stored_quotes").schema
    _stream_stored_rows(data, schema, protection, run_dir / "checkpoint", upsert_batch)
    table.compact()
    return table.read()


def incremental_daily_sessions(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
) -> DataFrame:
    """Build the session table incrementally, one batch per arrival date, merging sessions that
    span midnight or are extended by late events."""
    config = EVENT_SESSION_CONFIG
    columns = ("product", "age", "premium", "accepted", "email")
    events = Dataset(spark, data_dir).keyed_events()
    events = events.select(
        config.key, config.time, config.order, config.arrival, *columns
    )
    table = DailySessionTable(
        create_run_dir(spark, "daily"), events, config, columns, protection
    )
    # Partition the events by day in one pass so that each load reads only its own partition.
    with create_scratch_dir(spark, "days") as staging_dir:
        dated_df = events.withColumn("day", utc_date(config.arrival))
        dated_df.write.parquet(staging_dir.location.path, partitionBy="day")
        for partition in staging_dir.location.names():
            day = date.fromisoformat(partition.removeprefix("day="))
            table.load(
                day,
                spark.read.schema(events.schema).parquet(
                    (staging_dir.location / partition).path
                ),
            )
    return table.read()


def repair_late_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events the stream dropped as too late into its table and return the change log."""
    events = Dataset(spark, data_dir).keyed_events()
    run_dir = create_run_dir(spark, "repair")
    columns = "product", "premium", "accepted"
    streamed_df = merge_columns(
        events.filter(EVENT_SESSION_CONFIG.in_time()), EVENT_SESSION_CONFIG, columns
    )
    table = UpsertTable(run_dir / "sessions", ["quote_id", START]).create(
        streamed_df.schema
    )
    table.upsert(streamed_df, "stream")
    changes_df = reconcile_late_events(
        table, AppendTable(run_dir / "changes"), events, EVENT_SESSION_CONFIG, columns
    )
    return changes_df.select(
        "quote_id", START, END, "change_kind", "event_count", *columns
    )


def fan_out_to_targets(
    spark: SparkSession, data_dir: str, job: SessionJob = QUOTE_JOB
) -> DataFrame:
    """Load every catalogue target from a single merge and count non-null values per column."""
    data = Dataset(spark, data_dir)
    catalogue = data.catalogue()
    tables = load_targets(
        job, data.messages(), catalogue, create_run_dir(spark, "fan-out")
    )
    report_schema = (
        "target_name string, field_name string, row_count bigint, filled_count bigint"
    )
    reports = [create_settings_df(spark, [], report_schema)]
    for target_name, schema in catalogue.schemas().items():
        target_df = tables[target_name].read()
        non_null_counts = array(*[count(named(name)) for name in target_df.columns])
        counts_df = target_df.agg(
            count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        exploded_counts = explode(map_from_arrays(lit(schema.names), "filled"))
        reports.append(
            counts_df.select(
                lit(target_name).alias("target_name"),
                "row_count",
                exploded_counts.alias("field_name", "filled_count"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def quarantine_refused_rows(
    spark: SparkSession, data_dir: str, job: SessionJob = QUOTE_JOB
) -> DataFrame:
    """Load every target, quarantine rows missing a required value, and return those rows."""
    data = Dataset(spark, data_dir)
    run_dir = create_run_dir(spark, "refusals")
    quarantine_table = AppendTable(run_dir / "refused").create(REJECTION_SCHEMA)
    load_targets(
        job, data.messages(), data.catalogue(), run_dir / "targets", quarantine_table
    )
    return quarantine_table.read().selectExpr(
        "target_name", "key AS quote_id", START, "missing_fields"
    )

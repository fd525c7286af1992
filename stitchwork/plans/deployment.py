"""Deployment scenarios for the main job: cutover, alternative ciphers and targets, and auditing."""

import uuid
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stitchwork.functions.cipher import TextCipher
from stitchwork.functions.gcm import GcmCipher
from stitchwork.operators.added_columns import fill_added_columns
from stitchwork.operators.session_job import SessionJob
from stitchwork.operators.sessions import END, START
from stitchwork.plans.dataset import (
    QUOTE_COLUMNS,
    QUOTE_JOB,
    Dataset,
    flatten_quotes,
    build_session_schema,
)
from stitchwork.plans.drills import FaultInjectingTarget
from stitchwork.plans.quote_sessions import (
    quote_sessions_backfill,
    quote_sessions_stream,
)
from stitchwork.sources.folders import create_run_dir
from stitchwork.sources.tables import (
    AppendTable,
    CatalogTable,
    JsonLinesTable,
    UpsertTable,
)
from stitchwork.streaming.sessions import Backfill, build_message_session_stream

# Both keys are dummy values for the sample tables.
SAMPLE_GCM = GcmCipher(b"abcdefghijklmnopqrstuvwxyz012345", b"0011223344556677")

_FIRST_COLUMNS = "email string, premium decimal(38,9)"


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    job: SessionJob = QUOTE_JOB,
    switch_at: datetime = datetime(2024, 4, 7, tzinfo=UTC),
) -> DataFrame:
    """Backfill the history in one batch, then continue its open sessions in the stream.

    A session that spans the cutover produces one row. ``written_by`` records which run wrote it.
    """
    dataset = Dataset(spark, data_dir)
    run_dir = create_run_dir(spark, "go-live")
    schema = build_session_schema(
        f"{QUOTE_COLUMNS}, event_count bigint, written_by string"
    )
    target = AppendTable(run_dir / "target").create(schema)
    backfill = Backfill(dataset.messages(), switch_at, {"written_by": "batch"})
    streaming_job = replace(job, constants={"written_by": "stream"})
    with dataset.replay("quote_messages", "payload", since=switch_at) as replay:
        stream = build_message_session_stream(
            streaming_job, replay.stream(), target, run_dir / "run", history=backfill
        )
        stream.run_to_end(replay)
    return flatten_quotes(target.read())


def backfill_added_columns(
    spark: SparkSession, data_dir: str, job: SessionJob = QUOTE_JOB
) -> DataFrame:
    """Add four columns to the session table and backfill existing rows from archived messages."""
    messages = Dataset(spark, data_dir).messages()
    schema = build_session_schema(_FIRST_COLUMNS)
    table = UpsertTable(
        create_run_dir(spark, "added-columns"), [job.key_field, START]
    ).create(schema)
    table.upsert(
        job.session_rows(messages.filter(job.rule.in_time()), schema), "stream"
    )
    added_columns = StructType.fromDDL(
        "campaign string, installments bigint, discountRate double, paternalLastName string"
    )
    table.add_columns(added_columns)
    encryption_policy = replace(
        job.protection, names=[*job.protection.names, "paternalLastName"]
    )
    fill_added_columns(
        replace(job, protection=encryption_policy), messages, table, added_columns.names
    )
    return table.read()


def quote_sessions_legacy_charset(
    spark: SparkSession,
    data_dir: str,
    job: SessionJob = QUOTE_JOB,
    charset: str = "iso-8859-1",
) -> DataFrame:
    """Stream sessions for consumers that decrypt to a single-byte charset.

    Fields that cannot be encoded in the charset become null and are listed in ``withheld_fields``.
    """
    encryption_policy = replace(
        job.protection, cipher=replace(job.protection.cipher, charset=charset)
    )
    columns_ddl = f"{QUOTE_COLUMNS}, withheld_fields string"
    return quote_sessions_stream(
        spark, data_dir, replace(job, protection=encryption_policy), columns_ddl
    )


def quote_sessions_custom_cipher(
    spark: SparkSession,
    data_dir: str,
    job: SessionJob = QUOTE_JOB,
    cipher: TextCipher = SAMPLE_GCM,
) -> DataFrame:
    """Backfill the session table with a custom cipher, and decrypt ``names`` with it on read."""
    custom_cipher_job = replace(job, protection=replace(job.protection, cipher=cipher))
    return quote_sessions_backfill(spark, data_dir, custom_cipher_job).select(
        job.key_field,
        START,
        END,
        *job.protection.names,
        *("holder_email", "holder_city", "tags_json", "premium"),
        cipher.decrypt(col("names")).alias("names_decrypted"),
    )


def quote_sessions_with_audit(
    spark: SparkSession, data_dir: str, job: SessionJob = QUOTE_JOB
) -> DataFrame:
    """Stream sessions with an audit log of encrypted records, and flag those loaded to the target."""
    run_dir = create_run_dir(spark, "audit")
    target = AppendTable(run_dir / "target").create(build_session_schema())
    audit_log = JsonLinesTable(run_dir / "trail")
    with Dataset(spark, data_dir).replay("quote_messages", "payload") as replay:
        stream = build_message_session_stream(
            job, replay.stream(), target, run_dir / "checkpoint", audit=audit_log
        )
        stream.run_to_end(replay)
    join_keys = [job.key_field, START]
    loaded_df = target.read().selectExpr(
        *join_keys, "true AS loaded", "email", "premium", "birthDate"
    )
    audit_df = (
        audit_log.read()
        .withColumnRenamed("key", job.key_field)
        .join(loaded_df, join_keys, "left")
    )
    return audit_df.fillna(False, "loaded")


def stream_to_catalog_table(
    spark: SparkSession,
    data_dir: str,
    job: SessionJob = QUOTE_JOB,
    widen_at: datetime = datetime(2024, 4, 6, tzinfo=UTC),
) -> DataFrame:
    """Stream sessions to a new catalog table, exercising schema evolution and crash recovery."""
    run_dir = create_run_dir(spark, "catalog")
    table_name = f"quote_sessions_{uuid.uuid4().hex}"
    schema = build_session_schema(f"session_date date, {_FIRST_COLUMNS}")
    target = FaultInjectingTarget(
        CatalogTable(spark, table_name).create(schema, run_dir / "table")
    )
    with Dataset(spark, data_dir).replay(
        "quote_messages", "payload", pauses=[widen_at]
    ) as replay:
        stream = build_message_session_stream(
            job, replay.stream(), target, run_dir / "run", follow_schema=True
        )
        with target.surviving(), stream.running(every_seconds=0) as query:
            replay.feed(query)
            spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMNS (campaign string, birthDate date)"
            )
            target.crash_next = True
            replay.feed(query)
        stream.run_to_end(replay)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name).select(*schema.names, "campaign", "birthDate")

"""Configures, validates and runs the session job from command-line arguments.

All arguments are validated before any message is read. The encryption key is never passed as an
argument, so it does not appear in process lists or logs.
"""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stitchwork.functions.cipher import Cipher
from stitchwork.operators.conform import ProcessingTimestamp
from stitchwork.operators.protect import EncryptionPolicy
from stitchwork.operators.records import DEFAULT_KEY_FIELD
from stitchwork.operators.session_job import SessionJob
from stitchwork.operators.sessions import DEFAULT_GAP_SECONDS
from stitchwork.sources.folders import Location
from stitchwork.sources.inputs import (
    REQUIRED_COLUMNS,
    from_kafka,
    resolve_message_schema,
    require_columns,
    stream_files,
)
from stitchwork.sources.tables import AppendTable, CatalogTable, JsonLinesTable, Target
from stitchwork.streaming.sessions import (
    build_message_session_stream,
    start_side_outputs,
)
from stitchwork.streaming.stateful import IdlePolicy, resume_after_drain, request_drain

log = logging.getLogger(__name__)

# These formats are read with the declared message schema. Other sources provide their own schema.
_FILE_FORMATS = ("parquet", "orc")


def _parse_names(text: str) -> tuple[str, ...]:
    if "," in text:
        raise argparse.ArgumentTypeError("separate names by |, not by commas")
    return tuple(name.strip() for name in text.split("|") if name.strip())


def _parse_option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--source", required=True, help="path of the messages, or a Kafka topic")
    add("--source-format", default="parquet", help="any source that Spark can read")
    add(
        "--source-option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--target", help="folder of the target table")
    target_group.add_argument(
        "--target-table", help="name of the target table in Spark's catalog"
    )
    add("--create", metavar="DDL", help="columns with which to create a missing target")
    secret_group = parser.add_mutually_exclusive_group(required=True)
    secret_group.add_argument(
        "--secret-file", help='file that holds {"key": ..., "iv": ...}'
    )
    secret_group.add_argument(
        "--secret-env", help="environment variable that holds the same"
    )
    add(
        "--protected",
        type=_parse_names,
        required=True,
        metavar="A|B",
        help="fields to encrypt",
    )
    add(
        "--allow-unmatched",
        action="store_true",
        help="let protected names match no column",
    )
    add(
        "--charset", default="utf-8", help="charset of the secret and of the clear text"
    )
    add(
        "--clear-arrays",
        action="store_true",
        help="do not encrypt scalars in unnamed arrays",
    )
    add("--key-field", default=DEFAULT_KEY_FIELD)
    add("--gap", type=int, default=DEFAULT_GAP_SECONDS, metavar="SECONDS")
    add(
        "--no-repairs",
        action="store_true",
        help="parse payloads exactly as they were sent",
    )
    add("--untyped", action="store_true", help="write each session as one JSON object")
    add(
        "--attributes",
        type=_parse_names,
        metavar="A|B",
        help="merge attributes; these get columns",
    )
    add(
        "--zone",
        default=ProcessingTimestamp.zone,
        help="time zone of the processing stamp",
    )
    add(
        "--clock",
        type=_parse_timestamp,
        help="fixed processing time, for repeatable runs",
    )


def add_commands(subparsers) -> None:
    """Register the ``stream``, ``backfill`` and ``drain`` subcommands."""
    stream = subparsers.add_parser(
        "stream", help="append sessions to a table as they close"
    )
    stream.set_defaults(action=_run_stream)
    _add_job_arguments(stream)
    add = stream.add_argument
    add("--checkpoint", required=True, help="folder for progress and open sessions")
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running and polling"
    )
    mode_group.add_argument(
        "--drain", action="store_true", help="write open sessions once caught up"
    )
    add(
        "--idle",
        type=float,
        metavar="SECONDS",
        help="close sessions after this much silence",
    )
    add("--after-run", metavar="CHECKPOINT", help="skip what this drained run has read")
    add(
        "--follow-schema",
        action="store_true",
        help="pick up columns added to the target",
    )
    add(
        "--whole-sessions",
        action="store_true",
        help="without arrival times, never split one",
    )
    add(
        "--audit-trail",
        metavar="FOLDER",
        help="where to keep each encrypted record as JSON",
    )
    add(
        "--side-tables",
        metavar="FOLDER",
        help="where to list rejected and late messages",
    )
    add(
        "--keep-payloads",
        action="store_true",
        help="keep clear payloads in the side tables",
    )

    backfill = subparsers.add_parser(
        "backfill", help="load archived messages in one batch"
    )
    backfill.set_defaults(action=_run_backfill)
    _add_job_arguments(backfill)
    backfill.add_argument(
        "--name", required=True, help="a load of this name is made only once"
    )

    drain = subparsers.add_parser(
        "drain", help="ask a running stream to write open sessions and end"
    )
    drain.set_defaults(action=_request_drain)
    drain.add_argument("--checkpoint", required=True)


def _job(spark: SparkSession, options: argparse.Namespace) -> SessionJob:
    if not options.protected:
        raise ValueError("name at least one protected field")
    if options.secret_file:
        secret = Location(spark, options.secret_file).read_text()
    elif (secret := os.environ.get(options.secret_env)) is None:
        raise ValueError(
            "the environment variable that should hold the secret is not set"
        )
    cipher = Cipher.from_secret(secret, options.charset)
    job = SessionJob(
        EncryptionPolicy(cipher, options.protected, arrays=not options.clear_arrays),
        options.key_field,
        options.gap,
        ProcessingTimestamp(zone=ZoneInfo(options.zone).key, clock=options.clock),
        repairs=not options.no_repairs,
        untyped=options.untyped,
        attributes=options.attributes,
    )
    log.info("launching %s", job)
    return job


def _build_target(
    spark: SparkSession, options: argparse.Namespace, job: SessionJob
) -> Target:
    if options.target_table:
        target = CatalogTable(spark, options.target_table)
    else:
        target = AppendTable(Location(spark, options.target))
    if job.untyped:
        declared_schema = options.create and StructType.fromDDL(options.create)
        return target.create(declared_schema or job.untyped_schema())
    if options.create:
        _validate_protected_fields(
            job, StructType.fromDDL(options.create), options.allow_unmatched
        )
        target.create(StructType.fromDDL(options.create))
    _validate_protected_fields(job, target.schema(), options.allow_unmatched)
    return target


def _validate_protected_fields(
    job: SessionJob, schema: StructType, allow_unmatched: bool
) -> None:
    """Validate protected fields against the schema, since a typo would leave one unencrypted."""
    job.protection.check_target(schema)
    if not allow_unmatched and (unmatched := job.protection.unmatched(schema)):
        raise ValueError(
            f"protected names match no column: {', '.join(unmatched)}; see --allow-unmatched"
        )


def _messages(
    spark: SparkSession, options: argparse.Namespace, streaming: bool
) -> DataFrame:
    source_format = options.source_format
    read_options = dict(options.source_option)
    reader = spark.readStream if streaming else spark.read
    if source_format == "kafka":
        read_options = {
            "subscribe": options.source,
            "includeHeaders": "true",
            **read_options,
        }
        return from_kafka(reader.load(format=source_format, **read_options))
    if source_format not in _FILE_FORMATS:
        return require_columns(
            reader.load(options.source, source_format, **read_options), REQUIRED_COLUMNS
        )
    source = Location(spark, options.source)
    schema = resolve_message_schema(source, source_format, read_options)
    if streaming:
        return stream_files(source, schema, source_format, read_options)
    return reader.load(source.path, source_format, schema, **read_options)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.idle is not None and options.every is None:
        raise ValueError("--idle needs a job that keeps running, so it needs --every")
    job = _job(spark, options)
    target = _build_target(spark, options, job)
    checkpoint = Location(spark, options.checkpoint)
    messages_df = _messages(spark, options, streaming=True)
    unread_df = messages_df
    if options.after_run:
        unread_df = resume_after_drain(
            messages_df, Location(spark, options.after_run), checkpoint
        )
    idle_policy = None if options.idle is None else IdlePolicy(options.idle)
    side_dir = options.side_tables and Location(spark, options.side_tables)
    session_stream = build_message_session_stream(
        job,
        unread_df,
        target,
        checkpoint,
        options.follow_schema,
        idle_policy,
        late=side_dir and AppendTable(side_dir / "late"),
        with_payloads=options.keep_payloads,
        whole_sessions=options.whole_sessions,
        audit=options.audit_trail
        and JsonLinesTable(Location(spark, options.audit_trail)),
    )

    def start_side_query(trigger_seconds: float | None) -> StreamingQuery:
        tables = AppendTable(side_dir / "rejected"), session_stream.late
        settings = options.keep_payloads, trigger_seconds, target.schema()
        # The side tables have their own checkpoint, so a restart does not write duplicates.
        return start_side_outputs(
            job, messages_df, *tables, side_dir / "checkpoint", *settings
        )

    side_query = start_side_query(options.every) if options.side_tables else None
    try:
        if options.every is not None:
            session_stream.follow(options.every)
        elif options.drain:
            session_stream.run_to_end()
        else:
            session_stream.catch_up()
    finally:
        if side_query:
            side_query.stop()
    if side_query:
        start_side_query(None).awaitTermination()


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _job(spark, options)
    target = _build_target(spark, options, job)
    if target.has(options.name):
        log.warning("the load %s has been made already", options.name)
        return
    messages_df = _messages(spark, options, streaming=False)
    target.append(job.session_rows(messages_df, target.schema()), options.name)


def _request_drain(spark: SparkSession, options: argparse.Namespace) -> None:
    request_drain(Location(spark, options.checkpoint))


def launch(spark: SparkSession, argv: Sequence[str]) -> None:
    """Parse ``argv`` and run ``stream``, ``backfill`` or ``drain`` in an existing Spark session."""
    parser = argparse.ArgumentParser(prog="stitchwork")
    add_commands(parser.add_subparsers(required=True))
    options = parser.parse_args(argv)
    options.action(spark, options)

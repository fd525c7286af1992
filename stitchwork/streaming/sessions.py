"""Run the session job as a stream that writes to a target table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from stitchwork.operators import records
from stitchwork.operators.merge import ColumnMerge, FieldMerge
from stitchwork.operators.session_job import AUDIT_SCHEMA, SessionJob
from stitchwork.operators.sessions import END, SessionConfig, aggregate_sessions
from stitchwork.sources.folders import Location, Scratch, create_scratch_dir
from stitchwork.sources.inputs import REQUIRED_COLUMNS, require_columns, stream_files
from stitchwork.sources.tables import AppendTable, Target
from stitchwork.streaming import progress
from stitchwork.streaming.open_fields import BUCKETS, OpenFieldSessions
from stitchwork.streaming.progress import TOO_LATE, Position, StreamProgress
from stitchwork.streaming.queries import Checkpoint, start_routing
from stitchwork.streaming.stateful import (
    BatchSink,
    IdlePolicy,
    LatenessPolicy,
    WatermarkedStream,
)
from stitchwork.streaming.windowed import WindowedSessionStream


@dataclass(frozen=True)
class Backfill:
    """Archived messages to backfill.

    Messages that arrived before ``until`` are loaded in one batch, regardless of lateness.

    :param constants: constant values for the backfilled rows, overriding the job's constants
    """

    messages: DataFrame
    until: datetime
    constants: Mapping[str, object] = field(default_factory=dict)


def _run_backfill(
    job: SessionJob,
    history: Backfill,
    merge: FieldMerge,
    target: Target,
    checkpoint: Checkpoint,
) -> DataFrame:
    """Append the sessions that no on-time message can extend, and save the open sessions and the
    stream position. Return the open sessions as a stream. Only the first call runs the backfill.
    """
    rule, schema = job.rule, target.schema()
    cutoff_micros = TimestampType().toInternal(history.until)
    commit_name = checkpoint.commit_name("history")
    archived = history.messages.filter(col(rule.arrival) < history.until)
    valid_records = job.usable_records(archived, job.fields_for(schema), schema)
    sessions = aggregate_sessions(merge.prepare(valid_records), rule, merge.with_count)
    if progress.read_inherited_progress(checkpoint.location).position is None:
        with create_scratch_dir(sessions.sparkSession, "history") as scratch_dir:
            materialized = scratch_dir.store(sessions)
            is_closed = unix_micros(END) <= cutoff_micros - rule.arrival_limit
            finalize = replace(
                job, constants={**job.constants, **history.constants}
            ).finisher(schema)
            target.append(
                finalize(merge.finish(materialized.filter(is_closed))), commit_name
            )
            if not checkpoint.open_rows.exists():
                staging = Scratch(checkpoint.location, "_draft")
                materialized.filter(~is_closed).write.parquet(staging.location.path)
                checkpoint.query.make()
                staging.publish(checkpoint.open_rows)
            max_event_time = materialized.agg(
                F.max(unix_micros(END)) - rule.gap
            ).first()[0]
        progress.save_progress(
            checkpoint.location,
            StreamProgress(Position(cutoff_micros - 1, 2**63 - 1), max_event_time),
        )
    checkpoint.open_rows.make()
    return stream_files(checkpoint.open_rows, sessions.schema)


def _create_append_sink(
    job: SessionJob, target: Target, follow_schema: bool, audit: AppendTable | None
) -> BatchSink:
    """Create a sink that appends merged sessions, validating the target before input is read."""
    initial_schema = target.schema()
    get_conformer = lru_cache(maxsize=1)(job.target_rows)
    get_conformer(initial_schema)

    def append_sessions(sessions: DataFrame, commit_name: str) -> None:
        conform = get_conformer(target.schema() if follow_schema else initial_schema)
        encrypted = job.encrypt(sessions)
        if not audit:
            target.append(conform(encrypted), commit_name)
            return
        encrypted.persist()
        try:
            audit.append(job.audit_rows(encrypted), commit_name)
            target.append(conform(encrypted), commit_name)
        finally:
            encrypted.unpersist()

    if audit:
        audit.create(AUDIT_SCHEMA)
    return append_sessions


def build_message_session_stream(
    job: SessionJob,
    messages: DataFrame,
    target: Target,
    checkpoint: Location,
    follow_schema: bool = False,
    idle: IdlePolicy | None = None,
    *,
    late: AppendTable | None = None,
    with_payloads: bool = False,
    whole_sessions: bool = False,
    audit: AppendTable | None = None,
    history: Backfill | None = None,
) -> WatermarkedStream:
    """Build an unstarted stream that sessionizes messages and appends each session exactly once.

    Messages with an ``arrival_time`` should be in arrival order, and those past the arrival limit
    are left to :func:`start_side_outputs`. For any source, a message more than that limit behind
    the max event time of earlier micro-batches is written to the ``late`` table.

    :param follow_schema: re-read the target schema before every append. Open sessions then keep
        all their fields, so a new column is populated even from messages that predate it.
    :param idle: policy for closing sessions while the source is idle
    :param whole_sessions: hold each session until no late message can extend it. Otherwise,
        without arrival times, sessions are written one gap earlier and a late message may produce
        a second, overlapping row.
    :param audit: table that stores every session after encryption, regardless of its key
    :param history: backfill to load first; the stream continues its open sessions
    """
    require_columns(messages, REQUIRED_COLUMNS)
    rule = job.rule
    schema = target.schema()
    sink = _create_append_sink(job, target, follow_schema, audit)
    has_open_fields = bool(follow_schema or audit or job.has_open_fields)
    if history and has_open_fields:
        raise ValueError(
            "only sessions of a fixed set of fields can be handed over from a history"
        )
    field_names = None if follow_schema or audit else job.fields_for(schema)
    state_settings = {
        "key_field": job.key_field,
        "gap_seconds": job.gap_seconds,
        "fields": field_names,
        "protected": [sorted(job.protection.names), job.protection.arrays],
        "attributes": job.attributes is not None,
        "heartbeats": idle is not None,
        "history": history is not None,
        **({"buckets": BUCKETS} if has_open_fields else {}),
    }
    run_checkpoint = Checkpoint(checkpoint, state_settings)
    merge = None if has_open_fields else FieldMerge(field_names, rule)
    initial_sessions = (
        _run_backfill(job, history, merge, target, run_checkpoint) if history else None
    )

    messages = progress.track_position(progress.filter_unread(messages, checkpoint))
    if rule.arrival in messages.columns:
        messages = messages.filter(~rule.in_time().eqNullSafe(False))
        whole_sessions = True
    watermark_delay = rule.arrival_limit if whole_sessions else rule.lateness
    lateness = LatenessPolicy(watermark_delay, late, with_payloads, idle)
    valid_records = job.usable_records(
        messages, field_names, schema, any_key=audit is not None
    )
    if has_open_fields:
        return OpenFieldSessions(
            valid_records, rule, job.record_columns, lateness, run_checkpoint, sink
        )

    def write_sessions(sessions: DataFrame, commit_name: str) -> None:
        sink(merge.finish(sessions), commit_name)

    prepared = merge.prepare(valid_records)
    return WindowedSessionStream(
        prepared,
        rule,
        merge.with_count,
        lateness,
        run_checkpoint,
        write_sessions,
        initial_sessions,
    )


def build_event_session_stream(
    events: DataFrame,
    rule: SessionConfig,
    columns: Sequence[str],
    checkpoint: Location,
    sink: BatchSink,
) -> WatermarkedStream:
    """Build an unstarted stream that merges ``columns`` of arrival-ordered events per session."""
    merge = ColumnMerge(events.schema, columns, rule.time, rule.order)
    return WindowedSessionStream(
        events.filter(rule.has_key() & rule.in_time()),
        rule,
        merge.with_count,
        LatenessPolicy(rule.arrival_limit),
        Checkpoint(
            checkpoint, {"key": rule.key, "gap": rule.gap_seconds, "columns": columns}
        ),
        lambda sessions, commit_name: sink(merge.finish(sessions), commit_name),
    )


def start_side_outputs(
    job: SessionJob,
    messages: DataFrame,
    quarantine: AppendTable,
    late: AppendTable,
    checkpoint: Location,
    with_payloads: bool = False,
    every_seconds: float | None = None,
    schema: StructType | None = None,
) -> StreamingQuery:
    """Start a query that routes rejected messages to ``quarantine`` and late ones to ``late``.

    :param with_payloads: include payloads, which contain plaintext PII
    :param schema: the target schema, needed if its key column is not a string
    """
    is_late = (
        ~job.rule.in_time() if job.rule.arrival in messages.columns else lit(False)
    )
    reason = coalesce("reason", when(is_late, TOO_LATE))
    classified = job.classify(messages, (), schema).withColumn("reason", reason)
    rejected = records.get_rejected_messages(classified, with_payloads)
    routes = {
        quarantine: lambda df: df.filter(col("reason") != TOO_LATE),
        late: lambda df: df.filter(col("reason") == TOO_LATE),
    }
    return start_routing(rejected, routes, checkpoint, every_seconds, cache=True)

"""Tests that stream output is unaffected by micro-batch boundaries, restarts, crashes and drains."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from stitchwork.operators.merge import ColumnMerge
from stitchwork.plans.dataset import (
    EVENT_SESSION_CONFIG,
    QUOTE_JOB,
    Dataset,
    build_session_schema,
)
from stitchwork.sources.inputs import MESSAGE_SCHEMA, stream_files
from stitchwork.sources.replay import Replay, await_all_input
from stitchwork.sources.tables import AppendTable, UpsertTable
from stitchwork.streaming import deliveries
from stitchwork.streaming.prompt import LowLatencySessionStream
from stitchwork.streaming.queries import Checkpoint
from stitchwork.streaming.sessions import (
    build_event_session_stream,
    build_message_session_stream,
)
from stitchwork.streaming.stateful import (
    IdlePolicy,
    resume_after_drain,
    read_position,
    request_drain,
)
from tests.helpers import (
    BASE_TIME,
    make_arrow_table,
    assert_rows,
    time_at,
    collect_rows,
)
from tests.model import event_jobs
from tests.model.tables import in_time

MICROSECOND = 1e-6
PARAMETRIZE_ENGINES = pytest.mark.parametrize(
    "follow_schema", [False, True], ids=["known", "open fields"]
)


class MessageInputDirectory:
    """An input directory to which tests write synthetic messages, one file at a time."""

    def __init__(self, location):
        self.location, self.count = location, 0
        location.make()

    def deliver(self, *messages):
        """Write (key, event time[, arrival delay]) tuples to one file. Times are in seconds."""
        rows = []
        for key, seconds, *delay in messages:
            self.count += 1
            timestamps = {
                "event_time": time_at(seconds),
                "arrival_time": time_at(seconds + sum(delay)),
            }
            payload = json.dumps({"quoteId": key}).encode()
            rows.append(
                {"seq": self.count, "message_id": 0, "payload": payload, **timestamps}
            )
        temp_path = Path(self.location.path) / "_draft"
        pq.write_table(make_arrow_table(rows, MESSAGE_SCHEMA), temp_path)
        temp_path.rename(temp_path.with_name(f"{self.count}.parquet"))

    def stream(self):
        return stream_files(self.location, MESSAGE_SCHEMA)


class CrashingTable(AppendTable):
    crash = False

    def append(self, df, commit):
        super().append(df, commit)
        if self.crash and not self.read([commit]).isEmpty():
            self.crash = False
            raise RuntimeError("crashed after writing rows")


@pytest.fixture
def inbox(folder):
    return MessageInputDirectory(folder / "inbox")


@pytest.fixture
def target(folder):
    return CrashingTable(folder / "target").create(
        build_session_schema("event_count bigint")
    )


def session(key, first_event_seconds, last_event_seconds, event_count):
    return (
        key,
        time_at(first_event_seconds),
        time_at(last_event_seconds + 300),
        event_count,
    )


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def fine_grained_replay(spark, tables):
    """Return a replay whose intervals split each burst of events across micro-batches."""
    return Replay(
        Dataset(spark, tables.folder).read("quote_events"), timedelta(seconds=1100)
    )


def test_replay_emits_one_micro_batch_per_interval_in_order(spark, odd, folder):
    batches = []
    with Replay(
        Dataset(spark, odd.folder).read("quote_events"), timedelta(days=1)
    ) as replay:
        writer = replay.stream().select("arrival_time", "seq").writeStream
        writer = writer.foreachBatch(
            lambda df, _: batches.append(sorted(collect_rows(df)))
        )
        query = writer.start(checkpointLocation=folder.path)
        replay.feed(query)
        query.stop()
    assert (
        len(batches)
        == len({row["arrival_time"].date() for row in odd["quote_events"]})
        > 2
    )
    assert sum(batches, []) == sorted(
        (r["arrival_time"], r["seq"]) for r in odd["quote_events"]
    )
    assert not replay.inbox.exists()


def test_closed_sessions_are_independent_of_batch_boundaries(spark, dense, folder):
    actual = []
    with fine_grained_replay(spark, dense) as replay:
        build_event_session_stream(
            replay.stream(),
            EVENT_SESSION_CONFIG,
            ["product", "premium", "accepted"],
            folder,
            lambda df, _: actual.extend(collect_rows(df)),
        ).catch_up(replay)
    assert_rows(actual, event_jobs.emit_closed_sessions(dense))


def test_pane_firings_are_independent_of_batch_boundaries(spark, dense, folder):
    actual, value_columns = [], ["product", "premium"]
    metadata_columns = [
        "last_seq",
        "quote_id",
        "session_start",
        "session_end",
        "fired_at",
        "event_count",
    ]
    with fine_grained_replay(spark, dense) as replay:
        events_df = replay.stream()
        LowLatencySessionStream(
            events_df,
            EVENT_SESSION_CONFIG,
            ColumnMerge(events_df.schema, value_columns, "event_time", "seq"),
            Checkpoint(folder),
            lambda df, _: actual.extend(
                collect_rows(df.select(metadata_columns + value_columns))
            ),
        ).run_to_end(replay)
    assert_rows(actual, event_jobs.late_partial_rows(dense))


@PARAMETRIZE_ENGINES
def test_session_closes_at_exact_microsecond_and_recovers_from_crash(
    inbox, target, folder, follow_schema
):
    def build_stream():
        return build_message_session_stream(
            QUOTE_JOB, inbox.stream(), target, folder / "run", follow_schema
        )

    inbox.deliver(("a", 0.0005), ("b", 720.0005))
    build_stream().catch_up()
    assert_rows(target.read(), [])

    inbox.deliver(("b", 720.0005 + MICROSECOND))
    target.crash = True
    with pytest.raises(StreamingQueryException, match="crashed after writing"):
        build_stream().catch_up()
    with pytest.raises(ValueError, match="resume it before draining"):
        build_stream().drain()
    build_stream().catch_up()
    assert_rows(target.read(), [session("a", 0.0005, 0.0005, 1)])
    assert_rows(build_stream().open_rows().select("key", "event_count"), [("b", 2)])

    build_stream().run_to_end()
    build_stream().run_to_end()
    assert_rows(target.read().select("quoteId", "event_count"), [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="was drained"):
        build_stream().catch_up()


@PARAMETRIZE_ENGINES
def test_watermark_detects_late_messages_without_arrival_time(
    inbox, target, folder, follow_schema
):
    messages_df = inbox.stream().drop("arrival_time")
    steps = [
        ([("a", 1000), ("a", 1100)], []),
        ([("z", 1450)], []),
        ([("a", 1050)], []),
        ([("z", 1600)], [session("a", 1000, 1100, 3)]),
        ([("a", 1090), ("a", 1300)], []),
        ([("end", 9000)], [session("a", 1300, 1300, 1), session("z", 1450, 1600, 2)]),
    ]
    expected = []
    stream = build_message_session_stream(
        QUOTE_JOB, messages_df, target, folder / "run", follow_schema
    )
    with stream.running(every_seconds=0) as query:
        for messages, emitted_sessions in steps:
            inbox.deliver(*messages)
            await_all_input(query)
            expected += emitted_sessions
            assert_rows(target.read(), expected)
    assert_rows(
        stream.late.read().select("event_time", "reason"), [(time_at(1090), "too_late")]
    )


@PARAMETRIZE_ENGINES
def test_files_with_overlapping_time_ranges_do_not_lose_messages(
    inbox, target, folder, follow_schema
):
    overlapping_messages = [
        ("b", 4580),
        ("c", 4580 - MICROSECOND),
        ("c", 10),
        ("c", 10),
    ]
    for messages in [("a", 0), ("z", 5000)], overlapping_messages:
        inbox.deliver(*messages)
        time.sleep(0.01)
    rate_limited_df = stream_files(
        inbox.location, MESSAGE_SCHEMA, options={"maxFilesPerTrigger": 1}
    )
    stream = build_message_session_stream(
        QUOTE_JOB, rate_limited_df, target, folder / "run", follow_schema
    )
    stream.run_to_end()
    assert_rows(
        target.read().select("quoteId", "event_count"), [("a", 1), ("b", 1), ("z", 1)]
    )
    assert_rows(stream.late.read().select("seq"), [(4,), (5,), (6,)])


@PARAMETRIZE_ENGINES
def test_sessions_are_exact_for_pre_epoch_and_far_future_timestamps(
    inbox, target, folder, follow_schema
):
    expected = []
    stream = build_message_session_stream(
        QUOTE_JOB, inbox.stream(), target, folder / "run", follow_schema
    )
    with stream.running(every_seconds=0) as query:
        for year in 1969, 1970, 2300:
            start = (datetime(year, 1, 1, tzinfo=UTC) - BASE_TIME).total_seconds() - 100
            inbox.deliver(("a", start), ("a", start + 299), ("a", start + 599))
            expected += [
                session("a", start, start + 299, 2),
                session("a", *[start + 599] * 2, 1),
            ]
            await_all_input(query)
    stream.drain()
    assert_rows(target.read(), expected)


@PARAMETRIZE_ENGINES
def test_drain_writes_only_open_sessions_and_deletes_state(
    inbox, target, folder, follow_schema
):
    inbox.deliver(("closed-key", 0), ("open-key", 900))
    stream = build_message_session_stream(
        QUOTE_JOB, inbox.stream(), target, folder / "run", follow_schema
    )
    stream.run_to_end()
    drained_df = target.read([stream.checkpoint.commit_name("drain")])
    assert_rows(drained_df, [session("open-key", 900, 900, 1)])
    assert target.read().count() == 2 and "state" not in stream.checkpoint.query.names()
    checkpoint_files = [
        path for path in Path(folder.path, "run").rglob("*") if path.is_file()
    ]
    assert not any(b"-key" in path.read_bytes() for path in checkpoint_files)


def test_source_position_is_saved_with_each_micro_batch(inbox, target, folder):
    inbox.deliver(("a", 0))
    first_stream = build_message_session_stream(
        QUOTE_JOB, inbox.stream(), target, folder / "first"
    )
    with first_stream.running() as query:
        query.awaitTermination()
        assert read_position(folder / "first").seq == 1
    build_message_session_stream(
        QUOTE_JOB, inbox.stream(), target, folder / "first"
    ).drain()
    remaining_df = resume_after_drain(
        inbox.stream(), folder / "first", folder / "second"
    )
    build_message_session_stream(
        QUOTE_JOB, remaining_df, target, folder / "second"
    ).run_to_end()
    assert_rows(target.read(), [session("a", 0, 0, 1)])


@PARAMETRIZE_ENGINES
def test_idle_timeout_closes_only_expired_sessions(
    inbox, target, folder, follow_schema
):
    inbox.deliver(("a", 0), ("b", 600))
    idle_policy = IdlePolicy(1, advance_seconds=400)
    stream = build_message_session_stream(
        QUOTE_JOB, inbox.stream(), target, folder / "run", follow_schema, idle_policy
    )
    stream.follow(every_seconds=0, until_idle=True)
    assert_rows(target.read(), [session("a", 0, 0, 1)])

    inbox.deliver(("b", 800, 210))
    stream.run_to_end()
    assert_rows(target.read(), [session("a", 0, 0, 1), session("b", 600, 800, 2)])


def test_idle_timeout_does_not_drop_messages_from_lagging_source(inbox, target, folder):
    inbox.deliver(("a", 0))
    idle_policy = IdlePolicy(0.1)
    stream = build_message_session_stream(
        QUOTE_JOB, inbox.stream(), target, folder / "run", idle=idle_policy
    )
    stream.follow(every_seconds=0, until_idle=True)
    inbox.deliver(("a", 30, 1), ("b", 40, 1))
    stream.run_to_end()
    assert_rows(target.read(), [session("a", 0, 30, 2), session("b", 40, 40, 1)])


def test_running_job_drains_on_request(inbox, target, folder):
    inbox.deliver(("a", 0), ("b", 900), ("too late", 100, 5000))
    stream = build_message_session_stream(
        QUOTE_JOB, inbox.stream(), target, folder / "run"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream.follow, 0.1)
        try:
            wait_until(target.commits)
        finally:
            request_drain(folder / "run")
        future.result()
    assert_rows(target.read(), [session("a", 0, 0, 1), session("b", 900, 900, 1)])
    assert read_position(folder / "run").seq == 3


def test_next_run_processes_remaining_backlog_after_drain(inbox, target, folder):
    for i in range(4):
        inbox.deliver((f"q{i}", 1000 * i))
        time.sleep(0.01)
    backlog_df = stream_files(
        inbox.location, MESSAGE_SCHEMA, options={"maxFilesPerTrigger": 1}
    )
    first_stream = build_message_session_stream(
        QUOTE_JOB, backlog_df, target, folder / "first"
    )
    original_emit = first_stream.emit

    def request_drain_and_emit(df, commit):
        request_drain(folder / "first")
        original_emit(df, commit)

    first_stream.emit = request_drain_and_emit
    first_stream.follow(every_seconds=0)
    assert 0 < target.read().count() < 4

    remaining_df = resume_after_drain(
        inbox.stream(), folder / "first", folder / "second"
    )
    build_message_session_stream(
        QUOTE_JOB, remaining_df, target, folder / "second"
    ).run_to_end()
    assert_rows(
        target.read(), [session(f"q{n}", 1000 * n, 1000 * n, 1) for n in range(4)]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"gap_seconds": 60},
        {"protection": replace(QUOTE_JOB.protection, names=["city"])},
    ],
)
def test_rejects_resume_with_changed_config(inbox, target, folder, change):
    build_message_session_stream(QUOTE_JOB, inbox.stream(), target, folder / "run")
    with pytest.raises(ValueError, match="other settings"):
        build_message_session_stream(
            replace(QUOTE_JOB, **change), inbox.stream(), target, folder / "run"
        )


def test_rejects_invalid_sources_and_targets_before_reading(inbox, target, folder):
    numeric_email_table = AppendTable(folder / "numeric").create(
        build_session_schema("email bigint")
    )
    missing_key_table = AppendTable(folder / "keyless").create(
        StructType.fromDDL("email string")
    )
    for messages_df, table, expected_error in [
        (inbox.stream().drop("payload"), target, "no column named payload"),
        (inbox.stream(), AppendTable(folder / "missing"), "cannot read the schema"),
        (inbox.stream(), numeric_email_table, "must be text"),
        (inbox.stream(), missing_key_table, "key field"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            build_message_session_stream(QUOTE_JOB, messages_df, table, folder / "run")
    assert not (folder / "run").exists()


def test_deduplication_state_persists_across_restarts_and_expires(inbox, folder):
    table = CrashingTable(folder / "first")

    def run_and_read_state():
        stream = deliveries.DeliveryDeduplicator(
            inbox.stream(), EVENT_SESSION_CONFIG, table, folder / "run"
        )
        stream.catch_up()
        return folder.spark.read.format("statestore").load(stream.checkpoint.query.path)

    inbox.deliver(("a", 0, 5), ("a", 0, 1))
    table.crash = True
    with pytest.raises(StreamingQueryException):
        run_and_read_state()
    inbox.deliver(("a", 0, 420), ("b", 421))
    state_df = run_and_read_state()
    assert_rows(table.read().select("seq"), [(2,), (4,)])
    assert_rows(
        state_df.select("value.valueWithExtremumOrdering.event_time"), [(time_at(421),)]
    )


def test_health_metrics_accumulate_across_restarts(inbox, folder):
    metrics_table = UpsertTable(folder / "metrics", ["arrival_hour", "channel"])
    for message, expected_counts in [
        (("a", 0), (1, 0, 0, 0, 0)),
        (("None", 0, 421), (2, 0, 1, 1, 1)),
    ]:
        inbox.deliver(message)
        query = deliveries.start_health_metrics(
            inbox.stream(), EVENT_SESSION_CONFIG, metrics_table, folder / "run"
        )
        query.awaitTermination()
        assert_rows(metrics_table.read(), [(time_at(0), "unknown", *expected_counts)])

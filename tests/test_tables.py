"""Tests for atomic, idempotent table writes and idempotent maintenance jobs."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from stitchwork.operators import records, upkeep
from stitchwork.operators.added_columns import fill_added_columns
from stitchwork.operators.fan_out import REJECTION_SCHEMA, load_targets
from stitchwork.operators.merge import merge_columns
from stitchwork.plans import loading
from stitchwork.plans.dataset import (
    COLUMN_ENCRYPTION_POLICY,
    EVENT_SESSION_CONFIG,
    QUOTE_JOB,
    Dataset,
)
from stitchwork.sources.compaction import compact_files
from stitchwork.sources.tables import (
    DELETED,
    AppendTable,
    CatalogTable,
    SnapshotTable,
    UpsertTable,
)
from tests import odd_tables
from tests.helpers import assert_rows, time_at, make_df, collect_rows
from tests.model import event_jobs, message_jobs
from tests.model.tables import Tables, sessions

TABLE_SCHEMA = "id bigint, name string"


@pytest.fixture
def failing(spark):
    name_col = when(col("id") < 3, "fine").otherwise(raise_error("task failed"))
    return spark.range(4, numPartitions=2).withColumn("name", name_col)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_append_is_idempotent_per_commit(spark, folder, in_catalog):
    table = CatalogTable(spark, "appended_once") if in_catalog else AppendTable(folder)
    table.create(StructType.fromDDL(TABLE_SCHEMA)).create(
        StructType.fromDDL("other int")
    )
    table.append(make_df(spark, [("a", 1)], "name string, id bigint"), "first")
    table.append(make_df(spark, [(9, "replayed")], TABLE_SCHEMA), "first")
    table.append(make_df(spark, [(2, "b")], TABLE_SCHEMA), "second")
    assert_rows(table.read(), [(1, "a"), (2, "b")])
    with pytest.raises(ValueError, match=r"differ in the columns \['id'\]"):
        table.append(make_df(spark, [("3", "c")], "id string, name string"), "third")


def test_added_columns_are_null_in_existing_rows(spark, folder):
    table = AppendTable(folder).create(StructType.fromDDL("id bigint"))
    table.append(spark.range(1), "old")
    table.add_columns(StructType.fromDDL("name string"))
    table.append(make_df(spark, [(1, "new")], TABLE_SCHEMA), "new")
    assert_rows(AppendTable(folder).read(), [(0, None), (1, "new")])
    with pytest.raises(ValueError, match="already has"):
        table.add_columns(StructType.fromDDL("Name int"))


def test_create_rejects_directory_with_unrelated_files(spark, folder):
    (folder / "notes.txt").write_text("not a table")
    with pytest.raises(ValueError, match="is not a table"):
        AppendTable(folder).create(StructType.fromDDL(TABLE_SCHEMA))


def test_failed_write_leaves_table_unchanged(spark, folder, failing):
    table = SnapshotTable(folder, keep=1)
    table.replace(make_df(spark, [(1, "a")], TABLE_SCHEMA))
    with pytest.raises(SparkRuntimeException, match="task failed"):
        table.replace(failing)
    assert_rows(SnapshotTable(folder).read(), [(1, "a")])


def test_retention_only_removes_versions_from_current_run(spark, folder):
    SnapshotTable(folder).replace(spark.range(1))
    table = SnapshotTable(folder, keep=1)
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert list(map(int, folder.names())) == [0, 2]
    assert table.read().count() == 3 and len(table.superseded()) == 1


def test_compaction_preserves_upserts_and_deletes(spark, folder):
    table = UpsertTable(folder, ["id"], compact_after=2).create(
        StructType.fromDDL(TABLE_SCHEMA)
    )
    change_schema = f"{TABLE_SCHEMA}, {DELETED} boolean"
    table.upsert(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], TABLE_SCHEMA), "first")
    table.upsert(
        make_df(spark, [(1, None, False), (2, None, True)], change_schema), "second"
    )
    table.upsert(
        make_df(spark, [(2, "back", False), (3, None, True)], change_schema), "third"
    )
    table.upsert(make_df(spark, [(1, "replayed")], TABLE_SCHEMA), "first")
    assert (folder / "base").names()
    assert_rows(UpsertTable(folder, ["id"]).read(), [(1, None), (2, "back")])


def test_daily_loads_are_idempotent_and_order_independent(spark, odd, folder):
    events = Dataset(spark, odd.folder).read("quote_events")
    columns = "product", "age", "premium", "accepted", "email"
    table = upkeep.DailySessionTable(
        folder, events, EVENT_SESSION_CONFIG, columns, COLUMN_ENCRYPTION_POLICY
    )
    days = sorted({row["arrival_time"].date() for row in odd["quote_events"]})
    for day in [*reversed(days), date(2000, 1, 1), *days]:
        table.load(day)
    assert_rows(table.read(), event_jobs.incremental_daily_sessions(odd))


def test_reconciliation_merges_late_events_and_is_idempotent(spark, odd, folder):
    events = Dataset(spark, odd.folder).keyed_events()
    columns = ["product"]
    on_time_sessions = merge_columns(
        events.filter(EVENT_SESSION_CONFIG.in_time()), EVENT_SESSION_CONFIG, columns
    )
    table = UpsertTable(folder / "sessions", ["quote_id", "session_start"]).create(
        on_time_sessions.schema
    )
    table.upsert(on_time_sessions, "stream")
    log_table = AppendTable(folder / "log")
    counts = [
        upkeep.reconcile_late_events(
            table, log_table, events, EVENT_SESSION_CONFIG, columns
        ).count()
        for _ in range(2)
    ]
    assert counts[0] > 0 and counts[1] == 0
    assert_rows(
        table.read(), [session.row("product") for session in sessions(odd.events())]
    )


def test_replay_rejects_recovers_parseable_messages_without_duplicates(
    spark, odd, folder
):
    quarantine = SnapshotTable(folder / "quarantine")
    recovered = AppendTable(folder / "recovered")
    quarantine.replace(
        records.get_rejected_messages(
            records.classify(Dataset(spark, odd.folder).messages()), True
        )
    )
    rejected_seqs = collect_rows(quarantine.read().select("seq"))
    for _ in range(2):
        upkeep.replay_rejects(quarantine, recovered)
    assert_rows(
        quarantine.read().select("seq").union(recovered.read().select("seq")),
        rejected_seqs,
    )
    parsed_df = records.parse_keyed_records(recovered.read().drop("key")).select(
        "seq", "key"
    )
    assert_rows(parsed_df, collect_rows(recovered.read().select("seq", "key")))


def test_loaded_and_rejected_counts_sum_to_session_count(spark, odd, folder):
    dataset = Dataset(spark, odd.folder)
    rejection_table = AppendTable(folder / "refused").create(REJECTION_SCHEMA)
    tables = load_targets(
        QUOTE_JOB,
        dataset.messages(),
        dataset.catalogue(),
        folder / "targets",
        rejection_table,
    )
    rejected_counts = dict(
        collect_rows(rejection_table.read().groupBy("target_name").count())
    )
    totals = {
        table.read().count() + rejected_counts.get(name, 0)
        for name, table in tables.items()
    }
    assert totals == {len(sessions(odd.keyed()))}
    assert tables["pricing"].schema().names == ["premium", "age", "score", "holder"]


def make_hourly_sessions(spark, hours):
    rows = [(hour, time_at(3600 * hour)) for hour in range(hours)]
    return make_df(spark, rows, "row_id bigint, session_start timestamp").repartition(8)


def test_session_table_writes_one_file_per_date_and_prunes_partitions(spark, folder):
    sessions_df = make_hourly_sessions(spark, 72)
    table = AppendTable(folder).create(sessions_df.schema)
    table.append(sessions_df, "first")
    assert len(table.read().inputFiles()) == 3
    second_day_df = table.read_days(date(2024, 4, 4), date(2024, 4, 4))
    assert_rows(second_day_df.select("row_id"), [(hour,) for hour in range(24, 48)])
    assert (
        "PartitionFilters: [isnotnull(_day"
        in second_day_df._jdf.queryExecution().simpleString()
    )


def test_commit_log_avoids_table_scan_unless_commit_was_interrupted(spark, monkeypatch):
    table = CatalogTable(spark, "ledgered").create(StructType.fromDDL("id bigint"))
    with monkeypatch.context() as patch:
        record_status = table._note
        patch.setattr(
            table, "_note", lambda commit, status: record_status(commit, "begun")
        )
        table.append(spark.range(1), "cut-off")
    table.append(spark.range(1), "cut-off")
    table.append(spark.range(1, 2), "whole")
    assert_rows(table.read(), [(0,), (1,)])
    monkeypatch.delattr(CatalogTable, "read")
    assert table.has("whole") and not table.has("other")


def test_compaction_removes_duplicates_and_is_idempotent(spark, folder):
    sessions_df = make_hourly_sessions(spark, 48)
    table = SnapshotTable(folder)
    table.replace(sessions_df.union(sessions_df.filter("row_id < 5")).repartition(10))
    assert compact_files(table, "row_id") == (10, 53, 2, 48)
    assert compact_files(table, "row_id") == (2, 48, 2, 48) and table.latest() == 1
    assert_rows(
        table.read(), [(*row, row[1].date()) for row in collect_rows(sessions_df)]
    )


def test_snapshot_that_fails_validation_is_not_published(spark, folder):
    table = SnapshotTable(folder)
    table.replace(spark.range(1))
    with pytest.raises(ZeroDivisionError):
        table.replace(spark.range(0), check=lambda written_df: 1 / written_df.count())
    assert_rows(table.read(), [(0,)])


def test_added_columns_are_backfilled_once_within_stored_session_bounds(spark, folder):
    existing_df = make_df(
        spark,
        [("q", time_at(0), time_at(300))],
        "quoteId string, session_start timestamp, session_end timestamp",
    )
    table = UpsertTable(folder, ["quoteId", "session_start"]).create(existing_df.schema)
    table.upsert(existing_df, "stream")
    table.compact()
    table.add_columns(StructType.fromDDL("age bigint"))
    for last_age in 2, 9:
        age_updates = [(0, 1), (299, last_age), (300, 3)]
        rows = [
            (t, time_at(t), b'{"quoteId":"q","age":%d}' % age) for t, age in age_updates
        ]
        messages = make_df(
            spark, rows, "seq bigint, event_time timestamp, payload binary"
        )
        fill_added_columns(QUOTE_JOB, messages, table, ["age"])
        assert_rows(table.read(), [("q", time_at(0), time_at(300), 2)])


def test_target_allows_column_names_differing_only_by_case(spark, tmp_path):
    base_field = {"target_name": "t", "field_type": "STRING", "field_mode": "REQUIRED"}
    columns = [
        base_field | {"ordinal": n, "field_name": name}
        for n, name in enumerate(["tag", "Tag"])
    ]
    message = {
        "seq": 1,
        "event_time": time_at(0),
        "payload": b'{"quoteId":"q","tag":"a"}',
    }
    rows_by_table = {"target_columns": columns, "quote_messages": [message]}
    tables = Tables(odd_tables.write(tmp_path, rows_by_table))
    for job in "fan_out_to_targets", "quarantine_refused_rows":
        assert_rows(
            getattr(loading, job)(spark, tables.folder),
            getattr(message_jobs, job)(tables),
        )

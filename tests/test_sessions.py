"""Tests for session boundaries and merging, using cases that can be verified by hand."""

import pytest
from pyspark.sql.functions import col, expr, lit

from stitchwork.operators import identity, panes
from stitchwork.operators.chunks import compute_chunk_id
from stitchwork.operators.merge import ColumnMerge, merge_columns
from stitchwork.operators.session_reports import number_events
from stitchwork.operators.sessions import SessionConfig
from stitchwork.plans.dataset import EVENT_SESSION_CONFIG, Dataset
from tests.helpers import assert_rows, time_at, make_df
from tests.model import event_jobs

SESSION_RULE = SessionConfig("key")


def test_session_boundaries_and_merged_values(spark):
    cases = {
        "overwrite": ({0: "1", 100: "2", 200: "null"}, [(0, 500, 3, "2")]),
        "falsy values count": ({0: "5", 1: "0"}, [(0, 301, 2, "0")]),
        "always empty": ({0: ""}, [(0, 300, 1, None)]),
        "a blank wins": ({0: "x", 1: " "}, [(0, 301, 2, " ")]),
        "inside the gap": ({0.5: "x", 300.499999: None}, [(0.5, 600.499999, 2, "x")]),
        "exactly one gap": (
            {0.5: "x", 300.5: None},
            [(0.5, 300.5, 1, "x"), (300.5, 600.5, 1, None)],
        ),
        "bridge": ({0: "x", 500: None, 250: None}, [(0, 800, 3, "x")]),
        "before 1970": ({-2e9: "x", -2e9 + 299: "y"}, [(-2e9, -2e9 + 599, 2, "y")]),
    }
    events = [
        (key, time_at(t), 0, value)
        for key, (inputs, _) in cases.items()
        for t, value in inputs.items()
    ]
    events_df = make_df(
        spark, events, "key string, event_time timestamp, seq long, `a.b` string"
    )
    expected = [
        (key, time_at(start), time_at(end), count, value)
        for key, (_, expected_sessions) in cases.items()
        for start, end, count, value in expected_sessions
    ]
    assert_rows(merge_columns(events_df, SESSION_RULE, ["a.b"]), expected)


@pytest.mark.parametrize(("gap", "limit"), [(1, 1), (121, 181), (300, 420), (600, 720)])
def test_arrival_limit_is_derived_from_session_gap(gap, limit):
    assert SessionConfig("key", gap).arrival_limit == limit * 10**6


def test_rejects_zero_session_gap():
    with pytest.raises(ValueError, match="at least one second"):
        SessionConfig("key", 0)


@pytest.fixture
def one_instant(spark):
    """Return events that all share one key and timestamp, the worst case for skew."""
    return spark.range(40_000).select(
        lit("hot").alias("key"),
        lit(time_at(0)).alias("event_time"),
        col("id").alias("seq"),
    )


def test_events_with_same_timestamp_are_chunked_evenly(one_instant):
    chunk_id = compute_chunk_id(one_instant, "event_time", "seq")
    chunk_sizes = [
        row["count"] for row in one_instant.groupBy(chunk_id).count().collect()
    ]
    assert sum(chunk_sizes) == 40_000 and max(chunk_sizes) < 40_000 / 10


def test_event_numbers_are_consecutive_across_chunks(one_instant):
    numbered_df = number_events(one_instant, SESSION_RULE)
    assert numbered_df.filter("event_number = seq + 1").count() == 40_000


def test_heavily_duplicated_events_are_retained_and_share_event_number(one_instant):
    duplicates_df = one_instant.withColumn(
        "seq", expr("CASE WHEN seq > 2500 THEN 1 ELSE 0 END")
    )
    counts_df = (
        number_events(duplicates_df, SESSION_RULE)
        .groupBy("seq", "event_number")
        .count()
    )
    assert_rows(counts_df, [(0, 1, 2501), (1, 2, 37_499)])


@pytest.mark.parametrize("salts", [1, 3])
def test_pre_aggregation_does_not_change_pane_firings(spark, dense, monkeypatch, salts):
    monkeypatch.setattr(panes, "SALTS", salts)
    events_df = (
        Dataset(spark, dense.folder)
        .keyed_events()
        .filter(EVENT_SESSION_CONFIG.in_time())
    )
    merge = ColumnMerge(events_df.schema, ["product", "premium"], "event_time", "seq")
    firings_df = merge.finish(
        panes.firings(
            panes.build_panes(events_df, EVENT_SESSION_CONFIG, merge.summaries)
        )
    )
    columns = "last_seq quote_id session_start session_end fired_at event_count product premium"
    assert_rows(firings_df.select(columns.split()), event_jobs.late_partial_rows(dense))


def test_long_identifier_chain_forms_one_connected_component(spark):
    chain_df = spark.range(600).selectExpr(
        "format_string('q%03d', id) AS key",
        "string(id DIV 2) AS a",
        "string((id + 1) DIV 2) AS b",
    )
    groups_df = identity.link_by_identifiers(chain_df, "key", ["a", "b"])
    assert_rows(
        groups_df.groupBy("group_id", "group_size").count(), [("q000", 600, 600)]
    )

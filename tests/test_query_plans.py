"""Tests for the physical plan properties that jobs need to scale to large, skewed inputs."""

import re

import pytest

from stitchwork.plans import (
    analysis,
    conformance,
    decoding,
    merging,
    protection,
    quality,
)
from stitchwork.plans.dataset import (
    EVENT_SESSION_CONFIG,
    QUOTE_JOB,
    Dataset,
    build_session_schema,
)
from stitchwork.streaming.sessions import build_event_session_stream


@pytest.fixture
def plan(capsys):
    def explain(query):
        query.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        decoding.key_records,
        decoding.project_to_schema,
        conformance.conform_timestamps,
        merging.merge_dynamic_fields,
        protection.cipher_mixed_documents,
        protection.unprotected_copies_report,
        quality.conversion_failures_report,
        quality.repair_damage_report,
        analysis.hot_keys_approx,
        analysis.distinct_quotes_approx,
    ],
)
def test_input_is_scanned_and_parsed_once(spark, odd, plan, job):
    physical_plan = plan(job(spark, odd.folder))
    assert (
        physical_plan.count("FileScan") == physical_plan.count("ArrowEvalPython") == 1
    )
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", physical_plan)


@pytest.mark.parametrize(
    "job",
    [
        decoding.repair_payloads,
        merging.merge_last_non_empty,
        protection.encrypt_nested_fields,
        protection.encrypt_array_elements,
        protection.decrypt_columns,
    ],
)
def test_typed_jobs_do_not_use_python_udfs(spark, odd, plan, job):
    assert "Python" not in plan(job(spark, odd.folder))


def test_messages_are_partially_aggregated_before_shuffle(spark, odd, plan):
    messages_df = Dataset(spark, odd.folder).read("quote_messages")
    stages = plan(QUOTE_JOB.session_rows(messages_df, build_session_schema())).split(
        "Exchange "
    )
    assert len(stages) == 3
    assert "partial_max" in stages[-1] and "collect_list" not in "".join(stages)
    assert (
        "ReadSchema: struct<seq:bigint,event_time:timestamp,payload:binary>"
        in stages[-1]
    )


def test_streaming_events_are_partially_aggregated_before_shuffle(
    spark, odd, folder, plan
):
    events_df = Dataset(spark, odd.folder).stream("quote_events")
    stream = build_event_session_stream(
        events_df, EVENT_SESSION_CONFIG, ["product"], folder, lambda df, _: df.count()
    )
    with stream.running() as query:
        query.awaitTermination()
        _, before_shuffle = plan(query).split("Exchange ")
        assert "MergingSessions" in before_shuffle
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

"""Tests that a topic's rejected records are written during sessionization, not in a later pass."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stitchwork.plans.dataset import QUOTE_JOB, build_session_schema
from stitchwork.sources.replay import Replay, await_all_input
from stitchwork.streaming.topics import TopicSessionPipeline
from tests.helpers import assert_rows, time_at, make_df

KAFKA_SCHEMA = (
    "key binary, value binary, timestamp timestamp, offset long, partition int, "
    "arrival_time timestamp"
)
# Two days of synthetic data, with one valid and one deliberately malformed record per day.
KAFKA_RECORDS = [
    (None, value, time_at(86_400 * day), day, partition, time_at(86_400 * day))
    for day in range(2)
    for partition, value in enumerate([b'{"quoteId":"q"}', b"{broken"])
]


def test_rejects_are_written_while_session_query_runs(spark, folder, monkeypatch):
    existing_query_ids = {query.id for query in spark.streams.active}

    def get_pipeline_queries():
        return [
            query
            for query in spark.streams.active
            if query.id not in existing_query_ids
        ]

    with Replay(
        make_df(spark, KAFKA_RECORDS, KAFKA_SCHEMA), timedelta(days=1)
    ) as replay:
        pipeline = TopicSessionPipeline(
            QUOTE_JOB, replay.stream(), build_session_schema("product string"), folder
        )

        def feed_and_check_rejects(query):
            Replay.feed(replay, query)
            for active_query in get_pipeline_queries():
                await_all_input(active_query)
            assert pipeline.rejected.commits() and pipeline.rejected.read().count() == 2

        monkeypatch.setattr(replay, "feed", feed_and_check_rejects)
        pipeline.run_to_end(replay)
    expected = [
        (0, 0, "merged"),
        (0, 1, "merged"),
        (1, 0, "undecodable"),
        (1, 1, "undecodable"),
    ]
    assert_rows(
        pipeline.outcomes().select("source_partition", "source_offset", "outcome"),
        expected,
    )
    assert not get_pipeline_queries()


def test_replay_writes_parquet_without_dictionary_encoding(spark):
    with Replay(make_df(spark, KAFKA_RECORDS * 100, KAFKA_SCHEMA)) as replay:
        replay.feed()
        (parquet_file,) = Path(replay.inbox.path.removeprefix("file:")).rglob(
            "*.parquet"
        )
        columns = pq.read_metadata(parquet_file).row_group(0).to_dict()["columns"]
    assert not any(column["has_dictionary_page"] for column in columns)

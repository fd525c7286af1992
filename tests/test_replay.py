"""Tests that the rows of one replayed interval are partitioned across multiple tasks."""

import random

from pyspark.sql.functions import count, spark_partition_id

from stitchwork.sources import inputs
from stitchwork.sources.replay import Replay
from stitchwork.sources.settings import session_defaults
from tests.helpers import time_at, make_df, collect_rows

MESSAGE_COUNT = 8000


def payloads():
    """Generate (index, payload) pairs with random payloads totalling 8 MB."""
    rng = random.Random(0)
    return enumerate(rng.randbytes(1000) for _ in range(MESSAGE_COUNT))


def count_rows_per_task(messages_df, replay, checkpoint_dir):
    counts = []

    def collect_partition_counts(batch_df, _):
        counts_df = batch_df.groupBy(spark_partition_id()).agg(count("payload"))
        counts.extend(row_count for _, row_count in collect_rows(counts_df))

    with session_defaults(
        checkpoint_dir.spark, {"spark.sql.files.maxPartitionBytes": "2m"}
    ):
        query = messages_df.writeStream.foreachBatch(collect_partition_counts).start(
            checkpointLocation=checkpoint_dir.path
        )
        replay.feed(query)
        query.stop()
    return counts


def test_replay_interval_is_split_across_tasks(spark, folder):
    messages = [
        {"seq": n, "arrival_time": time_at(n), "payload": payload}
        for n, payload in payloads()
    ]
    with Replay(make_df(spark, messages, inputs.MESSAGE_SCHEMA)) as replay:
        counts = count_rows_per_task(
            replay.stream().drop("arrival_time"), replay, folder
        )
    assert sum(counts) == MESSAGE_COUNT and max(counts) < MESSAGE_COUNT / 2


def test_kafka_poll_is_split_across_tasks(spark, folder):
    schema = (
        "key binary, value binary, timestamp timestamp, offset long, partition int, "
        "arrival_time timestamp"
    )
    records = [
        (None, payload, time_at(n), n // 8, n % 8, time_at(n))
        for n, payload in payloads()
    ]
    with Replay(make_df(spark, records, schema)) as replay:
        counts = count_rows_per_task(inputs.from_kafka(replay.stream()), replay, folder)
    assert sum(counts) == MESSAGE_COUNT and max(counts) < MESSAGE_COUNT / 2

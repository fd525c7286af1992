"""Test that deduplication writes first deliveries in one pass and still records late messages."""

import pytest
from pyspark.errors import StreamingQueryException

from stitchwork.plans.dataset import EVENT_SESSION_CONFIG
from stitchwork.sources.inputs import MESSAGE_SCHEMA, stream_files
from stitchwork.sources.tables import AppendTable
from stitchwork.streaming.deliveries import DeliveryDeduplicator
from tests.helpers import assert_rows, time_at, make_df


def deliver(folder, *messages):
    """Append one input file of synthetic (seq, message_id, time in seconds, payload) messages."""
    rows = [
        (seq, message_id, time_at(time), time_at(time), None, None, payload)
        for seq, message_id, time, payload in messages
    ]
    make_df(folder.spark, rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/in", "append"
    )


def make_deduplication_stream(folder):
    messages_df = stream_files(folder / "in", MESSAGE_SCHEMA)
    table = AppendTable(folder / "first")
    return (
        DeliveryDeduplicator(messages_df, EVENT_SESSION_CONFIG, table, folder / "run"),
        table,
    )


def test_in_order_micro_batch_runs_one_spark_job(spark, folder):
    deliver(folder, (1, 7, 0, b"a"), (2, 7, 0, b"a"), (3, 8, 900, b"a"))
    stream, table = make_deduplication_stream(folder)
    with stream.running() as query:
        query.awaitTermination()
    assert_rows(table.read().select("seq"), [(1,), (3,)])
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
    assert len(job_ids) == stream.checkpoint.last_batch() + 1
    assert not stream.late.commits()


@pytest.mark.parametrize("crash", [False, True], ids=["unbroken", "crashed"])
def test_deduplicates_edge_cases_and_records_late_deliveries(folder, crash):
    deliver(
        folder, (1, None, 1000, None), (2, None, 1000, b"a"), *[(3, 7, 1000, b"")] * 2
    )
    stream, table = make_deduplication_stream(folder)
    stream.catch_up()

    def append_and_crash(df, commit):
        table.append(df, commit)
        raise RuntimeError("crashed after writing rows")

    deliver(folder, *[(4, 8, 579, b"b")] * 2, (5, 9, 580, b"c"), (6, 7, 1000, b"d"))
    if crash:
        stream.emit = append_and_crash
        with pytest.raises(StreamingQueryException, match="crashed"):
            stream.catch_up()
        stream, table = make_deduplication_stream(folder)
    stream.catch_up()
    deliver(folder, (7, None, 0, None), (8, 9, 580, b"e"))
    stream.run_to_end()
    assert_rows(table.read().select("seq", "payload"), [(1, None), (3, b""), (5, b"c")])
    assert_rows(
        stream.late.read().select("seq", "reason"), [(n, "too_late") for n in (4, 4, 7)]
    )

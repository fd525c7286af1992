"""Tests for reading messages from files and brokers. The corrupt lines are synthetic."""

from types import SimpleNamespace

import pytest

from stitchwork.plans.dataset import Dataset
from stitchwork.sources.folders import get_shared_dir
from stitchwork.sources.inputs import from_kafka, resolve_message_schema
from stitchwork.sources.landing import serialize_message, start_ingestion
from stitchwork.sources.tables import AppendTable
from stitchwork.streaming.queries import write_stream_to_parquet
from tests.helpers import assert_rows, time_at, make_df, collect_rows

VALID_LINE = '{"seq":-5000,"event_time":"2024-04-03T00:00:00.000001Z","payload":""}'
CORRUPT_LINES = [
    *(
        VALID_LINE[:30],
        VALID_LINE + " x",
        VALID_LINE + "]",
        f"{VALID_LINE},{VALID_LINE}",
        f"[{VALID_LINE}]",
        VALID_LINE.replace('"', "'"),
    ),
    *(
        "",
        "null",
        "{}",
        VALID_LINE.replace('""', '"not base64"'),
        VALID_LINE.replace("2024", "year"),
    ),
]


def test_ingests_exported_files_once_and_quarantines_corrupt_lines(spark, odd, folder):
    source_df = Dataset(spark, odd.folder).read("quote_messages")
    source_df.select(serialize_message()).write.text((folder / "landing").path)
    tables = AppendTable(folder / "messages"), AppendTable(folder / "quarantine")
    start_ingestion(folder / "landing", *tables, folder / "run").awaitTermination()
    (folder / "landing" / "more.json").write_text(
        "\n".join([*CORRUPT_LINES, VALID_LINE])
    )
    start_ingestion(folder / "landing", *tables, folder / "run").awaitTermination()

    expected = collect_rows(
        source_df.select("seq", "event_time", "attributes", "payload")
    )
    assert_rows(tables[0].read(), [*expected, (-5000, time_at(1e-6), None, b"")])
    assert_rows(tables[1].read(), [("more.json", line) for line in CORRUPT_LINES])


def test_source_schema_must_include_required_columns(spark, folder):
    df = make_df(
        spark,
        [(1, time_at(0), b"{}")],
        "seq bigint, event_time timestamp, payload binary",
    )
    df.write.parquet((folder / "lean").path)
    df.drop("payload").write.parquet((folder / "broken").path)
    assert resolve_message_schema(folder / "lean").names == df.columns
    with pytest.raises(ValueError, match="no column named payload"):
        resolve_message_schema(folder / "broken")


def test_streams_table_from_single_file_or_directory(spark, odd, folder):
    events_df = Dataset(spark, odd.folder).read("quote_events")
    events_df.repartition(3).write.parquet((folder / "quote_events.parquet").path)
    for name, data_dir in [("file", odd.folder), ("folder", folder.path)]:
        stream_df = Dataset(spark, data_dir).stream("quote_events")
        assert_rows(
            write_stream_to_parquet(stream_df, folder / name, folder / f"{name}-run"),
            collect_rows(events_df),
        )


def test_converts_kafka_records_to_messages(spark):
    headers = [("channel", b"old"), ("trace", None), ("channel", b"web")]
    kafka_df = make_df(
        spark,
        [
            (b"k", b"{}", 3, 2, time_at(0), headers),
            (None, None, 0, 3, time_at(0), None),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key:string,value:binary>>",
    )
    first, second = from_kafka(kafka_df).sort("seq").collect()
    assert (first.ordering_key, first.payload) == ("k", b"{}")
    assert first.attributes == {"channel": "web", "trace": None}
    assert second.attributes is None and second.payload is None


def test_shared_dir_has_no_local_fallback_on_cluster():
    def mock_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))

"""Tests that Python worker batch sizes are bounded regardless of how many messages a task reads."""

import json
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from stitchwork.plans.dataset import QUOTE_JOB, build_session_schema
from stitchwork.sources import tables
from stitchwork.sources.inputs import MESSAGE_SCHEMA, stream_files
from stitchwork.streaming.sessions import build_message_session_stream
from tests.helpers import assert_rows, time_at, make_df

MAX_BATCH_ROWS = 2000
MAX_BATCH_BYTES = 3 << 20
KEYS = [f"q{index}" for index in range(900)]
RECORDS = [
    (key, f'{{"campaign":"for-{key}","note":null,"quoteId":"{key}"}}') for key in KEYS
]


def synthetic_messages():
    """Yield three messages per key with the same timestamp, spread across batches.

    The last message for each key has empty campaign and channel values.
    """
    for step, campaign in enumerate(["other", "for-{}", ""]):
        for index, key in enumerate(KEYS):
            record = {"quoteId": key, "campaign": campaign.format(key), "note": ""}
            attrs_and_payload = [("channel", record["campaign"])], json.dumps(
                record
            ).encode()
            yield step * len(KEYS) + index, 0, time_at(index), time_at(
                index
            ), None, *attrs_and_payload


@pytest.fixture
def streamed(spark, folder):
    """Provide a function that streams the messages in one task and returns the undrained stream."""
    make_df(spark, list(synthetic_messages()), MESSAGE_SCHEMA).coalesce(
        1
    ).write.parquet(f"{folder}/in")

    def check_batch_size(payloads: pa.Array) -> pa.Array:
        if len(payloads) > MAX_BATCH_ROWS:
            raise ValueError(f"a worker got {len(payloads)} rows at once")
        return payloads

    def run_stream(target, job_overrides=None, **options):
        job = replace(QUOTE_JOB, **job_overrides or {})
        messages = stream_files(folder / "in", MESSAGE_SCHEMA)
        checked_df = messages.withColumn(
            "payload", arrow_udf(check_batch_size, "binary")("payload")
        )
        stream = build_message_session_stream(
            job, checked_df, target, folder / "run", **options
        )
        stream.catch_up()
        return stream

    return run_stream


def test_audit_trail_is_merged_from_small_batches(folder, streamed):
    target = tables.AppendTable(folder / "target").create(
        build_session_schema("event_count bigint")
    )
    audit_table = tables.JsonLinesTable(folder / "trail")
    streamed(target, audit=audit_table).drain()
    assert_rows(audit_table.read().select("key", "audit_json"), RECORDS)
    assert_rows(
        target.read().select("quoteId", "event_count"), [(key, 3) for key in KEYS]
    )


def test_attributes_are_merged_from_small_batches(folder, streamed):
    target = tables.AppendTable(folder / "target").create(
        build_session_schema("channel string")
    )
    streamed(target, {"attributes": ("channel",)}).drain()
    assert_rows(
        target.read().select("quoteId", "channel"),
        [(key, f"for-{key}") for key in KEYS],
    )


def test_added_column_is_populated_from_small_batches(folder, streamed):
    target = tables.AppendTable(folder / "target").create(
        build_session_schema("event_count bigint")
    )
    stream = streamed(target, follow_schema=True)
    target.add_columns([build_session_schema("campaign string")["campaign"]])
    stream.drain()
    closed_keys, open_keys = KEYS[:-721], KEYS[-721:]
    expected = [(key, None) for key in closed_keys] + [
        (key, f"for-{key}") for key in open_keys
    ]
    assert_rows(target.read().select("quoteId", "campaign"), expected)


def test_untyped_records_are_merged_from_small_batches(folder, streamed):
    target = tables.AppendTable(folder / "target").create(QUOTE_JOB.untyped_schema())
    streamed(target, {"untyped": True}).drain()
    assert_rows(target.read().select("quoteId", "record_json"), RECORDS)

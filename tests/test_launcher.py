"""Tests for launching the session job from CLI arguments. The secret is a dummy test value."""

import json
import logging

import pytest

from stitchwork import cli
from stitchwork.launcher import launch
from stitchwork.sources.inputs import MESSAGE_SCHEMA
from stitchwork.sources.tables import AppendTable
from tests.helpers import assert_rows, time_at, make_df
from tests.model import values

SECRET_JSON = json.dumps({"key": values.KEY.decode(), "iv": values.IV.decode()})
CREATE_TABLE_ARG = "--create=quoteId string, session_end timestamp, email string"


def deliver(spark, folder, *messages):
    rows = [
        {
            "seq": seq,
            "event_time": time_at(event_seconds),
            "arrival_time": time_at(arrival_seconds),
            "payload": payload,
        }
        for seq, event_seconds, arrival_seconds, payload in messages
    ]
    make_df(spark, rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/in", mode="append"
    )


@pytest.fixture
def common(spark, folder, monkeypatch):
    monkeypatch.setenv("QUOTE_SECRET", SECRET_JSON)
    valid_payload = b'{"quoteId":"q","email":"ana@example.com"}'
    late_payload = b'{"quoteId":"late"}'
    deliver(
        spark,
        folder,
        (1, 0, 0, valid_payload),
        (2, 1, 1, b"{"),
        (3, 2, 500, late_payload),
    )
    encryption_args = "--protected=email| names", "--allow-unmatched"
    return [f"--source={folder}/in", "--secret-env=QUOTE_SECRET", *encryption_args]


def test_stream_launches_with_defaults_and_relaunches_twice(
    spark, folder, common, caplog
):
    caplog.set_level(logging.INFO, "stitchwork")
    stream_args = [
        "stream",
        *common,
        f"--target={folder}/out",
        CREATE_TABLE_ARG,
        "--drain",
    ]
    stream_args.append(f"--side-tables={folder}/side")
    launch(spark, [*stream_args, f"--checkpoint={folder}/first"])
    launch(
        spark,
        [*stream_args, f"--checkpoint={folder}/idle", f"--after-run={folder}/first"],
    )
    deliver(spark, folder, (4, 600, 600, b'{"quoteId":"q"}'))
    stream_args.append("--gap=900")
    launch(
        spark,
        [*stream_args, f"--checkpoint={folder}/last", f"--after-run={folder}/idle"],
    )

    expected = [
        ("q", time_at(300), values.encrypt("ana@example.com")),
        ("q", time_at(1500), None),
    ]
    assert_rows(AppendTable(folder / "out").read(), expected)
    rejected_df, late_df = (
        AppendTable(folder / "side" / name).read() for name in ("rejected", "late")
    )
    assert_rows(
        rejected_df.union(late_df).select("seq", "reason"),
        [(2, "undecodable"), (3, "too_late")],
    )
    assert "payload" not in rejected_df.columns
    assert "launching" in caplog.text and values.KEY.decode() not in caplog.text


def test_untyped_backfill_to_catalog_table_is_idempotent(spark, common):
    for _ in range(2):
        launch(
            spark,
            [
                "backfill",
                *common,
                "--target-table=untyped",
                "--untyped",
                "--name=april",
            ],
        )
    encrypted_json = f'{{"email":"{values.encrypt("ana@example.com")}","quoteId":"q"}}'
    expected = [("q", encrypted_json), ("late", '{"quoteId":"late"}')]
    assert_rows(spark.table("untyped").select("quoteId", "record_json"), expected)


@pytest.mark.parametrize(
    ("arguments", "problem"),
    [
        ([CREATE_TABLE_ARG, "--charset=utf-9"], "unknown charset"),
        ([CREATE_TABLE_ARG, "--gap=0"], "at least one second"),
        ([CREATE_TABLE_ARG, "--secret-env=NO_SUCH_SECRET"], "is not set"),
        ([CREATE_TABLE_ARG, "--idle=5"], "needs --every"),
        ([CREATE_TABLE_ARG, "--protected=Email"], "differ from a column by case"),
        ([CREATE_TABLE_ARG, "--protected="], "at least one protected"),
        ([], "cannot read the schema"),
    ],
)
def test_invalid_arguments_fail_before_reading_input(
    spark, folder, common, arguments, problem
):
    path_args = f"--target={folder}/out", f"--checkpoint={folder}/run"
    with pytest.raises(ValueError, match=problem):
        launch(spark, ["stream", *common, *path_args, *arguments])
    assert folder.names() == ["in"]


def test_unmatched_protected_field_requires_allow_unmatched(spark, folder, common):
    with pytest.raises(ValueError, match="match no column: names"):
        launch(
            spark,
            [
                "backfill",
                *common[:-1],
                CREATE_TABLE_ARG,
                f"--target={folder}/out",
                "--name=n",
            ],
        )


def test_rejects_comma_separated_protected_fields(spark, folder, common, capsys):
    with pytest.raises(SystemExit):
        launch(
            spark,
            [
                "backfill",
                *common,
                "--protected=a,b",
                f"--target={folder}/o",
                "--name=n",
            ],
        )
    assert "not by commas" in capsys.readouterr().err


def test_lists_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.discover_jobs().keys() and all(
        descriptions.values()
    )

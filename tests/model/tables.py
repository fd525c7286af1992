"""Load input tables as lists of dicts and sessionize rows by sorting on key and event time."""

from collections import defaultdict
from datetime import timedelta
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from tests.model import values

PII_COLUMNS = [
    "given_names",
    "paternal_name",
    "maternal_name",
    "document_number",
    "email",
    "cell_phone",
]
STORED_COLUMNS = [
    "product",
    *PII_COLUMNS,
    "age",
    "score",
    "premium",
    "accepted",
    "birth_date",
    "created_at",
]
VALUE_COLUMNS = [*STORED_COLUMNS, "campaign"]


def seconds(count):
    return timedelta(seconds=count)


def to_microseconds(duration):
    return duration // timedelta(microseconds=1)


def delay(row):
    return row["arrival_time"] - row["event_time"]


def in_time(rows, max_delay_seconds=420):
    return [row for row in rows if delay(row) <= seconds(max_delay_seconds)]


def select_values(row, *columns):
    return tuple(row[column] for column in columns)


def group(rows, by):
    groups = defaultdict(list)
    for row in rows:
        groups[by(row) if callable(by) else row[by]].append(row)
    return groups


def distinct(rows, by="seq"):
    return [group_rows[0] for group_rows in group(rows, by).values()]


def last_non_empty(candidates):
    return next(
        (item for item in reversed(list(candidates)) if not values.is_empty(item)), None
    )


class Session:
    def __init__(self, key, gap):
        self.key = key
        self.gap = seconds(gap)
        self.rows = []

    @property
    def start(self):
        return self.rows[0]["event_time"]

    @property
    def end(self):
        return self.rows[-1]["event_time"] + self.gap

    @property
    def bounds(self):
        return self.key, self.start, self.end

    def __getitem__(self, column):
        return last_non_empty(row[column] for row in self.rows)

    def merged(self, column="record"):
        records = [row[column] or {} for row in self.rows]
        return {
            name: last_non_empty(record.get(name) for record in records)
            for name in set().union(*records)
        }

    def row(self, *columns):
        return *self.bounds, len(self.rows), *select_values(self, *columns)


def sessions(rows, gap=300, key="quote_id"):
    windows = []
    for row in sorted(
        rows, key=lambda row: select_values(row, key, "event_time", "seq")
    ):
        if (
            not windows
            or windows[-1].key != row[key]
            or row["event_time"] >= windows[-1].end
        ):
            windows.append(Session(row[key], gap))
        windows[-1].rows.append(row)
    return windows


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def __getitem__(self, name):
        table = pq.read_table(Path(self.folder) / f"{name}.parquet")
        return table.to_pylist(maps_as_pydicts="strict")

    @cache
    def messages(self, key_field="quoteId"):
        columns = "record", "quote_id", "reason"
        return [
            row | dict(zip(columns, values.judge(row["payload"], key_field)))
            for row in self["quote_messages"]
        ]

    def records(self):
        return [row for row in self.messages() if row["record"] is not None]

    def keyed(self):
        return [row for row in self.messages() if row["reason"] is None]

    def events(self):
        return [
            row for row in self["quote_events"] if not values.is_blank(row["quote_id"])
        ]

    def targets(self):
        return group(self["target_columns"], "target_name")

    def current_quotes(self):
        sorted_rows = sorted(
            self["stored_quotes"],
            key=lambda row: select_values(row, "session_end", "row_id"),
        )
        return {
            quote_id: {
                "quote_id": quote_id,
                "first_start": min(row["session_start"] for row in rows),
                "last_end": rows[-1]["session_end"],
                "row_count": len(distinct(rows, "row_id")),
                **{
                    name: last_non_empty(row[name] for row in rows)
                    for name in STORED_COLUMNS
                },
            }
            for quote_id, rows in group(sorted_rows, "quote_id").items()
        }

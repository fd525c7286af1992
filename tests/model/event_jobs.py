"""Expected rows for jobs that read fixed-schema events. Functions are named after their jobs."""

import math
from collections import defaultdict
from datetime import UTC, datetime

from tests.model import values as v
from tests.model.message_jobs import STAMP
from tests.model.tables import (
    PII_COLUMNS,
    STORED_COLUMNS,
    VALUE_COLUMNS,
    delay,
    distinct,
    group,
    in_time,
    last_non_empty,
    to_microseconds,
    select_values,
    seconds,
    sessions,
)

_STEPS = ["start", "identify", "contact", "details", "price", "decide"]


def _sort_by_arrival(rows):
    return sorted(rows, key=lambda row: select_values(row, "arrival_time", "seq"))


def sessionize(tables):
    for s in sessions(tables.events()):
        rank_by_seq = {row["seq"]: rank for rank, row in enumerate(distinct(s.rows), 1)}
        for row in s.rows:
            yield row["seq"], s.key, row["event_time"], s.start, s.end, rank_by_seq[
                row["seq"]
            ]


def session_summary(tables):
    for key_sessions in group(sessions(tables.events()), lambda s: s.key).values():
        for session_number, s in enumerate(key_sessions, 1):
            entry_exit_steps = s.rows[0]["event_name"], s.rows[-1]["event_name"]
            yield *s.bounds, session_number, len(s.rows), len(
                distinct(s.rows)
            ), *entry_exit_steps


def merge_last_non_empty(tables):
    return [s.row(*VALUE_COLUMNS) for s in sessions(tables.events())]


def user_event_sessions(tables):
    valid_events = [
        row
        for row in tables["events"]
        if None not in select_values(row, "user_id", "ts")
    ]
    rows = [
        row | {"event_time": row["ts"], "seq": row["event_id"]} for row in valid_events
    ]
    for s in sessions(rows, 21_600, "user_id"):
        event_types = [
            select_values(r, "ts", "seq", "event_type")
            for r in s.rows
            if not v.is_empty(r["event_type"])
        ]
        purchases = [
            (row["ts"], row["seq"], math.isnan(row["value"]), row["value"])
            for row in s.rows
            if row["event_type"] == "purchase" and row["value"] is not None
        ]
        yield *s.row(), max(event_types, default=[None])[-1], max(
            purchases, default=[None]
        )[-1]


def running_session_state(tables):
    for s in sessions(distinct(tables.events())):
        state = {}
        for row in s.rows:
            state |= {
                name: row[name] for name in VALUE_COLUMNS if not v.is_empty(row[name])
            }
            output_values = map(state.get, ["product", "age", "premium", "accepted"])
            yield row["seq"], s.key, s.start, *output_values, len(state)


def merge_conflicts_report(tables):
    all_sessions = sessions(tables.events())
    for name in VALUE_COLUMNS:
        populated = [
            (s, {r[name] for r in s.rows} - {None, "", "null"})
            for s in all_sessions
            if s[name]
        ]
        yield (
            name,
            len(populated),
            sum(len(values) > 1 for _, values in populated),
            sum(
                s[name] != last_non_empty(r[name] for r in _sort_by_arrival(s.rows))
                for s, _ in populated
            ),
            sum(
                v.is_blank(s[name]) and not all(map(v.is_blank, values))
                for s, values in populated
            ),
        )


def session_gap_sweep(tables):
    for gap in (60, 120, 300, 600, 1800, 3600):
        all_sessions = sessions(distinct(tables.events()), gap)
        sizes = [len(s.rows) for s in all_sessions]
        split_key_count = sum(
            len(key_sessions) > 1
            for key_sessions in group(all_sessions, lambda s: s.key).values()
        )
        active_seconds = (
            sum(to_microseconds(s.end - s.start - s.gap) for s in all_sessions) / 1e6
        )
        mean_seconds = active_seconds / len(all_sessions) if all_sessions else None
        yield gap, len(all_sessions), sizes.count(1), split_key_count, max(
            sizes, default=None
        ), mean_seconds


def open_sessions_over_time(tables):
    counts_by_minute = defaultdict(list)
    for s in sessions(tables.events()):
        minute = s.start.replace(second=0, microsecond=0)
        while minute < s.end:
            if minute >= s.start:
                counts_by_minute[minute].append(
                    sum(row["event_time"] <= minute for row in s.rows)
                )
            minute += seconds(60)
    return [
        (minute, len(counts), sum(counts), max(counts))
        for minute, counts in counts_by_minute.items()
    ]


def quote_funnel(tables):
    max_steps_by_product = defaultdict(list)
    for s in sessions(tables.events()):
        if visited_steps := [
            _STEPS.index(r["event_name"]) + 1
            for r in s.rows
            if r["event_name"] in _STEPS
        ]:
            max_steps_by_product[s["product"] or ""].append(max(visited_steps))
    for product, max_steps in max_steps_by_product.items():
        for step, step_name in enumerate(_STEPS, 1):
            yield product, step, step_name, sum(
                max_step >= step for max_step in max_steps
            ), max_steps.count(step)


def bound_lateness(tables):
    for row in tables.events():
        status_index = (delay(row) >= seconds(300)) + (delay(row) > seconds(420))
        status = ["on_time", "late", "dropped"][status_index]
        yield row["seq"], row["quote_id"], to_microseconds(delay(row)), status


def emit_closed_sessions(tables):
    accepted_rows = in_time(tables.events())
    max_event_time = max((row["event_time"] for row in accepted_rows), default=None)
    closed_sessions = [
        s for s in sessions(accepted_rows) if max_event_time - s.end > seconds(420)
    ]
    return [s.row("product", "premium", "accepted") for s in closed_sessions]


def late_partial_rows(tables):
    """Replay events in arrival order, firing and expiring each key's session windows."""
    output_rows = []

    def emit_pane(key, window, emit_time):
        if pane := sorted(
            window["pending"], key=lambda row: select_values(row, "event_time", "seq")
        ):
            merged_values = [
                last_non_empty(row[name] for row in pane)
                for name in ("product", "premium")
            ]
            max_seq = max(row["seq"] for row in pane)
            output_rows.append(
                (
                    max_seq,
                    key,
                    window["start"],
                    window["end"],
                    emit_time,
                    len(pane),
                    *merged_values,
                )
            )
        window["pending"] = []

    def advance_clock(key, windows, current_time):
        for window in windows:
            if window["end"] <= current_time:
                emit_pane(key, window, window["end"])
        return [
            window for window in windows if current_time - window["end"] <= seconds(120)
        ]

    for key, key_events in group(
        _sort_by_arrival(in_time(distinct(tables.events()))), "quote_id"
    ).items():
        windows = []
        for row in key_events:
            current_time, start = row["arrival_time"], row["event_time"]
            end = start + seconds(300)
            windows_by_overlap = group(
                advance_clock(key, windows, current_time),
                lambda w: w["start"] < end and start < w["end"],
            )
            merged_window = {
                "start": min(
                    [start] + [window["start"] for window in windows_by_overlap[True]]
                ),
                "end": max(
                    [end] + [window["end"] for window in windows_by_overlap[True]]
                ),
                "pending": sum(
                    (window["pending"] for window in windows_by_overlap[True]), [row]
                ),
            }
            if merged_window["end"] <= current_time:
                emit_pane(key, merged_window, current_time)
            windows = [*windows_by_overlap[False], merged_window]
        advance_clock(key, windows, datetime.max.replace(tzinfo=UTC))
    return output_rows


def watermark_lag_audit(tables):
    lags_by_hour = defaultdict(list)
    max_event_time = datetime.min.replace(tzinfo=UTC)
    for row in _sort_by_arrival(distinct(tables.events())):
        max_event_time = max(max_event_time, row["event_time"])
        hour = row["arrival_time"].replace(minute=0, second=0, microsecond=0)
        lags_by_hour[hour].append(to_microseconds(max_event_time - row["event_time"]))
    for hour, lags in lags_by_hour.items():
        late_counts = [
            sum(lag > threshold * 10**6 for lag in lags) for threshold in (0, 120, 420)
        ]
        yield hour, len(lags), *late_counts, max(lags)


def _iter_stored_rows(tables):
    converters = {
        "product": v.to_text,
        **dict.fromkeys(PII_COLUMNS, v.encrypt),
        "age": v.to_integer,
        "score": v.to_double,
        "premium": v.to_decimal,
        "accepted": v.to_boolean,
        "birth_date": v.to_date,
        "created_at": v.to_instant,
    }
    for s in sessions(in_time(tables.events())):
        yield s, {name: converters[name](s[name]) for name in STORED_COLUMNS}


def append_to_table(tables):
    new_rows = [
        (None, *s.bounds, *typed_row.values(), STAMP)
        for s, typed_row in _iter_stored_rows(tables)
    ]
    return [tuple(row.values()) for row in tables["stored_quotes"]] + new_rows


def upsert_current_quotes(tables):
    current_quotes = tables.current_quotes()
    for s, typed_row in _iter_stored_rows(tables):
        defaults = {
            "quote_id": s.key,
            "first_start": s.start,
            "last_end": s.end,
            "row_count": 0,
        }
        row = current_quotes.setdefault(s.key, defaults | typed_row)
        row |= {name: value for name, value in typed_row.items() if value is not None}
        row |= {
            "first_start": min(row["first_start"], s.start),
            "last_end": max(row["last_end"], s.end),
        }
        row["row_count"] += 1
    return [tuple(row.values()) for row in current_quotes.values()]


def incremental_daily_sessions(tables):
    columns = "product", "age", "premium", "accepted"
    return [
        (*s.row(*columns), v.encrypt(s["email"])) for s in sessions(tables.events())
    ]


def repair_late_sessions(tables):
    before, after = (
        {
            (s.key, s.start): s.row("product", "premium", "accepted")
            for s in sessions(rows)
        }
        for rows in (in_time(tables.events()), tables.events())
    )
    for session_id in before | after:
        old = before.get(session_id)
        new = after.get(session_id)
        if old != new:
            change_type = "update" if old and new else "insert" if new else "delete"
            yield *(new or old)[:3], change_type, *(new or old)[3:]


def encrypt_columns(tables):
    for row in tables["quote_events"]:
        yield row["seq"], row["quote_id"], *map(
            v.encrypt, select_values(row, *PII_COLUMNS)
        )


def route_cipher_failures(tables):
    for row in tables["quote_events"]:
        if failed_columns := [
            name for name in PII_COLUMNS if max(row[name] or " ") > "\xff"
        ]:
            yield row["seq"], "rejected", ",".join(failed_columns), *[None] * len(
                PII_COLUMNS
            )
        else:
            encrypted_values = [
                v.encrypt(row[name], charset="latin-1") for name in PII_COLUMNS
            ]
            yield row["seq"], "encrypted", None, *encrypted_values


def normalize_nulls(tables):
    for row in tables["quote_events"]:
        yield row["seq"], *map(
            v.to_text, select_values(row, "quote_id", *VALUE_COLUMNS)
        )


def audit_rows_as_json(tables):
    for s in sessions(tables.events()):
        row = {
            name: v.encrypt(s[name]) if name in PII_COLUMNS else s[name]
            for name in VALUE_COLUMNS
        }
        yield s.key, s.start, v.canonical({"quote_id": s.key, **row})

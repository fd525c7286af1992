"""Expected rows for jobs that read raw messages. Functions are named after their jobs."""

import base64
import hashlib
import hmac
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial

from tests.model import aes
from tests.model import values as v
from tests.model.tables import delay, group, in_time, select_values, seconds, sessions

STAMP = datetime(2024, 4, 12, 8)
CONTROL = {"event", "timestamp"}

_TEXTS = (
    "product names documentNumber email parternalLastName maternalLastName cellPhone"
)


def _convert(record, **converters):
    return tuple(convert(record.get(name)) for name, convert in converters.items())


def _conform_quote_record(record):
    token = v.to_bytes(record.get("token"))
    tags = v.to_texts(record.get("tags"))
    holder = v.to_holder(record.get("holder")) or {}
    scalars = _convert(
        record,
        requestNumber=v.to_integer,
        **dict.fromkeys(_TEXTS.split(), v.to_text),
        age=v.to_integer,
        score=v.to_double,
        premium=v.to_decimal,
        accepted=v.to_boolean,
        birthDate=v.to_date,
        createdAt=v.to_instant,
        localAt=v.to_wall_time,
        callTime=v.to_text,
    )
    nested = (
        holder.get("email"),
        holder.get("city"),
        None if tags is None else v.canonical(tags),
    )
    return *scalars, token and token.hex().upper(), *nested, STAMP


def session_rows(keyed_rows):
    return [
        (*s.bounds, *_conform_quote_record(v.protect(s.merged())))
        for s in sessions(keyed_rows)
    ]


def get_attribute(row, name="channel", default=None):
    value = (row["attributes"] or {}).get(name)
    return default if value is None else value


def digest(payload):
    return None if payload is None else hashlib.sha256(payload).hexdigest()


def _payload_size(payload):
    return None if payload is None else len(payload)


def quote_sessions_backfill(tables):
    return session_rows(tables.keyed())


def quote_sessions_stream(tables):
    return session_rows(in_time(tables.keyed()))


quote_sessions_restart = close_idle_sessions = quote_sessions_stream


def rebuild_sessions_from_archive(tables):
    archived_rows = [
        row | {"record": v.parse(v.canonical(row["record"]))} for row in tables.keyed()
    ]
    return session_rows(archived_rows)


def session_bounds(tables):
    return [s.row() for s in sessions(in_time(tables.keyed()))]


def launch_session_job(tables):
    keyed_rows = [
        row for row in tables.messages("requestNumber") if row["quote_id"] is not None
    ]
    encrypt = partial(v.encrypt, key=b"0123456789abcdef01234567")
    text_converters = dict.fromkeys(["quoteId", "email", "cellPhone"], v.to_text)
    for s in sessions(in_time(keyed_rows, 180), 120):
        record = v.protect(s.merged(), encrypt, {"email", "cellPhone"})
        if (request_number := v.to_integer(record["requestNumber"])) is not None:
            typed_values = _convert(
                record, **text_converters, premium=v.to_decimal, accepted=v.to_boolean
            )
            yield request_number, s.start, s.end, *typed_values, STAMP


def quote_sessions_untyped(tables):
    keyed_rows = [
        row for row in tables.messages() if row["reason"] in (None, "unconvertible_key")
    ]
    return [
        (*s.bounds, v.canonical(v.protect(s.merged())))
        for s in sessions(in_time(keyed_rows))
    ]


def quote_sessions_with_attributes(tables):
    for s in sessions(in_time(tables.keyed())):
        record = v.protect(s.merged())
        attributes = s.merged("attributes")
        typed_values = _convert(
            record, email=v.to_text, premium=v.to_decimal, accepted=v.to_boolean
        )
        yield *s.bounds, *typed_values, attributes.get("channel"), v.canonical(
            attributes
        )


def quote_sessions_with_quarantine(tables):
    quarantine_counts = Counter(
        (row["event_time"].date(), row["reason"] or "too_late")
        for row in tables.messages()
        if row["reason"] or delay(row) > seconds(420)
    )
    yield from (
        (*group_key, count, 0) for group_key, count in quarantine_counts.items()
    )
    for day, day_sessions in group(
        sessions(in_time(tables.keyed())), lambda s: s.start.date()
    ).items():
        yield day, "merged", sum(len(s.rows) for s in day_sessions), len(day_sessions)


def conform_with_refresh(tables):
    accepted_rows = in_time(tables.keyed())
    pre_refresh_times = [
        r["event_time"]
        for r in accepted_rows
        if r["arrival_time"] < datetime(2024, 4, 7, tzinfo=UTC)
    ]
    max_event_time = max(pre_refresh_times, default=None)
    for s in sessions(accepted_rows):
        record = v.protect(s.merged())
        added_values = _convert(
            {} if max_event_time and s.end + seconds(420) < max_event_time else record,
            campaign=v.to_text,
            installments=v.to_integer,
            discountRate=v.to_double,
        )
        yield *s.bounds, *_convert(
            record, email=v.to_text, premium=v.to_decimal
        ), *added_values


def backfill_then_stream(tables):
    cutover_time = datetime(2024, 4, 7, tzinfo=UTC)
    rows_by_run = group(tables.keyed(), lambda row: row["arrival_time"] < cutover_time)
    for s in sessions(rows_by_run[True] + in_time(rows_by_run[False])):
        writer = "batch" if s.end + seconds(420) <= cutover_time else "stream"
        yield *s.bounds, *_conform_quote_record(v.protect(s.merged())), len(
            s.rows
        ), writer


def backfill_added_columns(tables):
    rows_by_key = group(
        sorted(tables.keyed(), key=lambda r: select_values(r, "event_time", "seq")),
        "quote_id",
    )
    for s in sessions(in_time(tables.keyed())):
        stored_row = *s.bounds, *_convert(
            v.protect(s.merged()), email=v.to_text, premium=v.to_decimal
        )
        s.rows[:] = [
            row for row in rows_by_key[s.key] if s.start <= row["event_time"] < s.end
        ]
        yield *stored_row, *_convert(
            v.protect(s.merged(), names=v.PERSONAL | {"paternalLastName"}),
            campaign=v.to_text,
            installments=v.to_integer,
            discountRate=v.to_double,
            paternalLastName=v.to_text,
        )


def quote_sessions_legacy_charset(tables):
    stored_fields = "requestNumber age score premium accepted birthDate createdAt localAt callTime token"
    for s in sessions(in_time(tables.keyed())):
        merged = s.merged()
        record = {}
        unencodable_fields = []
        for name in sorted(
            merged.keys() & f"{stored_fields} holder tags {_TEXTS}".split()
        ):
            pii_values = []
            v.protect(
                {name: merged[name]},
                lambda value: pii_values.append(v.text_form(value)) or "",
            )
            if max("".join(pii_values), default="") > "\xff":
                unencodable_fields.append(name)
            else:
                record[name] = merged[name]
        encrypted_record = v.protect(record, partial(v.encrypt, charset="iso-8859-1"))
        yield *s.bounds, *_conform_quote_record(encrypted_record), ",".join(
            unencodable_fields
        ) or None


def seal_gcm(value):
    plaintext = v.text_form(value).encode()
    nonce = hmac.digest(b"0011223344556677", plaintext, "sha256")[:12]
    ciphertext = aes.seal_gcm(plaintext, b"abcdefghijklmnopqrstuvwxyz012345", nonce)
    return base64.b64encode(nonce + ciphertext).decode()


def quote_sessions_custom_cipher(tables):
    for s in sessions(tables.keyed()):
        typed_values = _conform_quote_record(v.protect(s.merged(), seal_gcm))
        output_values = *typed_values[2:8], *typed_values[17:20], typed_values[10]
        yield *s.bounds, *output_values, v.text_form(s.merged().get("names"))


def quote_sessions_with_audit(tables):
    for s in sessions(
        in_time([row for row in tables.messages() if row["quote_id"] is not None])
    ):
        record = v.protect(s.merged())
        is_loaded = s.rows[0]["reason"] is None
        typed_values = _convert(
            record if is_loaded else {},
            email=v.to_text,
            premium=v.to_decimal,
            birthDate=v.to_date,
        )
        yield *s.bounds, v.canonical(record), is_loaded, *typed_values


def stream_to_catalog_table(tables):
    accepted_rows = in_time(tables.keyed())
    pre_refresh_times = [
        r["event_time"]
        for r in accepted_rows
        if r["arrival_time"] < datetime(2024, 4, 6, tzinfo=UTC)
    ]
    for s in sessions(accepted_rows):
        record = v.protect(s.merged())
        base_values = _convert(record, email=v.to_text, premium=v.to_decimal)
        already_written = pre_refresh_times and s.end + seconds(420) < max(
            pre_refresh_times
        )
        added_values = _convert(
            {} if already_written else record, campaign=v.to_text, birthDate=v.to_date
        )
        yield *s.bounds, s.start.date(), *base_values, *added_values


def split_by_daily_watermark(tables):
    """Split keyed messages into accepted and late rows, assuming one micro-batch per day."""
    accepted_rows, late_rows = [], []
    for _, batch in sorted(
        group(tables.keyed(), lambda row: row["arrival_time"].date()).items()
    ):
        max_event_time = max((row["event_time"] for row in accepted_rows), default=None)
        for row in batch:
            (
                late_rows
                if max_event_time and row["event_time"] < max_event_time - seconds(420)
                else accepted_rows
            ).append(row)
    return accepted_rows, late_rows


def drain_and_relaunch(tables):
    rows_by_run = group(
        tables.keyed(),
        lambda row: row["arrival_time"] < datetime(2024, 4, 6, tzinfo=UTC),
    )
    for run_number, gap, pii_fields in [
        (1, 300, v.PERSONAL),
        (2, 600, v.PERSONAL | {"callTime"}),
    ]:
        for s in sessions(in_time(rows_by_run[run_number == 1], gap + 120), gap):
            record = v.protect(s.merged(), names=pii_fields)
            typed_values = _convert(
                record, email=v.to_text, callTime=v.to_text, premium=v.to_decimal
            )
            yield run_number, *s.row(), *typed_values


def _is_populated(record, column):
    name = column["field_name"]
    value = None if name in CONTROL else v.cast_to_column_type(record.get(name), column)
    return name == "processDatetime" or value is not None


def fan_out_to_targets(tables):
    records = [v.protect(s.merged()) for s in sessions(tables.keyed())]
    for column in tables["target_columns"]:
        populated_count = sum(_is_populated(record, column) for record in records)
        yield column["target_name"], column["field_name"], len(records), populated_count


def quarantine_refused_rows(tables):
    for s in sessions(tables.keyed()):
        record = v.protect(s.merged())
        for target, columns in tables.targets().items():
            required = [
                column for column in columns if column["field_mode"] == "REQUIRED"
            ]
            if missing := [
                c["field_name"] for c in required if not _is_populated(record, c)
            ]:
                yield target, s.key, s.start, ",".join(sorted(missing))


def read_messages(tables):
    for row in tables["quote_messages"]:
        metadata = select_values(
            row, "seq", "message_id", "event_time", "arrival_time", "ordering_key"
        )
        payload = row["payload"]
        attribute_count = len(row["attributes"] or {})
        yield *metadata, row["event_time"].date(), _payload_size(payload), digest(
            payload
        ), attribute_count


def read_messages_with_attributes(tables):
    for row in tables.records():
        json_values = v.canonical(row["record"]), v.canonical(row["attributes"] or {})
        yield *select_values(row, "seq", "event_time", "quote_id"), get_attribute(
            row
        ), *json_values


def replay_rejected_messages(tables):
    for row in tables.messages():
        if row["reason"] == "undecodable":
            _, key, reason = v.judge(row["payload"], tolerant=True)
            yield row["seq"], row["event_time"], reason or "recovered", (
                None if reason else key
            )


def decode_payloads(tables):
    return [(row["seq"], *v.decode(row["payload"])) for row in tables["quote_messages"]]


def repair_payloads(tables):
    decoded = [
        (seq, text) for seq, _, text in decode_payloads(tables) if text is not None
    ]
    return [(seq, v.repair(text), v.repair(text) != text) for seq, text in decoded]


def parse_records(tables):
    for row in tables.records():
        for name, value in row["record"].items():
            yield row["seq"], name, v.json_type(value), v.text_form(value)


def key_records(tables):
    for row in tables.messages():
        if row["quote_id"] is not None:
            status = (row["reason"] or "usable").removesuffix("_key")
            yield *select_values(row, "seq", "event_time", "quote_id"), status


def project_to_schema(tables):
    for target, columns in tables.targets().items():
        target_fields = {column["field_name"] for column in columns} - CONTROL
        for row in tables.records():
            if projected := {
                name: value
                for name, value in row["record"].items()
                if name in target_fields
            }:
                yield row["seq"], target, v.canonical(projected), len(
                    row["record"]
                ) - len(projected)


def merge_dynamic_fields(tables):
    for s in sessions(tables.keyed()):
        for name, value in s.merged().items():
            yield s.key, s.start, name, v.json_type(value), v.text_form(value)


def drop_redeliveries(tables):
    dedup_keys = "message_id", "event_time"
    for deliveries in group(
        in_time(tables["quote_messages"]), lambda r: select_values(r, *dedup_keys)
    ).values():
        earliest = min(
            deliveries, key=lambda row: select_values(row, "arrival_time", "seq")
        )
        yield *select_values(
            earliest, *dedup_keys, "seq", "arrival_time"
        ), _payload_size(earliest["payload"])


def producer_health_stream(tables):
    def get_group_key(row):
        hour = row["arrival_time"].replace(minute=0, second=0, microsecond=0)
        return hour, get_attribute(row, default="unknown")

    for group_key, rows in group(tables.messages(), get_group_key).items():
        decoded = [v.decode(row["payload"]) for row in rows]
        yield (
            *group_key,
            len(rows),
            sum(encoding == "base64" for encoding, _ in decoded),
            sum(text is not None and v.repair(text) != text for _, text in decoded),
            sum(row["reason"] is not None for row in rows),
            len(rows) - len(in_time(rows)),
        )


def encrypted_event_archive(tables):
    for row in tables.keyed():
        record = {
            name: None if v.is_empty(value) else value
            for name, value in row["record"].items()
        }
        yield *select_values(row, "seq", "event_time", "quote_id"), v.canonical(
            v.protect(record)
        )


def _conform_records(tables, **converters):
    return [
        (row["seq"], *_convert(row["record"], **converters)) for row in tables.records()
    ]


def _make_conform_job(converter, names):
    return partial(_conform_records, **dict.fromkeys(names.split(), converter))


conform_integers = _make_conform_job(v.to_integer, "age requestNumber installments")
conform_numbers = partial(
    _make_conform_job(v.to_double, "score discountRate"), premium=v.to_decimal
)
conform_booleans = _make_conform_job(v.to_boolean, "accepted paperless")
conform_dates = _make_conform_job(v.to_date, "birthDate coverStart createdAt")
conform_timestamps = _make_conform_job(v.to_instant, "createdAt localAt")
conform_datetimes = _make_conform_job(v.to_wall_time, "createdAt localAt")
conform_strings = partial(
    _make_conform_job(v.to_text, "product documentNumber callTime"), token=v.to_bytes
)
conform_nested_values = partial(_conform_records, holder=v.to_holder, tags=v.to_texts)


def conform_to_table(tables):
    return [
        (row["seq"], row["quote_id"], *_conform_quote_record(row["record"]))
        for row in tables.keyed()
    ]


def rejected_records(tables):
    rejected_rows = [row for row in tables.messages() if row["reason"]]
    return [
        select_values(row, "seq", "message_id", "event_time", "reason")
        for row in rejected_rows
    ]


def _group_by_field(rows):
    entries = [
        {**row, "name": name, "value": value}
        for row in rows
        for name, value in row["record"].items()
    ]
    return group(entries, "name")


def unknown_fields_report(tables):
    for name, entries in _group_by_field(tables.keyed()).items():
        event_times = [entry["event_time"] for entry in entries]
        quote_count = len(group(entries, "quote_id"))
        for target, columns in tables.targets().items():
            if name not in CONTROL | {column["field_name"] for column in columns}:
                yield target, name, len(entries), quote_count, min(event_times), max(
                    event_times
                )


def conversion_failures_report(tables):
    entries_by_field = _group_by_field(tables.keyed())
    for column in tables["target_columns"]:
        if column["field_name"] not in CONTROL | {"processDatetime"}:
            entries = [
                entry
                for entry in entries_by_field[column["field_name"]]
                if not v.is_blank(entry["value"])
            ]
            failed_seqs = [
                e["seq"]
                for e in entries
                if v.cast_to_column_type(e["value"], column) is None
            ]
            column_metadata = select_values(
                column, "target_name", "field_name", "field_type"
            )
            yield *column_metadata, len(entries), len(failed_seqs), min(
                failed_seqs, default=None
            )


def repair_damage_report(tables):
    texts = [
        text
        for _, _, text in decode_payloads(tables)
        if isinstance(v.parse(text), dict)
    ]
    rows = [
        {"record": v.parse(text), "after": v.parse(v.repair(text))} for text in texts
    ]
    for name, entries in _group_by_field(rows).items():
        altered_values = [
            entry["value"]
            for entry in entries
            if entry["after"] is v.INVALID
            or name not in entry["after"]
            or v.canonical(entry["after"][name]) != v.canonical(entry["value"])
        ]
        if altered_values:
            nulled_count = sum(
                value in ("NULL", "None", "NaN") for value in altered_values
            )
            yield name, len(entries), nulled_count, len(altered_values) - nulled_count


def field_drift_report(tables):
    daily_totals = Counter(row["event_time"].date() for row in tables.keyed())
    for name, entries in _group_by_field(tables.keyed()).items():
        for json_type, type_entries in group(
            entries, lambda entry: v.json_type(entry["value"])
        ).items():
            entries_by_day = group(
                type_entries, lambda entry: entry["event_time"].date()
            )
            for day, day_entries in entries_by_day.items():
                prev_day = day - timedelta(days=1)
                prev_share = (
                    len(entries_by_day.get(prev_day, [])) / daily_totals[prev_day]
                    if daily_totals[prev_day]
                    else None
                )
                blank_count = sum(
                    json_type == "string" and v.is_blank(entry["value"])
                    for entry in day_entries
                )
                shares = len(day_entries) / daily_totals[day], prev_share
                yield day, name, json_type, len(
                    day_entries
                ), blank_count, *shares, day == min(entries_by_day)


def suggest_target_columns(tables):
    known_fields = CONTROL | {
        column["field_name"] for column in tables.targets()["quotes"]
    }
    type_checks = {
        "BOOLEAN": lambda value: isinstance(value, bool),
        "INTEGER": lambda value: type(value) is int and v.to_integer(value) is not None,
        "FLOAT": lambda value: v.json_type(value) == "number",
        "DATE": lambda value: v.to_date(value) and not set(value) & {"T", " "},
        "JSON": lambda value: isinstance(value, list | dict),
    }
    for name, entries in _group_by_field(tables.keyed()).items():
        values = [entry["value"] for entry in entries if not v.is_blank(entry["value"])]
        matching_types = [
            field_type
            for field_type, check in type_checks.items()
            if values and all(map(check, values))
        ]
        if name not in known_fields:
            yield name, len(values), [*matching_types, "STRING"][0]


def unprotected_copies_report(tables):
    entries_by_field = _group_by_field(tables.keyed())
    pii_values = {
        select_values(entry, "quote_id", "value")
        for name in v.PERSONAL
        for entry in entries_by_field.pop(name, [])
        if isinstance(entry["value"], str) and not v.is_blank(entry["value"])
    }
    for name, entries in entries_by_field.items():
        string_entries = [entry for entry in entries if isinstance(entry["value"], str)]
        if pii_copies := [
            entry
            for entry in string_entries
            if select_values(entry, "quote_id", "value") in pii_values
        ]:
            yield name, len(pii_copies), len(group(pii_copies, "quote_id"))

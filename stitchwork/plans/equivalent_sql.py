"""Reference SQL, in the DuckDB dialect, for the jobs that can be expressed in SQL.

Each query reads views named after the input tables and returns the same rows as the job of the
same name. The queries favour clarity over performance; the tests compare job output against them.
"""

from collections.abc import Iterable

from stitchwork.plans.dataset import (
    EVENT_VALUE_COLUMNS,
    PERSONAL_COLUMNS,
    STORED_VALUE_COLUMNS,
)

_SPACE = r"[\t-\r\x85\p{Z}]*"
_DELAY = "epoch_us(arrival_time) - epoch_us(event_time)"
_IN_TIME = f"{_DELAY} <= 420000000"
_ANSWER = ("product", "premium", "accepted")


def _is_blank_sql(text: str) -> str:
    return f"regexp_full_match(lower({text}), '{_SPACE}(null|none)?{_SPACE}')"


def _is_non_empty_sql(text: str) -> str:
    return f"{text} NOT IN ('', 'null')"


def _floor_timestamp_sql(timestamp: str, seconds: int) -> str:
    return f"make_timestamptz(epoch_us({timestamp}) - epoch_us({timestamp}) % {seconds}000000)"


def _last(columns: Iterable[str], order: str = "event_time, seq") -> str:
    return ", ".join(
        f"last({name} ORDER BY {order}) FILTER ({_is_non_empty_sql(f'{name}::VARCHAR')}) AS {name}"
        for name in columns
    )


def _decode_base64_sql(text: str) -> str:
    base64_chars = f"regexp_replace({text}, '[^A-Za-z0-9+/=]', '', 'g')"
    return f"""CASE WHEN strlen({text}) = length({text}) AND length({base64_chars}) % 4 = 0
        AND regexp_full_match({base64_chars}, '[^=]*={{0,2}}') THEN from_base64({base64_chars}) END"""


_KEYED = f"SELECT * FROM quote_events WHERE NOT {_is_blank_sql('quote_id')}"


def _sessionize_sql(
    events: str = _KEYED, gap: str = "300", keys: str = "quote_id"
) -> str:
    """Build a query that adds the session start and end to each event."""
    return f"""
        SELECT *, max(event_time) OVER (PARTITION BY {keys}, session_start) + to_seconds({gap})
            AS session_end
        FROM (
            SELECT *, max(event_time) FILTER (opens) OVER (PARTITION BY {keys} ORDER BY event_time)
                AS session_start
            FROM (
                SELECT *, coalesce(
                    lag(event_time) OVER (PARTITION BY {keys} ORDER BY event_time)
                        + to_seconds({gap}) <= event_time, true) AS opens
                FROM ({events})))"""


def _merge_sessions_sql(columns: Iterable[str], events: str = _KEYED) -> str:
    return f"""
        SELECT quote_id, session_start, session_end, count(*) AS event_count, {_last(columns)}
        FROM ({_sessionize_sql(events)}) GROUP BY quote_id, session_start, session_end"""


SESSIONIZE = f"""
    SELECT seq, quote_id, event_time, session_start, session_end,
        dense_rank() OVER (PARTITION BY quote_id, session_start ORDER BY event_time, seq)
            AS event_number
    FROM ({_sessionize_sql()})"""

SESSION_SUMMARY = f"""
    SELECT quote_id, session_start, session_end,
        row_number() OVER (PARTITION BY quote_id ORDER BY session_start) AS session_number,
        count(*) AS event_count, count(DISTINCT seq) AS distinct_events,
        first(event_name ORDER BY event_time, seq) AS first_event,
        last(event_name ORDER BY event_time, seq) AS last_event
    FROM ({_sessionize_sql()}) GROUP BY quote_id, session_start, session_end"""

MERGE_LAST_NON_EMPTY = _merge_sessions_sql(EVENT_VALUE_COLUMNS)

_SITE_EVENTS = "SELECT *, ts AS event_time FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL"
USER_EVENT_SESSIONS = f"""
    SELECT user_id, session_start, session_end, count(*) AS event_count,
        last(event_type ORDER BY ts, event_id, event_type) FILTER ({_is_non_empty_sql("event_type")})
            AS last_event_type,
        last(value ORDER BY ts, event_id, value)
            FILTER (event_type = 'purchase' AND value IS NOT NULL) AS last_purchase_value
    FROM ({_sessionize_sql(_SITE_EVENTS, "21600", "user_id")})
    GROUP BY user_id, session_start, session_end"""

_SO_FAR = {
    name: f"last_value(CASE WHEN {_is_non_empty_sql(name)} THEN {name} END IGNORE NULLS) OVER so_far"
    for name in EVENT_VALUE_COLUMNS
}
RUNNING_SESSION_STATE = f"""
    SELECT DISTINCT seq, quote_id, session_start,
        {", ".join(f"{_SO_FAR[n]} AS {n}" for n in ("product", "age", "premium", "accepted"))},
        list_count([{", ".join(_SO_FAR.values())}])::INT AS filled_count
    FROM ({_sessionize_sql()})
    WINDOW so_far AS (PARTITION BY quote_id, session_start ORDER BY event_time, seq)"""

MERGE_CONFLICTS_REPORT = f"""
    WITH candidates AS (
        UNPIVOT ({_sessionize_sql()}) ON {", ".join(EVENT_VALUE_COLUMNS)} INTO NAME column_name VALUE text),
    sessions AS (
        SELECT column_name, count(DISTINCT text) AS variants,
            last(text ORDER BY event_time, seq) AS winner,
            last(text ORDER BY arrival_time, seq) AS last_arrived,
            bool_or(NOT {_is_blank_sql("text")}) AS has_real
        FROM candidates WHERE {_is_non_empty_sql("text")} GROUP BY column_name, quote_id, session_start)
    SELECT column_name, count(winner) AS filled_sessions,
        count(*) FILTER (variants > 1) AS conflicting_sessions,
        count(*) FILTER (winner <> last_arrived) AS order_sensitive_sessions,
        count(*) FILTER (has_real AND {_is_blank_sql("winner")}) AS blanked_sessions
    FROM unnest({list(EVENT_VALUE_COLUMNS)}) names(column_name) LEFT JOIN sessions USING (column_name)
    GROUP BY column_name"""

_GAPS = "unnest([60, 120, 300, 600, 1800, 3600])"
_PER_GAP = (
    f"SELECT DISTINCT seq, quote_id, event_time, {_GAPS} AS gap_seconds FROM ({_KEYED})"
)
SESSION_GAP_SWEEP = f"""
    WITH sessions AS (
        SELECT gap_seconds, quote_id, count(*) AS size,
            (epoch_us(max(event_time)) - epoch_us(session_start)) / 1e6 AS active,
            count(*) OVER (PARTITION BY gap_seconds, quote_id) AS of_quote
        FROM ({_sessionize_sql(_PER_GAP, "gap_seconds", "gap_seconds, quote_id")})
        GROUP BY gap_seconds, quote_id, session_start)
    SELECT gap_seconds, count(size) AS session_count,
        count(*) FILTER (size = 1) AS single_event_sessions,
        count(DISTINCT quote_id) FILTER (of_quote > 1) AS split_quotes,
        max(size) AS max_events, avg(active) AS mean_active_seconds
    FROM {_GAPS} gaps(gap_seconds) LEFT JOIN sessions USING (gap_seconds) GROUP BY gap_seconds"""

OPEN_SESSIONS_OVER_TIME = f"""
    WITH placed AS ({_sessionize_sql()}),
    minutes AS (
        SELECT quote_id, session_start,
            unnest(range({_floor_timestamp_sql("session_start", 60)}, session_end, INTERVAL 1 MINUTE))
                AS minute_at
        FROM (SELECT DISTINCT quote_id, session_start, session_end FROM placed)),
    held AS (
        SELECT minute_at, count(*) AS size
        FROM minutes JOIN placed USING (quote_id, session_start)
        WHERE event_time <= minute_at GROUP BY minute_at, quote_id)
    SELECT minute_at, count(*) AS open_sessions, sum(size)::BIGINT AS held_events,
        max(size) AS largest_session
    FROM held GROUP BY minute_at"""

_STEPS = "['start', 'identify', 'contact', 'details', 'price', 'decide']"
QUOTE_FUNNEL = f"""
    WITH sessions AS (
        SELECT {_last(["product"])}, max(list_position({_STEPS}, event_name)) AS furthest
        FROM ({_sessionize_sql()}) GROUP BY quote_id, session_start)
    SELECT coalesce(product, '') AS product, step_number, {_STEPS}[step_number] AS step_name,
        count(*) FILTER (furthest >= step_number) AS reached_sessions,
        count(*) FILTER (furthest = step_number) AS stopped_sessions
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step_number FROM sessions WHERE furthest > 0)
    GROUP BY 1, 2"""

BOUND_LATENESS = f"""
    SELECT seq, quote_id, {_DELAY} AS delay_us,
        CASE WHEN delay_us < 300000000 THEN 'on_time' WHEN {_IN_TIME} THEN 'late' ELSE 'dropped' END
            AS status
    FROM ({_KEYED})"""

EMIT_CLOSED_SESSIONS = f"""
    SELECT * FROM ({_merge_sessions_sql(_ANSWER, f"{_KEYED} AND {_IN_TIME}")})
    WHERE session_end + INTERVAL 420 SECOND
        < (SELECT max(event_time) FROM ({_KEYED} AND {_IN_TIME}))"""

REPAIR_LATE_SESSIONS = f"""
    WITH streamed AS ({_merge_sessions_sql(_ANSWER, f"{_KEYED} AND {_IN_TIME}")}),
    complete AS ({_merge_sessions_sql(_ANSWER)}),
    differing AS (FROM complete EXCEPT FROM streamed)
    SELECT quote_id, session_start, session_end, change_kind, event_count, {", ".join(_ANSWER)}
    FROM (
        SELECT *, 'insert' AS change_kind
        FROM differing ANTI JOIN streamed USING (quote_id, session_start)
        UNION ALL
        SELECT *, 'update' FROM differing SEMI JOIN streamed USING (quote_id, session_start)
        UNION ALL
        SELECT *, 'delete' FROM streamed ANTI JOIN complete USING (quote_id, session_start))"""

WATERMARK_LAG_AUDIT = f"""
    SELECT {_floor_timestamp_sql("arrival_time", 3600)} AS arrival_hour, count(*) AS event_count,
        count(*) FILTER (behind > 0) AS out_of_order,
        count(*) FILTER (behind > 120000000) AS over_120s,
        count(*) FILTER (behind > 420000000) AS over_420s, max(behind) AS max_lag_us
    FROM (
        SELECT arrival_time,
            epoch_us(max(event_time) OVER (ORDER BY arrival_time, seq)) - epoch_us(event_time)
                AS behind
        FROM (SELECT DISTINCT seq, arrival_time, event_time FROM ({_KEYED})))
    GROUP BY 1"""

READ_MESSAGES = """
    SELECT seq, message_id, event_time, arrival_time, ordering_key,
        make_timestamp(epoch_us(event_time))::DATE AS event_date,
        octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256,
        coalesce(cardinality(attributes), 0)::INT AS attribute_count
    FROM quote_messages"""

DROP_REDELIVERIES = f"""
    SELECT message_id, event_time, seq, arrival_time, octet_length(payload) AS payload_bytes
    FROM quote_messages WHERE {_IN_TIME}
    QUALIFY row_number() OVER (PARTITION BY message_id, event_time ORDER BY arrival_time, seq) = 1
"""

DECODE_PAYLOADS = f"""
    SELECT seq,
        CASE WHEN plain THEN 'plain' WHEN unwrapped IS NULL THEN 'undecodable' ELSE 'base64' END
            AS encoding,
        CASE WHEN plain THEN sent ELSE unwrapped END AS payload_text
    FROM (
        SELECT seq, sent, regexp_matches(sent, '^{_SPACE}\\{{') AS plain,
            try(decode({_decode_base64_sql("sent")})) AS unwrapped
        FROM (SELECT seq, try(decode(payload)) AS sent FROM quote_messages))"""

REPAIR_PAYLOADS = f"""
    SELECT seq,
        payload_text.replace('NULL', 'null').replace('None', 'null').replace('NaN', 'null')
            .replace(chr(10), '').regexp_replace(',{_SPACE}\\}}', '}}', 'g') AS repaired_text,
        repaired_text <> payload_text AS changed
    FROM ({DECODE_PAYLOADS}) WHERE payload_text IS NOT NULL"""

_NULLED = (
    f"CASE WHEN NOT {_is_blank_sql(n)} THEN {n} END AS {n}"
    for n in ("quote_id", *EVENT_VALUE_COLUMNS)
)
NORMALIZE_NULLS = f"SELECT seq, {', '.join(_NULLED)} FROM quote_events"

MERGE_PARTIAL_RECORDS = f"""
    SELECT quote_id, min(session_start) AS first_start, max(session_end) AS last_end,
        count(DISTINCT row_id) AS row_count, {_last(STORED_VALUE_COLUMNS, "session_end, row_id")}
    FROM stored_quotes GROUP BY quote_id"""

CIPHERTEXT_EQUALITY_REPORT = f"""
    WITH decoded AS (
        SELECT quote_id, column_name, {_decode_base64_sql("text")} AS data
        FROM (UNPIVOT stored_quotes ON {", ".join(PERSONAL_COLUMNS)}
            INTO NAME column_name VALUE text)),
    variants AS (
        SELECT column_name, count(DISTINCT quote_id) AS holders,
            count(*) OVER (PARTITION BY column_name, hex(data)[:32]) AS alike
        FROM decoded WHERE octet_length(data) > 0 AND octet_length(data) % 16 = 0
        GROUP BY column_name, data)
    SELECT column_name, count(holders) AS distinct_values,
        count(*) FILTER (holders > 1) AS shared_values, coalesce(max(holders), 0) AS max_quotes,
        count(*) FILTER (alike > 1) AS shared_first_block
    FROM unnest({list(PERSONAL_COLUMNS)}) names(column_name) LEFT JOIN variants USING (column_name)
    GROUP BY column_name"""

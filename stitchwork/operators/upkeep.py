"""Session table maintenance: daily loads, late-event reconciliation, upserts and reject replay."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from stitchwork.functions import fields
from stitchwork.functions.text import named
from stitchwork.operators import records
from stitchwork.operators.merge import ColumnMerge, merge_rows_by_key
from stitchwork.operators.protect import EncryptionPolicy
from stitchwork.operators.sessions import (
    END,
    START,
    SessionConfig,
    assign_session_starts,
    merge_spans,
    build_bucket_spans,
)
from stitchwork.operators.summaries import build_merge_aggs
from stitchwork.sources.folders import Location, create_scratch_dir
from stitchwork.sources.tables import (
    DELETED,
    REVISION,
    AppendTable,
    SnapshotTable,
    UpsertTable,
)


class DailySessionTable:
    """A session table that is loaded incrementally, one UTC arrival date at a time.

    Each value is stored with its event's timestamp and sequence number, so days can be merged
    into the existing sessions in any order without rereading previously loaded days.
    """

    def __init__(
        self,
        location: Location,
        events: DataFrame,
        rule: SessionConfig,
        columns: Sequence[str],
        protection: EncryptionPolicy,
    ):
        self._events = events.filter(rule.has_key())
        self._rule = rule
        self._merge = ColumnMerge(events.schema, columns, rule.time, rule.order)
        self._summaries = self._merge.with_count
        pii_columns = [
            self._merge.summary_of(name) for name in columns if name in protection.names
        ]
        self._sealed = {
            name: col(name).withField(
                "value", protection.cipher.encrypt(col(f"{name}.value"))
            )
            for name in pii_columns
        }
        self._table = UpsertTable(location, [rule.key, START])
        self._table.create(self._spans(self._events).schema)

    def _spans(self, events: DataFrame) -> DataFrame:
        return build_bucket_spans(events, self._rule, self._summaries).withColumns(
            self._sealed
        )

    def load(self, day: date, events: DataFrame | None = None) -> None:
        """Merge the events that arrived on ``day`` into the table. Skip days already loaded.

        :param events: optional subset of the source that covers the whole day, to avoid a full scan
        """
        if self._table.has(day.isoformat()):
            return
        rule = self._rule
        events = self._events if events is None else events.filter(rule.has_key())
        day_start = datetime.combine(day, time(), UTC)
        arrival = col(rule.arrival)
        events = events.filter(
            (arrival >= day_start) & (arrival < day_start + timedelta(days=1))
        )
        with create_scratch_dir(events.sparkSession, "day") as scratch:
            self._merge_in(scratch.store(self._spans(events)), day.isoformat())

    def _merge_in(self, new_spans: DataFrame, commit_id: str) -> None:
        rule = self._rule
        min_starts = new_spans.groupBy(col(rule.key).alias("_key")).agg(
            F.min(START).alias("_first")
        )
        # Sessions only grow, so any that ended before their key's earliest new event are unaffected.
        may_overlap = (col(rule.key) == col("_key")) & (col(END) > col("_first"))
        existing = self._table.read(
            lambda df: df.join(min_starts, may_overlap, "left_semi")
        )
        spans = new_spans.unionByName(
            existing.withColumn("_was", col(START)), allowMissingColumns=True
        )
        updated_sessions = (
            assign_session_starts(spans, rule.key)
            .groupBy(rule.key, START)
            .agg(
                F.max(END).alias(END),
                *build_merge_aggs(self._summaries),
                collect_list("_was").alias("_absorbed"),
                bool_or(isnull("_was")).alias("_has_news"),
            )
            .filter("_has_news")
        )
        # Upsert each merged session by its start time, and delete superseded rows with other starts.
        starts = updated_sessions.withColumn(
            "_at", explode(array_union(array(START), "_absorbed"))
        )
        changes = starts.withColumns(
            {DELETED: col("_at") != col(START), START: col("_at")}
        )
        self._table.upsert(changes.drop("_at", "_absorbed", "_has_news"), commit_id)

    def read(self) -> DataFrame:
        return self._merge.finish(self._table.read())


def diff_sessions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the changed sessions, with ``change_kind`` set to insert, update or delete.

    Deleted sessions keep their old values.
    """
    join_keys = [key, START]
    values = struct(*[named(name) for name in after.columns if name not in join_keys])
    old = before.select(*join_keys, values.alias("old"))
    new = after.select(*join_keys, values.alias("new"))
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    diff_df = old.join(new, join_keys, "full").filter("NOT old <=> new")
    changes = diff_df.withColumns(
        {"change_kind": change_kind, "row": coalesce("new", "old")}
    )
    return changes.select(*join_keys, "row.*", "change_kind")


def reconcile_late_events(
    table: UpsertTable,
    change_log: AppendTable,
    events: DataFrame,
    rule: SessionConfig,
    columns: Sequence[str],
) -> DataFrame:
    """Recompute sessions for keys with events past the allowed lateness, and apply the diff.

    Returns the changes, which are also appended to ``change_log``. Other keys are left unchanged.
    """
    keyed_events = events.filter(rule.has_key())
    merge = ColumnMerge(events.schema, columns, rule.time, rule.order)
    with create_scratch_dir(events.sparkSession, "late-keys") as scratch:
        late_keys = scratch.store(
            keyed_events.filter(~rule.in_time()).select(rule.key).distinct()
        )

        def filter_to_late_keys(df: DataFrame) -> DataFrame:
            return df.join(late_keys, rule.key, "left_semi")

        # Pre-aggregate to avoid skew: joining raw events would shuffle a hot key into one task.
        spans = filter_to_late_keys(
            build_bucket_spans(keyed_events, rule, merge.with_count)
        )
        recomputed = merge.finish(merge_spans(spans, [rule.key], merge.with_count))
        changes = diff_sessions(table.read(filter_to_late_keys), recomputed, rule.key)
        commit_id = f"repair-{len(change_log.create(changes.schema).commits())}"
        change_log.append(changes, commit_id)
    logged_changes = change_log.read([commit_id])
    flagged_changes = logged_changes.withColumn(DELETED, col("change_kind") == "delete")
    table.upsert(flagged_changes.drop("change_kind"), commit_id)
    return logged_changes


def create_current_rows_table(
    location: Location, key: str, columns: Sequence[str]
) -> UpsertTable:
    """Return a table with one compacted row per key, where upserted nulls never overwrite values."""

    def merge_revisions(df: DataFrame) -> DataFrame:
        aggs = {
            "first_start": F.min("first_start"),
            "last_end": F.max("last_end"),
            "row_count": F.sum("row_count"),
        }
        return merge_rows_by_key(df, key, columns, [REVISION], aggs)

    return UpsertTable(location, [key], merge_revisions)


def replay_rejects(quarantine: SnapshotTable, recovered: AppendTable) -> None:
    """Retry quarantined undecodable messages with tolerant decoding.

    Messages that now parse to a keyed record move to ``recovered`` with a normalized payload that
    a backfill can load. The rest stay quarantined, marked as ``retried``, with an updated reason.
    """
    quarantined = quarantine.read()
    if "retried" not in quarantined.columns:
        quarantined = quarantined.withColumn("retried", lit(False))
    should_retry = (col("reason") == records.UNDECODABLE) & ~col("retried")
    classified = records.classify(quarantined.filter(should_retry), tolerant=True)
    clean_payload = when(
        isnull("reason"), fields.record_json(col("record")).cast("binary")
    )
    results = classified.withColumns(
        {"payload": coalesce(clean_payload, "payload"), "retried": lit(True)}
    )
    with create_scratch_dir(quarantined.sparkSession, "retried") as scratch:
        retried = scratch.store(results.select(*quarantined.columns, "key"))
        valid_df = retried.filter("reason IS NULL").drop("reason", "retried")
        newly_recovered = valid_df.join(
            recovered.create(valid_df.schema).read(), "seq", "left_anti"
        )
        recovered.append(newly_recovered, f"replay-{len(recovered.commits())}")
        invalid_df = retried.filter("reason IS NOT NULL").drop("key")
        quarantine.replace(quarantined.filter(~should_retry).unionByName(invalid_df))

"""Backfills newly added columns in the existing rows of a session table."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, struct
from pyspark.sql.types import StructType

from stitchwork.functions.text import named
from stitchwork.functions.times import period_start
from stitchwork.operators.merge import FieldMerge
from stitchwork.operators.session_job import SessionJob
from stitchwork.operators.sessions import END, START
from stitchwork.operators.summaries import build_partial_aggs
from stitchwork.sources.tables import UpsertTable


def fill_added_columns(
    job: SessionJob, messages_df: DataFrame, table: UpsertTable, columns: Sequence[str]
) -> None:
    """Backfill ``columns`` for each stored session from the messages within its time range.

    Late messages are included. Only rows that receive a value are upserted, in a single commit,
    and other columns are unchanged. Calling this again for the same columns is a no-op.
    """
    commit_id = (
        "fill-" + hashlib.sha256(repr(sorted(columns)).encode()).hexdigest()[:16]
    )
    if table.has(commit_id):
        return
    rule = job.rule
    stored_df = table.read()
    key = named(job.key_field)
    added_schema = StructType([table.schema()[name] for name in columns])
    job.protection.check_target(added_schema)

    # Joining on time slot limits skew from hot keys, and each message matches at most two sessions.
    slots = sequence(
        period_start(START, rule.gap), period_start(END, rule.gap), lit(rule.gap)
    )
    sessions_df = stored_df.select(key.cast("string").alias(rule.key), START, END)
    sessions_df = sessions_df.withColumn("_slot", explode(slots))
    populated_df = job.usable_records(messages_df, columns).filter("size(record) > 1")
    merge = FieldMerge(columns, rule)
    event_time = col(rule.time)
    slotted_df = merge.prepare(populated_df).withColumn("_slot", rule.slot())
    within_bounds = (event_time >= col(START)) & (event_time < col(END))
    matched_df = slotted_df.join(sessions_df, [rule.key, "_slot"]).filter(within_bounds)
    merged_df = merge.finish(
        matched_df.groupBy(rule.key, START).agg(*build_partial_aggs(merge.summaries))
    )

    session_key = struct(rule.key, START).alias("_session")
    values_df = job.conformer(added_schema)(job.encrypt(merged_df), session_key)
    stored_session_key = struct(key.cast("string").alias(rule.key), START)
    backfilled_df = (
        stored_df.drop(*columns)
        .withColumn("_session", stored_session_key)
        .join(values_df, "_session")
    )
    table.upsert(backfilled_df.drop("_session"), commit_id)

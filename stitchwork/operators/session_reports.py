"""Reports on sessions: what they hold, how they were merged, and what other settings would do.

Every function takes keyed events. Rows that are equal in the rule's order column are copies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    lead,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from stitchwork.functions.text import is_blank, is_filled
from stitchwork.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    add_micros,
    utc_hour,
)
from stitchwork.operators.chunks import add_preceding_max
from stitchwork.operators.frames import repeat_rows, fill_missing_keys
from stitchwork.operators.merge import EVENT_COUNT, ColumnMerge, has_value
from stitchwork.operators.sessions import (
    DUPLICATE_COUNT,
    END,
    START,
    SessionConfig,
    assign_session_starts,
    merge_spans,
    build_bucket_spans,
    aggregate_sessions,
    compute_running_aggregates,
)
from stitchwork.operators.summaries import (
    bit_or_agg,
    max_agg,
    last_where_agg,
    min_agg,
    row_count,
    with_sort_key,
    sum_agg,
)

_MASK_BITS = 63


def number_events(events: DataFrame, config: SessionConfig) -> DataFrame:
    """Add session bounds and a per-session ``event_number``. Duplicates share the same number."""
    return repeat_rows(
        compute_running_aggregates(events, config, {"event_number": row_count()}),
        DUPLICATE_COUNT,
    )


def describe_sessions(
    events: DataFrame, config: SessionConfig, step_column: str
) -> DataFrame:
    """Return each session's number within its key, event counts, and first and last step."""
    deduplicated_df = events.groupBy(
        config.key, config.time, config.order, step_column
    ).count()
    sortable_step = with_sort_key(col(step_column), config.time, config.order)
    aggregators = {
        EVENT_COUNT: sum_agg(col("count")),
        "distinct_events": row_count(),
        "first_event": min_agg(sortable_step),
        "last_event": max_agg(sortable_step),
    }
    session_number = row_number().over(Window.partitionBy(config.key).orderBy(START))
    return aggregate_sessions(deduplicated_df, config, aggregators).select(
        config.key,
        START,
        END,
        session_number.cast("long").alias("session_number"),
        EVENT_COUNT,
        "distinct_events",
        col("first_event.value").alias("first_event"),
        col("last_event.value").alias("last_event"),
    )


def compute_running_merge(
    events: DataFrame,
    config: SessionConfig,
    output_columns: Sequence[str],
    counted_columns: Sequence[str],
) -> DataFrame:
    """For each distinct event, return the running merge of ``output_columns`` and the number of
    ``counted_columns`` populated so far in its session."""
    bitmasks = {}
    for offset in range(0, len(counted_columns), _MASK_BITS):
        mask_columns = counted_columns[offset : offset + _MASK_BITS]
        bits = [
            when(has_value(events.schema, name), 1 << bit).otherwise(0)
            for bit, name in enumerate(mask_columns)
        ]
        bitmasks[f"_filled_{offset}"] = sum(bits, expr("0L"))
    projected_df = events.withColumns(bitmasks).select(
        config.key, config.time, config.order, *output_columns, *bitmasks
    )
    merger = ColumnMerge(events.schema, output_columns, config.time, config.order)
    aggregators = {
        **merger.summaries,
        **{name: bit_or_agg(col(name)) for name in bitmasks},
    }
    filled_count = sum((bit_count(name) for name in bitmasks), lit(0))
    running_df = merger.finish(
        compute_running_aggregates(projected_df, config, aggregators)
    )
    return running_df.select(
        config.order,
        config.key,
        START,
        *output_columns,
        filled_count.alias("filled_count"),
    )


def count_merge_conflicts(
    events: DataFrame, config: SessionConfig, columns: Sequence[str]
) -> DataFrame:
    """For each string column, count the sessions that have a value, conflicting values, a merged
    value that would differ in arrival order, or a blank value that overwrites a non-blank one.
    """
    metadata_columns = config.key, config.time, config.order, config.arrival
    values = map_from_arrays(lit(list(columns)), array(*columns))
    candidates = map_filter(values, lambda _, value: is_filled(value))
    # Use explode_outer because events without candidate values still affect session boundaries.
    unpivoted_df = events.select(
        *metadata_columns, explode_outer(candidates).alias("column_name", "value")
    )
    value = col("value")
    aggregators = {
        "lowest": min_agg(value),
        "highest": max_agg(value),
        "winner": max_agg(with_sort_key(value, config.time, config.order)),
        "last_arrived": max_agg(with_sort_key(value, config.arrival, config.order)),
        "has_real": max_agg(~is_blank(value)),
    }
    sessions = aggregate_sessions(
        unpivoted_df, config, aggregators, per=["column_name"]
    )
    merged_value = col("winner.value")
    counts_df = (
        sessions.filter("column_name IS NOT NULL")
        .groupBy("column_name")
        .agg(
            count("*").alias("filled_sessions"),
            count_if(expr("lowest != highest")).alias("conflicting_sessions"),
            count_if(merged_value != col("last_arrived.value")).alias(
                "order_sensitive_sessions"
            ),
            count_if(col("has_real") & is_blank(merged_value)).alias(
                "blanked_sessions"
            ),
        )
    )
    return fill_missing_keys(counts_df, columns)


def sweep_session_gaps(
    events: DataFrame, config: SessionConfig, gaps: Sequence[int]
) -> DataFrame:
    """Report the number and size of the sessions produced by each candidate gap, in seconds.

    Events are scanned once and pre-aggregated into spans using the smallest gap, since a larger
    gap can never split those spans.
    """
    min_gap_config = SessionConfig(config.key, min(gaps), config.time, config.order)
    deduplicated_df = events.select(config.key, config.time, config.order).distinct()
    aggregators = {EVENT_COUNT: row_count()}
    spans = build_bucket_spans(
        deduplicated_df, min_gap_config, aggregators
    ).repartition(config.key)
    gap_micros = col("gap_seconds").cast("long") * MICROS_PER_SECOND
    spans_per_gap = spans.withColumn("gap_seconds", explode(lit(sorted(set(gaps)))))
    extended_spans = spans_per_gap.withColumn(
        END, add_micros(col(END), gap_micros - min_gap_config.gap)
    )
    key_stats_df = (
        merge_spans(extended_spans, [config.key, "gap_seconds"], aggregators)
        .groupBy(config.key, "gap_seconds")
        .agg(
            count("*").alias("sessions"),
            count_if(col(EVENT_COUNT) == 1).alias("singles"),
            F.max(EVENT_COUNT).alias("largest"),
            F.sum(micros_between(START, END) - gap_micros).alias("active"),
        )
    )
    active_seconds = (
        F.sum(col("active").cast("decimal(20,0)")).cast("double") / MICROS_PER_SECOND
    )
    report_df = key_stats_df.groupBy("gap_seconds").agg(
        F.sum("sessions").alias("session_count"),
        F.sum("singles").alias("single_event_sessions"),
        count_if(col("sessions") > 1).alias("split_quotes"),
        F.max("largest").alias("max_events"),
        (active_seconds / F.sum("sessions")).alias("mean_active_seconds"),
    )
    return fill_missing_keys(
        report_df, gaps, leave_null=("max_events", "mean_active_seconds")
    )


def count_open_sessions(events: DataFrame, config: SessionConfig) -> DataFrame:
    """Count open sessions and their events so far at each minute boundary with an open session."""
    next_minute = period_start(
        add_micros(col(config.time), MICROS_PER_MINUTE - 1), MICROS_PER_MINUTE
    )
    aggregators = {EVENT_COUNT: row_count()}
    spans = build_bucket_spans(
        events.withColumn("minute", next_minute), config, aggregators, per=["minute"]
    )
    session_window = Window.partitionBy(config.key, START).orderBy(END)
    # A span's running count is valid from its minute until the next span's minute or the session end.
    valid_until = coalesce(lead("minute").over(session_window), unix_micros(END))
    intervals_df = assign_session_starts(spans, config.key).select(
        "minute",
        valid_until.alias("until"),
        F.sum(EVENT_COUNT).over(session_window).alias("held"),
    )
    per_minute_df = intervals_df.filter("minute < until").select(
        explode(expr(f"sequence(minute, until - 1, {MICROS_PER_MINUTE}L)")).alias(
            "minute"
        ),
        "held",
    )
    return per_minute_df.groupBy(timestamp_micros("minute").alias("minute_at")).agg(
        count("*").alias("open_sessions"),
        F.sum("held").alias("held_events"),
        F.max("held").alias("largest_session"),
    )


def compute_funnel(
    events: DataFrame,
    config: SessionConfig,
    group_column: str,
    step_column: str,
    steps: Sequence[str],
) -> DataFrame:
    """Count the sessions that reached and stopped at each funnel step, grouped by the merged
    value of ``group_column`` ("" if missing)."""
    step_names = lit(list(steps))
    aggregators = {
        "furthest": max_agg(array_position(step_names, col(step_column))),
        "_last": last_where_agg(
            has_value(events.schema, group_column),
            col(group_column),
            config.time,
            config.order,
        ),
    }
    sessions = aggregate_sessions(events, config, aggregators).filter("furthest > 0")
    stopped_counts = array(
        *[expr(f"count_if(furthest = {i + 1})") for i in range(len(steps))]
    )
    grouped = sessions.groupBy(expr("coalesce(_last.value, '')").alias(group_column))
    per_step_df = grouped.agg(stopped_counts.alias("stopped")).select(
        "*", posexplode(step_names)
    )
    return per_step_df.select(
        group_column,
        expr("pos + 1 AS step_number"),
        col("col").alias("step_name"),
        aggregate(
            F.slice("stopped", col("pos") + 1, len(steps)),
            expr("0L"),
            lambda acc, x: acc + x,
        ).alias("reached_sessions"),
        expr("stopped[pos] AS stopped_sessions"),
    )


def compute_watermark_lag(
    events: DataFrame, config: SessionConfig, thresholds: Sequence[int]
) -> DataFrame:
    """Report, per arrival hour, how far events lag the maximum event time seen before they arrived.

    :param thresholds: candidate watermark delays in seconds; each adds a count of events exceeding it
    """
    deduplicated_df = events.select(
        config.arrival, config.order, config.time
    ).distinct()
    with_max_time_df = add_preceding_max(
        deduplicated_df, config.time, "newest", config.arrival, config.order
    )
    lag = greatest(micros_between(config.time, "newest"), lit(0))
    return with_max_time_df.groupBy(utc_hour(config.arrival).alias("arrival_hour")).agg(
        count("*").alias(EVENT_COUNT),
        count_if(lag > 0).alias("out_of_order"),
        *[
            count_if(lag > seconds * MICROS_PER_SECOND).alias(f"over_{seconds}s")
            for seconds in thresholds
        ],
        F.max(lag).alias("max_lag_us"),
    )

"""Session windows with an on-time firing, plus a late firing for each accepted late event.

Each event opens a window one gap long, which merges with any overlapping, unexpired windows for
its key. A window expires when the watermark (``clock``), which tracks arrival time, passes its end
by more than the allowed lateness. It fires when the watermark reaches its end, and immediately
after any event that leaves its end behind the watermark. A *pane* is the set of events in one
firing.

Window merging depends on arrival order, so each key needs a short sequential pass. That pass reads
only timestamps, and runs after events that cannot affect it have been pre-aggregated in parallel.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stitchwork.operators.merge import EVENT_COUNT
from stitchwork.operators.sessions import END, START, SessionConfig
from stitchwork.operators.summaries import (
    Aggregators,
    build_merge_aggs,
    max_agg,
    min_agg,
    row_count,
)

POSITION = "_position"
LAST_SEQ = "last_seq"
SALTS = 64


def position(rule: SessionConfig) -> Column:
    """Return an event's stream position: its arrival time in microseconds and sequence number."""
    return array(unix_micros(rule.arrival), rule.order)


def _build_pane_aggregates(
    rule: SessionConfig, aggregators: Aggregators
) -> Aggregators:
    event_micros = unix_micros(rule.time)
    return {
        START: min_agg(event_micros),
        END: max_agg(event_micros + rule.gap),
        EVENT_COUNT: row_count(),
        LAST_SEQ: max_agg(col(rule.order)),
        **aggregators,
    }


def _steps(
    events: DataFrame, rule: SessionConfig, aggregators: Aggregators
) -> DataFrame:
    """Pre-aggregate events into steps. An event is combined with earlier arrivals in its time
    bucket if their window has not ended yet and the event does not move the window start.

    Such an event belongs to the same pane regardless of other arrivals, and cannot overlap an
    earlier window. This also holds for any subset of events, so buckets are salted to reduce skew.
    """
    salt = pmod(xxhash64(rule.order), lit(SALTS))
    salted_df = events.select(
        rule.key,
        array(rule.slot(), salt).alias("_cell"),
        position(rule).alias(POSITION),
        *[aggregator.value.alias(name) for name, aggregator in aggregators.items()],
    ).distinct()
    bucket_window = Window.partitionBy(rule.key, "_cell").orderBy(POSITION)
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    running_bounds = {
        "_from": F.min(START).over(preceding_window),
        "_until": F.max(END).over(preceding_window),
    }
    is_step_start = f"_from IS NULL OR {START} < _from OR _until <= {POSITION}[0]"
    step_position = F.max(expr(f"CASE WHEN {is_step_start} THEN {POSITION} END")).over(
        bucket_window
    )
    assigned_df = salted_df.withColumns(running_bounds).withColumn(
        POSITION, step_position
    )
    return (
        assigned_df.groupBy(rule.key, "_cell", POSITION)
        .agg(*build_merge_aggs(aggregators))
        .drop("_cell")
    )


def _merge_windows(steps: DataFrame, key: str, allowed_lateness: int) -> DataFrame:
    """Extend each step's bounds to those of its merged window, and assign it a pane ID."""

    def assign_panes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, windows, step_count = None, [], 0
        for batch in batches:
            starts, ends, pane_ids = [], [], []
            columns = (batch[name].to_pylist() for name in (key, POSITION, START, END))
            for row_key, (arrival, _), start, end in zip(*columns):
                if row_key != current_key:
                    current_key, windows, step_count = row_key, [], 0
                active = [
                    window
                    for window in windows
                    if window[1] + allowed_lateness >= arrival
                ]
                overlapping = [
                    window for window in active if window[0] < end and start < window[1]
                ]
                step_count += 1
                pane_id = next(
                    (window[2] for window in overlapping if window[1] > arrival),
                    step_count,
                )
                start = min([start, *(window[0] for window in overlapping)])
                end = max([end, *(window[1] for window in overlapping)])
                windows = [window for window in active if window not in overlapping] + [
                    (start, end, pane_id)
                ]
                starts.append(start)
                ends.append(end)
                pane_ids.append(pane_id)
            for name, values in ((START, starts), (END, ends)):
                index = batch.schema.get_field_index(name)
                batch = batch.set_column(index, name, pa.array(values, pa.int64()))
            yield batch.append_column("_pane", pa.array(pane_ids, pa.int64()))

    sorted_df = steps.repartition(key).sortWithinPartitions(key, POSITION)
    return sorted_df.mapInArrow(
        assign_panes, StructType(list(steps.schema)).add("_pane", "long")
    )


def build_panes(
    events: DataFrame,
    rule: SessionConfig,
    aggregators: Aggregators,
    carried_panes: DataFrame | None = None,
) -> DataFrame:
    """Aggregate accepted events into panes, with bounds in microseconds and their last position.

    :param carried_panes: the result of :func:`carry_over_panes` on the panes of all earlier events
    """
    pane_aggregators = _build_pane_aggregates(
        rule, {**aggregators, "_last": max_agg(position(rule))}
    )
    steps = _steps(events, rule, pane_aggregators)
    if carried_panes is not None:
        steps = steps.unionByName(carried_panes.withColumn("_last", col(POSITION)))
    panes = _merge_windows(steps, rule.key, rule.lateness).groupBy(rule.key, "_pane")
    return (
        panes.agg(*build_merge_aggs(pane_aggregators))
        .drop("_pane")
        .withColumnRenamed("_last", POSITION)
    )


def has_fired(clock: Column) -> Column:
    return col(END) <= clock


def carry_over_panes(
    panes: DataFrame, clock: Column, rule: SessionConfig, aggregators: Aggregators
) -> DataFrame:
    """Return the panes of unexpired windows. Fired panes keep their bounds but not their aggregates."""
    cleared_columns = {
        name: when(~has_fired(clock), col(name))
        for name in (EVENT_COUNT, LAST_SEQ, *aggregators)
    }
    return panes.filter(col(END) + rule.lateness >= clock).withColumns(cleared_columns)


def firings(panes: DataFrame) -> DataFrame:
    """Return the non-empty panes, with their bounds and ``fired_at`` as timestamps."""
    timestamp_columns = {
        START: timestamp_micros(START),
        END: timestamp_micros(END),
        "fired_at": timestamp_micros(greatest(END, col(POSITION)[0])),
    }
    return (
        panes.filter(isnotnull(EVENT_COUNT))
        .withColumns(timestamp_columns)
        .drop(POSITION)
    )

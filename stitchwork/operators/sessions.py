"""Skew-resistant batch sessionization that never collects all of a key's events in one task.

Time is divided into buckets one session gap wide. Events with the same key and bucket always
belong to the same session, so they are pre-aggregated with map-side combining. This leaves one
*span* per key and bucket, so a key's span count depends on the time range covered rather than on
its event volume. Overlapping spans are then merged into sessions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from stitchwork.functions.text import is_blank, named
from stitchwork.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    add_micros,
)
from stitchwork.operators.chunks import CHUNK_COLUMN, compute_chunk_id
from stitchwork.operators.summaries import (
    Aggregators,
    build_merge_aggs,
    build_partial_aggs,
)

START = "session_start"
END = "session_end"
DATE = "session_date"
DUPLICATE_COUNT = "_copies"

DEFAULT_GAP_SECONDS = 300
MAX_LATENESS_SECONDS = 120

_TIME_BUCKET = "_slot"


@dataclass(frozen=True)
class SessionConfig:
    """The columns that define a session and the inactivity gap that ends it.

    Inactivity of exactly the gap starts a new session. A session runs from its first event to its
    last event plus the gap. ``order`` breaks ties between events with the same timestamp.
    """

    key: str
    gap_seconds: int = DEFAULT_GAP_SECONDS
    time: str = "event_time"
    order: str = "seq"
    arrival: str = "arrival_time"

    def __post_init__(self):
        if self.gap_seconds < 1:
            raise ValueError("the session gap must be at least one second")

    @property
    def gap(self) -> int:
        """The session gap in microseconds."""
        return self.gap_seconds * MICROS_PER_SECOND

    @property
    def lateness(self) -> int:
        """The allowed lateness after an event's own window ends, in microseconds."""
        return min(self.gap_seconds // 2, MAX_LATENESS_SECONDS) * MICROS_PER_SECOND

    @property
    def arrival_limit(self) -> int:
        """The maximum arrival delay at which an event is still accepted, in microseconds."""
        return self.gap + self.lateness

    def has_key(self) -> Column:
        """Check that the string key is neither null nor blank."""
        return ~is_blank(col(self.key))

    def delay(self) -> Column:
        return micros_between(self.time, self.arrival)

    def in_time(self) -> Column:
        """Check that the event is within the arrival limit, regardless of micro-batch boundaries."""
        return self.delay() <= self.arrival_limit

    def timeliness(self) -> Column:
        """Label the event on_time (within its window), late (within allowed lateness) or dropped."""
        status = when(self.delay() < self.gap, "on_time").when(self.in_time(), "late")
        return status.otherwise("dropped")

    def window_end(self) -> Column:
        """Return the end of the event's own window: its event time plus the gap."""
        return add_micros(self.time, self.gap)

    def slot(self) -> Column:
        return period_start(self.time, self.gap)


def _bounds(config: SessionConfig) -> list[Column]:
    return [
        F.min(config.time).alias(START),
        add_micros(F.max(config.time), config.gap).alias(END),
    ]


def build_bucket_spans(
    events: DataFrame,
    config: SessionConfig,
    aggregators: Aggregators,
    per: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate events into one span per key, time bucket and value of the ``per`` columns."""
    buckets = events.groupBy(config.key, config.slot().alias(_TIME_BUCKET), *per)
    return buckets.agg(*_bounds(config), *build_partial_aggs(aggregators)).drop(
        _TIME_BUCKET
    )


def assign_session_starts(spans: DataFrame, *keys: str) -> DataFrame:
    """Replace each span's start with the start of the session it belongs to."""
    key_window = Window.partitionBy(*keys).orderBy(START)
    previous_max_end = F.max(END).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = expr(
        f"CASE WHEN _reach IS NULL OR _reach <= {START} THEN {START} END"
    )
    sessionized_df = spans.withColumn("_reach", previous_max_end).withColumn(
        START, F.max(new_session_start).over(key_window)
    )
    return sessionized_df.drop("_reach")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    aggregators: Aggregators,
    per: Sequence[str] = (),
) -> DataFrame:
    """Merge overlapping spans into sessions. A span may be a whole session from an earlier run."""
    sessions = assign_session_starts(spans, *keys).groupBy(*keys, START, *per)
    return sessions.agg(F.max(END).alias(END), *build_merge_aggs(aggregators))


def aggregate_sessions(
    events: DataFrame,
    config: SessionConfig,
    aggregators: Aggregators,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per session and value of the ``per`` columns, with bounds and aggregates."""
    return merge_spans(
        build_bucket_spans(events, config, aggregators, per),
        [config.key],
        aggregators,
        per,
    )


def compute_running_aggregates(
    events: DataFrame, config: SessionConfig, aggregators: Aggregators
) -> DataFrame:
    """Add session bounds and running aggregates, inclusive of the current row, to each distinct event.

    Rows are deduplicated, with the number of occurrences stored in ``DUPLICATE_COUNT``. Events are
    sorted only within partitions of one key, time bucket and chunk, and no chunk exceeds an even
    share of the input. Each partition's running aggregates are then combined with the totals of
    the preceding partitions in its session.
    """
    partition_columns = [config.key, _TIME_BUCKET, CHUNK_COLUMN]
    chunk_id = compute_chunk_id(events, config.time, config.order)
    deduplicated_df = events.groupBy(*map(named, events.columns)).agg(
        count("*").alias(DUPLICATE_COUNT)
    )
    bucketed_df = deduplicated_df.withColumns(
        {_TIME_BUCKET: config.slot(), CHUNK_COLUMN: chunk_id}
    )
    totals_df = assign_session_starts(
        bucketed_df.groupBy(partition_columns).agg(
            *_bounds(config), *build_partial_aggs(aggregators)
        ),
        config.key,
    )

    session_window = Window.partitionBy(config.key, START).orderBy(
        _TIME_BUCKET, CHUNK_COLUMN
    )
    full_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = session_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_aggs = [
        aggregator.combine(name).over(preceding_window).alias(f"_before{name}")
        for name, aggregator in aggregators.items()
    ]
    preceding_totals_df = totals_df.select(
        *partition_columns,
        START,
        F.max(END).over(full_window).alias(END),
        *preceding_aggs,
    )

    partition_window = Window.partitionBy(partition_columns).orderBy(
        config.time, config.order
    )
    running_aggs = {
        name: aggregator.combine_two(
            col(f"_before{name}"),
            aggregator.combine(aggregator.value).over(partition_window),
        )
        for name, aggregator in aggregators.items()
    }
    # The window needs the same shuffle as a sort-merge join, so a broadcast join would gain nothing.
    running_df = bucketed_df.join(
        preceding_totals_df.hint("merge"), partition_columns
    ).withColumns(running_aggs)
    return running_df.drop(
        _TIME_BUCKET, CHUNK_COLUMN, *[f"_before{name}" for name in aggregators]
    )

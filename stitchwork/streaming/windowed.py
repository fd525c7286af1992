"""Sessionization with a fixed set of aggregations, using Spark's native session windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    session_window,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType

from stitchwork.operators.sessions import END, START, SessionConfig
from stitchwork.operators.summaries import (
    Aggregators,
    build_merge_aggs,
    max_agg,
    min_agg,
)
from stitchwork.streaming import clock
from stitchwork.streaming.progress import EXCLUDED
from stitchwork.streaming.queries import Checkpoint
from stitchwork.streaming.stateful import BatchSink, LatenessPolicy, WatermarkedStream


class WindowedSessionStream(WatermarkedStream):
    """Emits each session once the max event time is more than the watermark delay past its end.

    If the input is in arrival order and the delay equals the arrival limit, no on-time event can
    arrive after its session has closed, so the output is independent of micro-batch boundaries.

    :param initial_sessions: a stream of open sessions to continue, with the same aggregate columns
    """

    def __init__(
        self,
        events: DataFrame,
        rule: SessionConfig,
        aggregators: Aggregators,
        lateness: LatenessPolicy,
        checkpoint: Checkpoint,
        sink: BatchSink,
        initial_sessions: DataFrame | None = None,
    ):
        bounds = {START: min_agg(col(rule.time)), END: max_agg(rule.window_end())}
        self._summaries = {**bounds, **aggregators}
        self._begun = initial_sessions
        super().__init__(events, rule, lateness, checkpoint, sink)

    def _hold(self, events: DataFrame) -> DataFrame:
        agg_inputs = [agg.value.alias(name) for name, agg in self._summaries.items()]
        partial_sessions = events.select(self._rule.key, EXCLUDED, *agg_inputs)
        if self._begun is not None:
            partial_sessions = partial_sessions.unionByName(
                self._begun, allowMissingColumns=True
            )
        start = unix_micros(START)
        end = when(isnull(EXCLUDED), unix_micros(END)).otherwise(start + 2)
        # Spark merges adjacent windows and closes a window when the watermark reaches its end. Both
        # comparisons must be strict here, so end windows slightly early and add a tick to the delay.
        with_clock_time = partial_sessions.withColumn(
            "_clock", clock.to_clock_time(start)
        )
        watermarked = with_clock_time.withWatermark(
            "_clock", clock.ticks_to_interval(self._wait + 1)
        )
        window = session_window("_clock", clock.max_interval_below(start, end))
        return watermarked.groupBy(self._rule.key, EXCLUDED, window).agg(
            *build_merge_aggs(self._summaries)
        )

    def _held(self, state: DataFrame) -> DataFrame:
        # State rows hold the grouping columns, followed by one unnamed buffer per aggregator.
        state_schema = state.schema["value"].dataType
        names = [*state_schema.names[: -len(self._summaries)], *self._summaries]
        renamed_schema = StructType(
            [StructField(name, f.dataType) for name, f in zip(names, state_schema)]
        )
        return state.select(inline(array(col("value").cast(renamed_schema))))

    def _finish(self, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull(self._rule.key)).select(
            self._rule.key, *self._summaries
        )

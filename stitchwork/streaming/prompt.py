"""Low-latency sessions, emitted as soon as they end, with late events following as partial rows.

Spark's streaming operators emit only at the watermark and allow no window functions upstream.
Each micro-batch therefore runs as a regular batch job over the new events and the unexpired
windows, which are carried over in a state table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stitchwork.operators import panes
from stitchwork.operators.frames import scalar_aggregate
from stitchwork.operators.merge import ColumnMerge
from stitchwork.operators.sessions import SessionConfig
from stitchwork.sources.tables import SnapshotTable
from stitchwork.streaming.queries import Checkpoint
from stitchwork.streaming.stateful import BatchSink, StatefulStream


def _last_position(state: DataFrame) -> Column:
    return scalar_aggregate(state, F.max(panes.POSITION))


class LowLatencySessionStream(StatefulStream):
    """Emits sessions as they end, following the rules in :mod:`stitchwork.operators.panes`.

    Events must be in arrival order. A replayed micro-batch reuses its saved panes and emits the
    same rows again.
    """

    def __init__(
        self,
        events: DataFrame,
        rule: SessionConfig,
        merge: ColumnMerge,
        checkpoint: Checkpoint,
        sink: BatchSink,
    ):
        super().__init__(
            events.filter(rule.has_key() & rule.in_time()), checkpoint, sink
        )
        self._rule, self._merge = rule, merge
        self._panes = SnapshotTable(checkpoint.open_rows)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        rule = self._rule
        aggregators = self._merge.summaries
        carried_panes = None
        if batch_id:
            prev_state = self._panes.read(batch_id - 1)
            # Duplicates arrive together, so only those of the last event can span two batches.
            batch = batch.filter(
                ~panes.position(rule).eqNullSafe(_last_position(prev_state))
            )
            carried_panes = panes.carry_over_panes(
                prev_state, _last_position(prev_state)[0], rule, aggregators
            )
        self._panes.replace(
            panes.build_panes(batch, rule, aggregators, carried_panes), batch_id
        )
        self.emit(
            self._firings(batch_id, fired=True), self.checkpoint.commit_name(batch_id)
        )

    def _open_after(self, batch_id: int) -> DataFrame:
        return self._firings(batch_id, fired=False)

    def _firings(self, batch_id: int, fired: bool) -> DataFrame:
        state = self._panes.read(batch_id)
        matching_panes = state.filter(
            panes.has_fired(_last_position(state)[0]) == fired
        )
        return self._merge.finish(panes.firings(matching_panes))

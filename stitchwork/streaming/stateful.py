"""The lifecycle shared by all stateful session streams: run, stop, resume and drain."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from stitchwork.functions.times import MICROS_PER_SECOND
from stitchwork.operators import records
from stitchwork.operators.frames import repeat_rows
from stitchwork.operators.merge import EVENT_COUNT
from stitchwork.operators.sessions import SessionConfig
from stitchwork.sources.folders import Location
from stitchwork.sources.replay import Replay, await_all_input
from stitchwork.sources.tables import AppendTable
from stitchwork.streaming import progress, queries
from stitchwork.streaming.progress import (
    EXCLUDED,
    LateEventFilter,
    Position,
    StreamProgress,
)
from stitchwork.streaming.queries import Checkpoint

log = logging.getLogger(__name__)

# Writes finalized rows under a commit name. It must consume every row and be idempotent:
# a repeated commit name must not add rows.
BatchSink = Callable[[DataFrame, str], None]

_DRAIN_REQUESTED = "drain-requested"
_DRAIN_BEGUN = "drain-begun"
_DRAINED = "drained"
_POLL_SECONDS = 0.2
# Retain progress records for the current micro-batch and the last committed one.
_RETAINED_RECORDS = 2


def read_position(checkpoint: Location) -> Position | None:
    """Return the checkpoint's last stream position, or None if nothing has been read."""
    return progress.read_last_progress(checkpoint).position


def resume_after_drain(
    source: DataFrame, old_checkpoint: Location, new_checkpoint: Location
) -> DataFrame:
    """Return the rows a drained run has not read, as input for the run at ``new_checkpoint``.

    The new checkpoint inherits the position, so it is preserved even if that run reads nothing.
    """
    if not (old_checkpoint / _DRAINED).exists():
        raise ValueError(f"the run at {old_checkpoint} has not been drained")
    if not progress.get_delivery_time_column(source):
        raise ValueError(
            "without arrival times, choose the start through the source's own options"
        )
    progress.save_progress(
        new_checkpoint, StreamProgress(read_position(old_checkpoint))
    )
    return progress.filter_unread(source, new_checkpoint)


def request_drain(checkpoint: Location) -> None:
    """Signal the job using this checkpoint to drain and exit. Works across processes."""
    if not checkpoint.exists():
        raise ValueError(f"there is no run at {checkpoint}")
    (checkpoint / _DRAIN_REQUESTED).make()


@dataclass(frozen=True)
class IdlePolicy:
    """Controls how event time advances while the source is idle.

    After every ``seconds`` without input, event time advances from the latest event by the idle
    duration, or by ``advance_seconds`` if set. A source that lags the wall clock therefore loses no
    data when it pauses.

    A message delayed by more than the arrival limit is written to the late events table.
    """

    seconds: float
    advance_seconds: float | None = None


@dataclass(frozen=True)
class LatenessPolicy:
    """Watermark, late data and idle source settings for a stream.

    :param wait: watermark delay in microseconds, i.e. how long a session is kept after its end
    :param table: the table for excluded rows; defaults to ``late`` in the checkpoint directory
    :param with_payloads: include their payloads, which contain plaintext PII
    :param idle: policy for closing sessions while the source is idle
    """

    wait: int
    table: AppendTable | None = None
    with_payloads: bool = False
    idle: IdlePolicy | None = None


class StatefulStream(ABC):
    """A stream that keeps open rows in state across micro-batches and emits each exactly once.

    Stopping preserves the open rows for the next start. Draining emits them and ends the run.

    :param df: the streaming DataFrame to process
    """

    _OUTPUT_MODE = "append"

    def __init__(self, df: DataFrame, checkpoint: Checkpoint, sink: BatchSink):
        self.rows = df
        self.checkpoint = checkpoint
        self.emit = sink
        self._reached = StreamProgress()
        self._stopping, self._parked = Event(), Event()
        self._stopped_between_batches = False

    @abstractmethod
    def _process(self, batch: DataFrame, batch_id: int) -> None:
        """Emit the rows finalized by this micro-batch."""

    @abstractmethod
    def _open_after(self, batch_id: int) -> DataFrame:
        """Return the rows still open at the end of this micro-batch."""

    def _drain_after(self, batch_id: int, commit_name: str) -> None:
        self.emit(self._open_after(batch_id), commit_name)

    def _go_on_from(self, stream_progress: StreamProgress) -> None:
        self._reached = stream_progress

    def _after_silence(self, idle_seconds: float) -> bool:
        """Handle an idle source. Return whether the stream advanced event time."""
        return False

    def _marker(self, name: str) -> Location:
        return self.checkpoint.location / name

    @contextmanager
    def running(self, every_seconds: float | None = None) -> Iterator[StreamingQuery]:
        """Start the query, and stop it when the context exits.

        :param every_seconds: the trigger interval; by default the query terminates after
            processing all available input
        """
        location = self.checkpoint.location
        if self._marker(_DRAIN_BEGUN).exists():
            raise ValueError(f"the run at {location} was drained; start a new one")
        replayed_batch_id = self.checkpoint.unfinished_batch()
        query_future = Future()
        progress_records = []

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if self._stopping.is_set() and batch_id != replayed_batch_id:
                self._parked.set()
                raise RuntimeError("stopping between two micro-batches, as requested")
            with queries.adaptive(batch):
                self._process(batch, batch_id)
            stream_progress = progress.advance_progress(
                self._reached, query_future.result()
            )
            progress_records.append(
                progress.save_progress(location, stream_progress, batch_id)
            )
            if len(progress_records) > _RETAINED_RECORDS:
                progress_records.pop(0).discard()
            self._go_on_from(stream_progress)

        self._stopping.clear()
        self._parked.clear()
        self._stopped_between_batches = False
        self._go_on_from(progress.read_last_progress(location))
        writer = self.rows.writeStream.outputMode(self._OUTPUT_MODE).foreachBatch(
            process_batch
        )
        query_future.set_result(
            query := queries.start(writer, self.checkpoint, every_seconds)
        )
        try:
            yield query
        finally:
            query.stop()

    def catch_up(self, replay: Replay | None = None) -> None:
        """Process all available input, or a replay up to its next pause, then stop."""
        with self.running(0 if replay else None) as query:
            if replay:
                query.processAllAvailable()
                replay.feed(query)
            else:
                query.awaitTermination()

    def run_to_end(self, replay: Replay | None = None) -> None:
        """Catch up, then drain. This is a no-op if the run is already drained."""
        if not self._marker(_DRAIN_BEGUN).exists():
            self.catch_up(replay)
        self.drain()

    def _stop_between_batches(self, query: StreamingQuery) -> None:
        """Let the current micro-batch finish, and abort the next one before it emits."""
        self._stopping.set()
        try:
            while self.checkpoint.unfinished_batch() is not None:
                if query.awaitTermination(_POLL_SECONDS):
                    return
        except StreamingQueryException:
            if not self._parked.is_set():
                raise
        self._stopped_between_batches = True

    def follow(
        self,
        every_seconds: float,
        until_idle: bool = False,
        replay: Replay | None = None,
    ) -> None:
        """Process new input until a drain is requested, then drain.

        :param until_idle: also stop, without draining, once an idle timeout advances event time
        :param replay: a replay to feed to the query first
        """
        drain_request = self._marker(_DRAIN_REQUESTED)
        with self.running(every_seconds) as query:
            if replay:
                replay.feed(query)
            batch_id, last_active_at = None, time.monotonic()
            while not drain_request.exists() and not query.awaitTermination(
                _POLL_SECONDS
            ):
                last_progress, now = query.lastProgress, time.monotonic()
                if (
                    not last_progress
                    or last_progress.batchId != batch_id
                    or query.status["isDataAvailable"]
                ):
                    batch_id, last_active_at = (
                        last_progress and last_progress.batchId,
                        now,
                    )
                elif self._after_silence(now - last_active_at):
                    last_active_at = now
                    if until_idle:
                        await_all_input(query)
                        break
            self._stop_between_batches(query)
        if drain_request.exists():
            self.drain()

    def open_rows(self) -> DataFrame | None:
        """Return the stopped stream's open rows, or None if it is drained or has no commits."""
        last_batch_id = self.checkpoint.last_batch()
        return (
            None
            if last_batch_id is None or self._marker(_DRAINED).exists()
            else self._open_after(last_batch_id)
        )

    def drain(self) -> None:
        """Emit all open rows of the stopped stream and release its state. Idempotent."""
        if self._marker(_DRAINED).exists():
            return
        stopped_cleanly = (
            self._stopped_between_batches or self._marker(_DRAIN_BEGUN).exists()
        )
        if not stopped_cleanly and self.checkpoint.unfinished_batch() is not None:
            raise ValueError(
                "the run was cut off inside a micro-batch; resume it before draining"
            )
        self._marker(_DRAIN_BEGUN).make()
        if (last_batch_id := self.checkpoint.last_batch()) is not None:
            self._reached = progress.read_last_progress(self.checkpoint.location)
            self._drain_after(last_batch_id, self.checkpoint.commit_name("drain"))
        self._marker(_DRAINED).make()
        self.checkpoint.release_state()
        log.info("drained the run at %s", self.checkpoint.location)


class WatermarkedStream(StatefulStream):
    """A stream backed by Spark's state store that writes every too-late event to a table.

    Each such row passes through state as its own group, with duplicates tracked in the event count.

    :param events: the valid, keyed events to sessionize
    """

    def __init__(
        self,
        events: DataFrame,
        rule: SessionConfig,
        lateness: LatenessPolicy,
        checkpoint: Checkpoint,
        sink: BatchSink,
    ):
        self._rule = rule
        self._wait = lateness.wait
        self._idle = lateness.idle
        self.late = lateness.table or AppendTable(checkpoint.location / "late")
        self._heartbeats = checkpoint.location / "heartbeats"
        if self._idle:
            self._heartbeats.make()
            lines = events.sparkSession.readStream.text(self._heartbeats.path)
            heartbeats = lines.select(
                timestamp_micros(col("value").cast("long")).alias(rule.time)
            )
            events = events.unionByName(heartbeats, allowMissingColumns=True)
        late_template = records.get_rejected_messages(
            events.withColumn("reason", lit("")), lateness.with_payloads
        )
        self._gate = LateEventFilter(rule, checkpoint.location, late_template.schema)
        self.late.create(late_template.schema)
        super().__init__(
            self._hold(self._gate.judge(events, self._wait)), checkpoint, sink
        )

    @abstractmethod
    def _hold(self, events: DataFrame) -> DataFrame:
        """Apply the stateful operator. Its output must include ``EXCLUDED`` and ``EVENT_COUNT``."""

    @abstractmethod
    def _held(self, state: DataFrame) -> DataFrame:
        """Convert state store rows to the stateful operator's output schema."""

    @abstractmethod
    def _finish(self, df: DataFrame) -> DataFrame:
        """Convert the stateful operator's output to the rows passed to the sink."""

    def _go_on_from(self, stream_progress: StreamProgress) -> None:
        super()._go_on_from(stream_progress)
        self._gate.show(stream_progress.newest)

    def _after_silence(self, idle_seconds: float) -> bool:
        if not self._idle or idle_seconds < self._idle.seconds:
            return False
        if (max_event_time := self._reached.newest) is not None:
            heartbeat_time = max_event_time + round(
                (self._idle.advance_seconds or idle_seconds) * MICROS_PER_SECOND
            )
            (self._heartbeats / f"{time.time_ns()}.txt").write_text(str(heartbeat_time))
        return True

    def _state_after(self, batch_id: int) -> DataFrame:
        with self.checkpoint.defaults():
            reader = self.rows.sparkSession.read.format("statestore").option(
                "batchId", batch_id
            )
            return self._held(reader.load(self.checkpoint.query.path))

    def _used(self, df: DataFrame) -> DataFrame:
        return self._finish(df.filter(isnull(EXCLUDED)).drop(EXCLUDED))

    def _open_after(self, batch_id: int) -> DataFrame:
        return self._used(self._state_after(batch_id))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._deliver(batch, self.checkpoint.commit_name(batch_id))

    def _drain_after(self, batch_id: int, commit_name: str) -> None:
        self._deliver(self._state_after(batch_id), commit_name)

    def _may_hold_late_rows(self) -> bool:
        return self._reached.unlisted > 0

    def _deliver(self, df: DataFrame, commit_name: str) -> None:
        if not self._may_hold_late_rows():
            self.emit(self._used(df), commit_name)
            return
        df.persist()
        try:
            excluded = df.filter(isnotnull(EXCLUDED)).select(EXCLUDED, EVENT_COUNT)
            if late_count := excluded.agg(F.sum(EVENT_COUNT)).first()[0]:
                log.warning(
                    "listing %d late rows in %s", late_count, self.late.location
                )
                self.late.append(
                    self._gate.entries(repeat_rows(excluded, EVENT_COUNT)), commit_name
                )
                self._reached = self._reached._replace(
                    unlisted=self._reached.unlisted - late_count
                )
            self.emit(self._used(df), commit_name)
        finally:
            df.unpersist()

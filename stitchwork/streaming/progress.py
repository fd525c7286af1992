"""Stream progress tracking and late event detection.

Spark silently drops rows behind its watermark. To capture them, the max event time of earlier
micro-batches is also exposed to the stream as a small static table. Late rows are detected before
they reach any state, and are marked as *excluded* so they can be written to a late events table.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stitchwork.operators.sessions import SessionConfig
from stitchwork.sources.folders import Location, Scratch
from stitchwork.streaming import clock
from stitchwork.streaming.queries import get_last_committed_batch

TOO_LATE = "too_late"
IMPOSSIBLE_TIME = "impossible_time"
# Null for accepted rows. For excluded rows, holds the late events table record as JSON.
EXCLUDED = "_aside"

_ARRIVALS, _EVENTS = "arrivals", "events"
_DELIVERY_TIME_COLUMNS = ("arrival_time", "polled_at")
_INHERITED_BATCH_ID = -1
_PROGRESS_FILE = "reached.json"


class Position(NamedTuple):
    """A position in a stream ordered by delivery time, then by sequence number."""

    arrival_micros: int
    seq: int


class StreamProgress(NamedTuple):
    """The progress of a stream after a micro-batch.

    :ivar newest: the max accepted event time, in epoch microseconds
    :ivar unlisted: an upper bound on the excluded rows not yet written to the late events table
    """

    position: Position | None = None
    newest: int | None = None
    unlisted: int = 0


def get_delivery_time_column(source: DataFrame) -> str | None:
    """Return the delivery time column that orders the source, or None if it has none."""
    return next(
        (name for name in _DELIVERY_TIME_COLUMNS if name in source.columns), None
    )


def _row_position(source: DataFrame) -> Column:
    return array(unix_micros(get_delivery_time_column(source)), "seq")


def track_position(source: DataFrame) -> DataFrame:
    """Report the max position read as an observed metric, if the source has delivery times."""
    if not get_delivery_time_column(source):
        return source
    max_position = F.max(_row_position(source))
    return source.observe(
        _ARRIVALS, max_position[0].alias("arrival"), max_position[1].alias("seq")
    )


def _record(checkpoint: Location, batch_id: int) -> Location:
    return checkpoint / f"reached/{batch_id}"


def _read_progress(checkpoint: Location, batch_id: int) -> StreamProgress:
    if not _record(checkpoint, batch_id).exists():
        return StreamProgress()
    position, *rest = json.loads(
        (_record(checkpoint, batch_id) / _PROGRESS_FILE).read_text()
    )
    return StreamProgress(position and Position(*position), *rest)


def read_inherited_progress(checkpoint: Location) -> StreamProgress:
    """Read the progress this checkpoint inherited from an earlier run or a backfill."""
    return _read_progress(checkpoint, _INHERITED_BATCH_ID)


def read_last_progress(checkpoint: Location) -> StreamProgress:
    """Read the progress of the last committed micro-batch, or else the inherited progress."""
    batch_id = get_last_committed_batch(checkpoint)
    return _read_progress(
        checkpoint, _INHERITED_BATCH_ID if batch_id is None else batch_id
    )


def filter_unread(source: DataFrame, checkpoint: Location) -> DataFrame:
    """Return the rows after the checkpoint's inherited position."""
    if (position := read_inherited_progress(checkpoint).position) is None:
        return source
    # The first predicate is implied by the second, but it lets the scan skip whole files.
    time_filter = col(get_delivery_time_column(source)) >= timestamp_micros(
        lit(position.arrival_micros)
    )
    return source.filter(time_filter & (_row_position(source) > lit(list(position))))


def save_progress(
    checkpoint: Location, progress: StreamProgress, batch_id: int = _INHERITED_BATCH_ID
) -> Scratch:
    """Save a micro-batch's progress before it commits or, by default, the inherited progress.

    Returns a handle to the written files, which is empty if a replayed micro-batch already has a
    progress record.
    """
    staging = Scratch(checkpoint / "reached", "_draft")
    if not _record(checkpoint, batch_id).exists():
        (staging.location / _PROGRESS_FILE).write_text(json.dumps(progress))
        staging.publish(_record(checkpoint, batch_id))
    return staging


def advance_progress(previous: StreamProgress, query: StreamingQuery) -> StreamProgress:
    """Return the progress after the current micro-batch, whose input must be fully consumed."""
    # Progress reports hold the same metrics, but are only available after the micro-batch commits.
    metrics = query._jsq.streamingQuery().lastExecution().observedMetrics()
    observed = {}
    for name in filter(metrics.contains, (_ARRIVALS, _EVENTS)):
        observed |= json.loads(metrics.apply(name).json())
    position = (
        None
        if observed.get("seq") is None
        else Position(observed["arrival"] or 0, observed["seq"])
    )

    def max_non_null(*values):
        return max((value for value in values if value is not None), default=None)

    return StreamProgress(
        max_non_null(previous.position, position),
        max_non_null(previous.newest, observed.get("newest")),
        previous.unlisted + observed.get("set_aside", 0),
    )


class LateEventFilter:
    """Excludes events more than the arrival limit behind the max event time of earlier batches.

    If the stream is in arrival order, events that arrive within the limit are never marked late.

    :param late_schema: the columns to keep for an excluded event, including ``reason``
    """

    def __init__(
        self, rule: SessionConfig, checkpoint: Location, late_schema: StructType
    ):
        self._rule, self.listed = rule, late_schema
        self._view = f"newest_{uuid.uuid4().hex}"
        self._folder = Scratch(checkpoint, "newest").location
        self._folder.make()
        self._shown, self._file = None, Scratch(self._folder, "time")
        lines = checkpoint.spark.read.option("recursiveFileLookup", True).text(
            self._folder.path
        )
        self._newest = lines.select(col("value").cast("long"))

    def show(self, max_event_time: int | None) -> None:
        """Publish the max event time that subsequent micro-batches are checked against."""
        if max_event_time == self._shown:
            return
        self._file.discard()
        self._shown, self._file = max_event_time, Scratch(self._folder, "time")
        if max_event_time is not None:
            (self._file.location / "micros.txt").write_text(str(max_event_time))
        # Refreshing a view refreshes the file listing for every plan that reads the directory.
        catalog = self._folder.spark.catalog
        self._newest.createTempView(self._view)
        catalog.refreshTable(self._view)
        catalog.dropTempView(self._view)

    def judge(self, events: DataFrame, watermark_delay: int) -> DataFrame:
        """Add the ``EXCLUDED`` column. Excluded rows get a null key and the earliest event time
        allowed by ``watermark_delay``, so that they are quickly evicted from state."""
        rule = self._rule
        event_time = unix_micros(self._rule.time)
        max_event_time = col("_newest")
        reason = when(~clock.is_in_clock_range(event_time), IMPOSSIBLE_TIME)
        reason = reason.when(event_time < max_event_time - rule.arrival_limit, TOO_LATE)
        overrides = {"reason": reason, rule.time: event_time}
        late_record = struct(
            [overrides.get(name, col(name)).alias(name) for name in self.listed.names]
        )
        flagged = events.withColumn("_newest", self._newest.scalar())
        flagged = flagged.withColumn(
            EXCLUDED, when(isnotnull(reason), to_json(late_record))
        )
        is_accepted = isnull(EXCLUDED)
        observed = flagged.observe(
            _EVENTS,
            F.max(when(is_accepted, event_time)).alias("newest"),
            count(EXCLUDED).alias("set_aside"),
        )
        adjusted_time = coalesce(
            when(is_accepted, event_time),
            max_event_time - watermark_delay,
            clock.min_clock_time(),
        )
        updates = {
            rule.key: when(is_accepted, col(rule.key)),
            rule.time: timestamp_micros(adjusted_time),
        }
        return observed.withColumns(updates).drop("_newest")

    def entries(self, df: DataFrame) -> DataFrame:
        """Parse the JSON in the ``EXCLUDED`` column into rows for the late events table."""
        time_col = self._rule.time
        json_schema = StructType()
        for field in self.listed:
            json_schema.add(
                field.name, "long" if field.name == time_col else field.dataType
            )
        parsed = df.select(from_json(EXCLUDED, json_schema).alias("entry")).select(
            "entry.*"
        )
        return parsed.withColumn(time_col, timestamp_micros(time_col))

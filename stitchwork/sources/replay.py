"""Replay an archive as a stream, in the original arrival order."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stitchwork.functions.times import period_start
from stitchwork.sources.folders import create_scratch_dir
from stitchwork.sources.inputs import stream_files

DEFAULT_INTERVAL = timedelta(days=4)

_PARQUET_WRITE_OPTIONS = {
    # Each row group is read by one task, so keep them small to spread a micro-batch over all cores.
    "parquet.block.size": 1 << 20,
    # Payloads do not repeat, so building a dictionary for each row group would be wasted work.
    "parquet.enable.dictionary": False,
}


class Replay:
    """A file stream over a copy of ``df`` that is partitioned by arrival-time interval.

    Each partition directory is delivered with a single rename and becomes one micro-batch. Batch
    boundaries therefore depend only on the interval, not on the size of the archive or the cluster.
    When used as a context manager, the replay deletes its copy on exit.

    :param pauses: arrival times at which :meth:`feed` stops until it is called again
    """

    OPTIONS = {"recursiveFileLookup": "true"}

    def __init__(
        self,
        df: DataFrame,
        interval: timedelta = DEFAULT_INTERVAL,
        pauses: Sequence[datetime] = (),
    ):
        self._schema = df.schema
        self._copy = create_scratch_dir(df.sparkSession, "replay")
        self._waiting, self.inbox = (
            self._copy.location / "waiting",
            self._copy.location / "inbox",
        )
        self._stretch = 0
        arrival_time = col("arrival_time")
        partition_cols = {
            "stretch": sum(
                ((arrival_time >= pause).cast("int") for pause in pauses), lit(0)
            ),
            "interval": period_start(
                arrival_time, interval // timedelta(microseconds=1)
            ),
        }
        rebalanced_df = df.withColumns(partition_cols).hint(
            "rebalance", *partition_cols
        )
        rebalanced_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            self._waiting.path, partitionBy=list(partition_cols)
        )
        self.inbox.make()

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_) -> None:
        self._copy.discard()

    def stream(self) -> DataFrame:
        return stream_files(self.inbox, self._schema, options=self.OPTIONS)

    def feed(self, *queries: StreamingQuery) -> None:
        """Deliver the intervals up to the next pause, waiting for the queries to process each one.

        If a query fails, the next call resumes where this one stopped.
        """
        segment_dir = self._waiting / f"stretch={self._stretch}"
        for interval_start in sorted(
            int(name.partition("=")[2]) for name in segment_dir.names()
        ):
            (segment_dir / f"interval={interval_start}").move_to(
                self.inbox / f"{self._stretch},{interval_start}"
            )
            for query in queries:
                await_all_input(query)
        self._stretch += 1


def await_all_input(query: StreamingQuery) -> None:
    """Block until the query has processed all delivered files.

    Waits twice, because a file listing that began before the delivery can end the first wait early.
    """
    query.processAllAvailable()
    query.processAllAvailable()

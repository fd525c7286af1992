"""Helpers for starting streaming queries and managing their checkpoints."""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stitchwork.functions.secrets import enable_secret_columns
from stitchwork.sources.folders import Location, Scratch
from stitchwork.sources.settings import session_defaults
from stitchwork.sources.tables import AppendTable

log = logging.getLogger(__name__)

# Applied to this library's queries, unless already set on the Spark session.
STREAMING_DEFAULT_CONF = {
    # Pre-aggregate a hot key's events within each task, before the shuffle to the state store.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keep open sessions off-heap, and upload only each micro-batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keep Arrow batches small: a Python worker holds several copies, and a row can be a session.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
# Hadoop's local file system already writes checksums, and with the default checkpoint file
# manager it spawns several processes per file rename.
LOCAL_DISK_DEFAULT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_MANIFEST_FILE = "run.json"
# Checkpoint subdirectories that contain plaintext values.
_STATE, _OPEN_ROWS = "state", "open-rows"


def _get_last_batch_id(log_dir: Location) -> int | None:
    return max((int(name) for name in log_dir.names() if name.isdigit()), default=None)


def get_last_committed_batch(location: Location) -> int | None:
    """Return the ID of the last micro-batch committed at this checkpoint location, if any."""
    if not (location / _MANIFEST_FILE).exists():
        return None
    return _get_last_batch_id(
        location
        / json.loads((location / _MANIFEST_FILE).read_text())["query"]
        / "commits"
    )


class Checkpoint:
    """The checkpoint for one run of a streaming job.

    :param settings: the settings that the saved state depends on. Resuming with different
        settings raises ``ValueError``.
    """

    def __init__(
        self, location: Location, settings: Mapping[str, object] | None = None
    ):
        self.location = location
        manifest_file = location / _MANIFEST_FILE
        self._own = None
        expected_settings = json.loads(json.dumps(settings or {}))
        if not manifest_file.exists():
            self._own = Scratch(location, "query")
            new_manifest = {
                "id": uuid.uuid4().hex,
                "query": self._own.location.name,
                "settings": expected_settings,
            }
            manifest_file.write_text(json.dumps(new_manifest))
        manifest = json.loads(manifest_file.read_text())
        if manifest["settings"] != expected_settings or "query" not in manifest:
            raise ValueError(
                f"{location} was saved under other settings; drain that run and start a new one"
            )
        self._run_id = manifest["id"]
        self.query = location / manifest["query"]
        self.open_rows = self.query / _OPEN_ROWS

    def commit_name(self, step: int | str) -> str:
        """Return a table commit name that is stable across replays of this step."""
        return f"{self._run_id}-{step}"

    def last_batch(self) -> int | None:
        """Return the ID of the last committed micro-batch, if any."""
        return _get_last_batch_id(self.query / "commits")

    def unfinished_batch(self) -> int | None:
        """Return the ID of the uncommitted micro-batch, if any. It may have written rows."""
        last_started_id = _get_last_batch_id(self.query / "offsets")
        return None if last_started_id == self.last_batch() else last_started_id

    def release_state(self) -> None:
        """Delete the state of a drained run, if this instance created the checkpoint."""
        if not self._own:
            log.warning(
                "%s holds values in clear, and may now be removed", self.query / _STATE
            )
            return
        for subdir in _STATE, _OPEN_ROWS:
            self._own.discard(subdir)

    def defaults(self) -> AbstractContextManager[None]:
        """Temporarily apply the default Spark conf. A query keeps the conf it started with."""
        local_conf = LOCAL_DISK_DEFAULT_CONF if self.location.is_local() else {}
        # The state partition count is fixed on first start, so leave headroom on a cluster.
        cores = self.location.spark.sparkContext.defaultParallelism
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                cores if local_conf else max(cores, 200)
            )
        }
        return session_defaults(
            self.location.spark,
            {**STREAMING_DEFAULT_CONF, **local_conf, **shuffle_conf},
        )


@contextmanager
def adaptive(batch: DataFrame) -> Iterator[None]:
    """Temporarily enable AQE for jobs on a micro-batch. Spark disables it for stateful streams."""
    conf = batch.sparkSession.conf
    previous_value = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, "true")
    try:
        yield
    finally:
        conf.set(_AQE_ENABLED_KEY, previous_value)


def start(
    writer: DataStreamWriter, checkpoint: Checkpoint, every_seconds: float | None = None
) -> StreamingQuery:
    """Start a query with the given trigger interval, or with ``availableNow`` if there is none."""
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(every_seconds * 1000)} milliseconds"
        )
    enable_secret_columns(checkpoint.location.spark)
    with checkpoint.defaults():
        return writer.option("checkpointLocation", checkpoint.query.path).start()


def write_stream_to_parquet(
    df: DataFrame,
    output_dir: Location,
    checkpoint: Location,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append all available input to a Parquet directory exactly once, then read it back."""
    writer = df.writeStream.format("parquet").option("path", output_dir.path)
    start(writer.partitionBy(*partition_by), Checkpoint(checkpoint)).awaitTermination()
    return output_dir.spark.read.schema(df.schema).parquet(output_dir.path)


def start_routing(
    df: DataFrame,
    routes: Mapping[AppendTable, Callable[[DataFrame], DataFrame]],
    location: Location,
    every_seconds: float | None = None,
    cache: bool = False,
) -> StreamingQuery:
    """Start a query that routes each micro-batch's rows to multiple tables, exactly once.

    :param routes: maps each table to a transform that selects its rows; missing tables are created
    :param cache: persist each micro-batch, for when recomputing it per table is expensive
    """
    checkpoint = Checkpoint(location)
    for table, transform in routes.items():
        table.create(transform(df).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if cache:
            batch.persist()
        try:
            for table, transform in routes.items():
                table.append(transform(batch), checkpoint.commit_name(batch_id))
        finally:
            batch.unpersist()

    return start(df.writeStream.foreachBatch(write_batch), checkpoint, every_seconds)

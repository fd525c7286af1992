"""Path helpers for any file system Spark supports, and the shared directory for scratch files."""

import tempfile
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stitchwork.sources.settings import session_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Shuffle files are never read again once the table is written, so clean them up after the write.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Location:
    """A file or directory path. Only :class:`Scratch` directories support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def make(self) -> None:
        self._files.mkdirs(self._handle)

    def names(self) -> list[str]:
        """List the directory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self) -> tuple[int, int]:
        """Return the number of files under this path and their total size in bytes."""
        summary = self._files.getContentSummary(self._handle)
        return summary.getFileCount(), summary.getLength()

    def move_to(self, destination: "Location") -> None:
        """Rename atomically. An existing destination is never overwritten."""
        if destination.exists() or not self._files.rename(
            self._handle, destination._handle
        ):
            raise OSError(f"cannot move {self} to {destination}")

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        parent_dir = Location(self.spark, self._handle.getParent().toString())
        temp_file = parent_dir / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)


class Scratch:
    """A uniquely named directory that the current run owns and can therefore safely delete."""

    def __init__(self, parent: Location, label: str):
        self.location = parent / f"{label}-{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, to truncate lineage and survive executor loss."""
        path = (self.location / uuid.uuid4().hex).path
        with session_defaults(df.sparkSession, SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def publish(self, destination: Location) -> None:
        """Rename the directory to its final path, making its contents visible atomically."""
        self.location.move_to(destination)
        self.location = destination

    def discard(self, subpath: str = "") -> None:
        """Delete the directory, or only the given subpath."""
        self.location._files.delete((self.location / subpath)._handle, True)


def get_shared_dir(spark: SparkSession) -> Location:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stitchwork-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_scratch_dir(spark: SparkSession, label: str) -> Scratch:
    """Return a new directory for intermediate results, under the shared directory."""
    return Scratch(get_shared_dir(spark), label)


def create_run_dir(spark: SparkSession, label: str) -> Location:
    """Return a new directory for one run's tables and checkpoints, under the shared directory."""
    return create_scratch_dir(spark, label).location

"""Fault injection for the worst-case crash: after a write, but before progress is checkpointed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stitchwork.sources.tables import Target

_INJECTED_FAILURE_MESSAGE = (
    "recovery drill: failing on purpose before progress is saved"
)


class FaultInjectingTarget:
    """A target wrapper that can inject a one-time failure right after a non-empty append."""

    def __init__(self, table: Target):
        self.table = table
        self.crash_next = False

    def schema(self) -> StructType:
        return self.table.schema()

    def append(self, df: DataFrame, commit_id: str) -> None:
        self.table.append(df, commit_id)
        if self.crash_next and not self.table.read([commit_id]).isEmpty():
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    @contextmanager
    def surviving(self) -> Iterator[None]:
        """Suppress the injected streaming query failure and propagate any other exception."""
        try:
            yield
        except StreamingQueryException as exc:
            if _INJECTED_FAILURE_MESSAGE not in str(exc):
                raise
        self.crash_next = False

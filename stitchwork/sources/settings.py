"""Temporary Spark session configuration, scoped to the library's own operations."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_LOCK = Lock()
_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session.

    Settings are reference-counted across threads, and each is unset when its last user exits.
    """
    with _LOCK:
        acquired_refs = [
            (spark, key)
            for key in settings
            if (spark, key) in _REF_COUNTS or spark.conf.get(key, None) is None
        ]
        _REF_COUNTS.update(acquired_refs)
        for _, key in acquired_refs:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _LOCK:
            _REF_COUNTS.subtract(acquired_refs)
            for _, key in acquired_refs:
                if not _REF_COUNTS[spark, key]:
                    del _REF_COUNTS[spark, key]
                    spark.conf.unset(key)

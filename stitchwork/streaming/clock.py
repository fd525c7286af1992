"""A scaled event-time clock for streaming windows and watermarks.

Spark's watermarks have millisecond precision and do not support times before 1970. This clock maps
each microsecond from 1970 to 2200 to a one-millisecond *tick*, so a session closes on the exact
event. Times outside that range are not scaled, to avoid overflow. The mapping is strictly
increasing, so those sessions are just as accurate; they only close a few days later.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    make_interval,
    timestamp_micros,
)

from stitchwork.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND

_MICROS_PER_YEAR = 36525 * MICROS_PER_DAY // 100
_HIGH_PRECISION_SPAN = 230 * _MICROS_PER_YEAR
_MAX_RANGE_MICROS = 20_000 * _MICROS_PER_YEAR
_MICROS_PER_TICK = 1000


def is_in_clock_range(micros: Column) -> Column:
    """Check whether a time in epoch microseconds is within about 20,000 years of the epoch."""
    return coalesce(
        micros.between(_MICROS_PER_YEAR - _MAX_RANGE_MICROS, _MAX_RANGE_MICROS),
        lit(False),
    )


def _to_clock_micros(micros: Column) -> Column:
    clamped_micros = least(greatest(micros, lit(0)), lit(_HIGH_PRECISION_SPAN))
    return _MAX_RANGE_MICROS + micros + clamped_micros * (_MICROS_PER_TICK - 1)


def min_clock_time() -> Column:
    """Return a time, in epoch microseconds, that precedes the clock's supported range."""
    return lit(MICROS_PER_DAY - _MAX_RANGE_MICROS)


def to_clock_time(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp on the scaled clock."""
    return timestamp_micros(_to_clock_micros(micros))


def max_interval_below(start_micros: Column, end_micros: Column) -> Column:
    """Return the longest scaled-clock interval strictly shorter than the gap between two times."""
    duration_micros = _to_clock_micros(end_micros) - _to_clock_micros(start_micros) - 1
    return make_interval(secs=duration_micros.cast("decimal(24,6)") / MICROS_PER_SECOND)


def ticks_to_interval(ticks: int) -> str:
    return f"{ticks} milliseconds"

"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add the given number of microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``period_micros`` and return it as epoch microseconds."""
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(period_micros))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(period_start(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (period_start(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def to_local_time(timestamp: Column, zone: str = "UTC") -> Column:
    """Convert a timestamp to wall-clock time (``TIMESTAMP_NTZ``) in ``zone``."""
    utc_ntz = expr(_NTZ_EPOCH_SQL) + unix_micros(timestamp) * expr(
        "INTERVAL '0.000001' SECOND"
    )
    return (
        utc_ntz if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_ntz)
    )


def from_utc_wall_time(wall_time: Column) -> Column:
    """Convert a UTC wall-clock time (``TIMESTAMP_NTZ``) to a timestamp."""
    elapsed = (wall_time - expr(_NTZ_EPOCH_SQL)).cast("interval second")
    return timestamp_seconds(elapsed.cast("decimal(18,6)"))

"""UTC timestamp arithmetic that is independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from haulmetry.functions.columns import ColumnOrName, as_column

# Durations in seconds.
SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400

MICROS_PER_SECOND = 1_000_000
UNKNOWN_DAY = "unknown"

# Device timestamp format in messages: yyyy-MM-dd HH:mm:ss with optional fractional seconds.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def floor_time(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval of length ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def day_label(timestamp: ColumnOrName) -> Column:
    """Format the UTC date as a ``yyyy-MM-dd`` partition value, or ``unknown`` for null."""
    return coalesce(utc_date(timestamp).cast("string"), lit(UNKNOWN_DAY))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, omitting the fraction if it is zero."""
    fraction = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    base_text = _to_utc_ntz(floor_time(timestamp, SECOND)).cast("string")
    return when(
        fraction > 0, concat_ws(".", base_text, lpad(fraction.cast("string"), 6, "0"))
    ).otherwise(base_text)


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a device timestamp string as UTC, returning null for other formats and invalid dates or times."""
    text = as_column(text)
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def _to_utc_ntz(timestamp: ColumnOrName) -> Column:
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )

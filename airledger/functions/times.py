"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in a DST gap. Subtraction, interval addition and casts don't, so only those are used.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("long")


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return as_column(time) + F.lit(seconds).cast("interval second")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(F.expr(_EPOCH), time)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a timestamp. The inverse of :func:`epoch_seconds`."""
    return add_seconds(F.expr(_EPOCH), as_column(seconds))


def whole_second(time: ColumnOrName) -> Column:
    """Truncate a timestamp to second precision."""
    seconds = F.extract(F.lit("second"), as_column(time))
    return add_seconds(time, F.floor(seconds) - seconds)


def time_bucket(time: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains ``time``."""
    return F.floor(epoch_seconds(time) / seconds)


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday on or before ``time``."""
    return F.trunc(as_column(time).cast("date"), "week")


def time_text(time: ColumnOrName) -> Column:
    """Format a second-precision timestamp as ``YYYY-MM-DD HH:MM:SS``."""
    return as_column(time).cast("string")


def resolve_as_of(as_of: datetime | None = None) -> datetime:
    """Return ``as_of`` (default: now) as a naive datetime truncated to seconds. Aware values are converted to UTC."""
    timestamp = as_of or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc)
    return timestamp.replace(microsecond=0, tzinfo=None)


def time_literal(as_of: datetime | None = None) -> Column:
    """Return the result of :func:`resolve_as_of` as a ``timestamp_ntz`` literal."""
    return F.lit(resolve_as_of(as_of).isoformat(sep=" ")).cast("timestamp_ntz")

"""Normalisation expressions and predicates for comparing flight columns.

Values are stored in their original case, but codes are compared case-insensitively. A code is unknown if it is
null or empty. Only callsigns are trimmed, because transponders pad them with spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions import ColumnOrName, as_column
from airledger.functions.times import DAY, seconds_between


def is_known(column: ColumnOrName) -> Column:
    """Check whether a code is neither null nor empty. The result is never null."""
    column = as_column(column)
    return column.isNotNull() & (column != "")


def transponder() -> Column:
    """Return the lowercased transponder address."""
    return F.lower("icao24").alias("transponder")


def code(name: str) -> Column:
    """Uppercase an airport code, type code or registration, keeping the column name."""
    return F.upper(name).alias(name)


def code_or_blank(name: str) -> Column:
    """Like :func:`code`, but coalesce null to an empty string so that all unknown codes compare equal."""
    return F.coalesce(F.upper(name), F.lit("")).alias(name)


def callsign() -> Column:
    """Return the trimmed, uppercased callsign, or an empty string if it is null."""
    return F.coalesce(F.upper(F.trim("callsign")), F.lit("")).alias("callsign")


def operator() -> Column:
    """Extract the airline code if the callsign starts with three letters and a digit, else return an empty string."""
    return F.regexp_extract(callsign(), "^([A-Z]{3})[0-9]", 1).alias("operator")


def duration() -> Column:
    """Return the seconds from ``firstseen`` to ``lastseen``. Invalid records have a zero or negative duration."""
    return seconds_between("firstseen", "lastseen").alias("seconds")


def has_positive_duration() -> Column:
    """Check whether ``lastseen`` is after ``firstseen``."""
    return F.col("lastseen") > F.col("firstseen")


def has_plausible_duration() -> Column:
    """Check whether the flight duration is between one second and 24 hours, inclusive."""
    return duration().between(1, DAY)


def has_route() -> Column:
    """Check whether both origin and destination are known. They may be the same airport."""
    return is_known("origin") & is_known("destination")

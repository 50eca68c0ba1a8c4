"""Parse CSV lines into typed values. Malformed values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions import ColumnOrName, as_column

# Fields that exactly match one of these markers, quoted or not, are read as null.
NULL_MARKERS = ("\\N", "NULL")

_CSV_FIELD_PATTERN = r'\G(?:"((?:[^"]++|"")*+)"|([^,]*+)),'
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_DECIMAL_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"


def without_line_end(line: ColumnOrName) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line, with its line ending already removed, into an array of fields.

    In a quoted field, commas are literal and a doubled quote is an escaped quote. Nearly all lines have no quotes
    and skip the regex. In the rest, delimiters are first replaced with line feeds, which cannot occur within a line.
    """
    line = as_column(line)
    newline_delimited = F.regexp_replace(
        F.concat(line, F.lit(",")), _CSV_FIELD_PATTERN, "\n$1$2"
    )
    unescaped = F.replace(
        F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"')
    )
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def marker_to_null(field: ColumnOrName) -> Column:
    """Replace null markers with null. Empty strings are kept: they count as transponder and destination values."""
    field = as_column(field)
    return F.when(~field.isin(*NULL_MARKERS), field)


def parse_timestamp(field: ColumnOrName) -> Column:
    """Parse the first 19 characters as ``YYYY-MM-DD HH:MM:SS``, ignoring fractional seconds and any UTC offset."""
    return _cast_if_matches(
        F.substring(field, 1, 19), f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz"
    )


def parse_day(field: ColumnOrName) -> Column:
    """Parse the first 10 characters as ``YYYY-MM-DD``."""
    return _cast_if_matches(F.substring(field, 1, 10), _DATE_PATTERN, "date")


def blank_to_double(field: ColumnOrName) -> Column:
    """Parse a finite decimal number, allowing a sign, exponent and surrounding spaces. Blank fields become null."""
    number = _cast_if_matches(as_column(field), _DECIMAL_PATTERN, "double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast only values that fully match ``pattern``, as Spark's casts are lenient (``2024-1-5``, ``NaN``, ``1d``)."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text).try_cast(data_type)

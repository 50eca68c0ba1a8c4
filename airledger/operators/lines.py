"""Parse, cast and validate flight CSV lines.

Each operator takes a DataFrame with the raw text in ``line`` and passes all other columns through. All operators
are row-wise transformations and require no shuffle.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, TimestampNTZType

from airledger.functions import fields
from airledger.functions.flights import is_known
from airledger.schema import FLIGHT_SCHEMA, FLIGHT_COLUMNS

_PARSERS_BY_TYPE = {
    TimestampNTZType(): fields.parse_timestamp,
    DateType(): fields.parse_day,
    DoubleType(): fields.blank_to_double,
}

# Validation errors for a line are formatted as "origin: too_long; day: missing".
_ERROR_SEPARATOR = "; "
_RULE_SEPARATOR = ": "

FILE_ERROR_PREFIX = f"file{_RULE_SEPARATOR}"
LINE_ENCODING_ERROR = f"line{_RULE_SEPARATOR}bad_encoding"


def format_file_error(error_col: str) -> Column:
    """Format a file-level error as a ``problems`` value, or null where ``error_col`` is null."""
    return F.concat(F.lit(FILE_ERROR_PREFIX), error_col)


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, which is treated as the header regardless of its content."""
    return lines.filter("line_no > 1")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into the 16 flight columns by position, as strings, and add its actual ``field_count``."""
    text_exprs = (f"{name}_text AS {name}" for name in FLIGHT_COLUMNS)
    return _split(lines).selectExpr(
        *_passthrough_columns(lines), *text_exprs, "field_count"
    )


def select_raw_rows(split_df: DataFrame) -> DataFrame:
    """Return the split lines that have exactly 16 fields, without validating their values."""
    return split_df.filter(F.col("field_count") == len(FLIGHT_SCHEMA)).drop(
        "field_count"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into 16 typed columns and record validation errors in ``problems`` (null if valid).

    The raw text in ``line`` is retained only for invalid lines.
    """
    has_errors = F.col("problems") != ""
    exprs = _build_validation_exprs(lines.sparkSession.sparkContext)
    return (
        _split(lines)
        .withColumns(exprs.values)
        .select(
            *lines.columns,
            *FLIGHT_COLUMNS,
            _pushdown_barrier(exprs.problems, "problems"),
        )
        .withColumns(
            {name: F.when(has_errors, F.col(name)) for name in ("line", "problems")}
        )
    )


def select_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return validated_df.filter("problems IS NULL").drop("line", "problems")


def typed_projection(lines: DataFrame) -> DataFrame:
    """Return valid lines as typed flight records. Strings are unchanged and numbers are not range-checked."""
    return select_valid_rows(validate_lines(lines))


def constraint_check(lines: DataFrame) -> DataFrame:
    """Return one row per flight schema violation, with ``column_name``, ``rule`` and the field text as ``value``."""
    column_name, rule = (F.split("problem", _RULE_SEPARATOR)[i] for i in (0, 1))
    raw_value = F.get(
        _split_line_fields(),
        (F.array_position(F.lit(list(FLIGHT_COLUMNS)), column_name) - 1).cast("int"),
    )
    return (
        validate_lines(lines)
        .filter("problems IS NOT NULL")
        .select(
            *lines.columns,
            F.explode(F.split("problems", _ERROR_SEPARATOR)).alias("problem"),
        )
        .withColumns(
            {
                "column_name": column_name,
                "rule": rule,
                "value": fields.marker_to_null(raw_value),
            }
        )
        .drop("line", "problem")
    )


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [f"`{name}`" for name in lines.columns if name != "line"]


def _pushdown_barrier(expr: Column, name: str) -> Column:
    """Wrap the expression in a single-row generator to block predicate pushdown.

    A pushed-down filter would split the line again for every field it references. The barrier also starts a new
    method in the generated code, which would otherwise be a single method too large for the JVM to compile.
    """
    return F.explode(F.array(expr)).alias(name)


def _split(lines: DataFrame) -> DataFrame:
    text_exprs = _build_validation_exprs(lines.sparkSession.sparkContext).texts
    field_count = _pushdown_barrier(F.size("fields"), "field_count")
    return (
        lines.withColumn("fields", _split_line_fields())
        .withColumns(text_exprs)
        .select("*", field_count)
    )


def _split_line_fields() -> Column:
    return fields.split_fields(fields.without_line_end("line"))


class _ValidationExprs(NamedTuple):
    texts: dict[str, Column]
    values: dict[str, Column]
    problems: Column


@lru_cache(maxsize=1)
def _build_validation_exprs(context: SparkContext) -> _ValidationExprs:
    """Build the parsing and validation expressions, cached per SparkContext to avoid hundreds of JVM calls per batch."""
    return _ValidationExprs(
        texts={
            f"{name}_text": fields.marker_to_null(F.get("fields", i))
            for i, name in enumerate(FLIGHT_COLUMNS)
        },
        values={
            field.name: _PARSERS_BY_TYPE.get(field.dataType, F.col)(
                f"{field.name}_text"
            )
            for field in FLIGHT_SCHEMA
        },
        problems=_build_errors_expr(),
    )


def _build_errors_expr() -> Column:
    """Build the expression listing a line's validation errors, or an empty string if the line is valid.

    Field-level checks are skipped after a line-level error because the parsed fields are unreliable.
    """
    field_errors = (
        F.when(is_violated, f"{field.name}{_RULE_SEPARATOR}{rule}")
        for field in FLIGHT_SCHEMA
        for rule, is_violated in _build_field_rules(field)
    )
    return (
        F.when(~F.is_valid_utf8("line"), LINE_ENCODING_ERROR)
        .when(
            F.col("field_count") != len(FLIGHT_SCHEMA),
            f"line{_RULE_SEPARATOR}field_count",
        )
        .otherwise(F.concat_ws(_ERROR_SEPARATOR, *field_errors))
    )


def _build_field_rules(field: StructField) -> Iterator[tuple[str, Column]]:
    """Yield (rule name, violation condition) pairs for a field. The conditions are mutually exclusive."""
    raw_value = F.col(f"{field.name}_text")
    parsed_value = F.col(field.name)
    if "max_length" in field.metadata:
        yield "too_long", F.length(raw_value) > field.metadata["max_length"]
    if not field.nullable:
        yield "missing", ~is_known(raw_value)
    if field.dataType in _PARSERS_BY_TYPE:
        yield (
            "bad_number" if field.dataType == DoubleType() else "bad_time"
        ), parsed_value.isNull() & (raw_value != "")

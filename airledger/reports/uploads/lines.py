"""Line-level parsing and validation reports for landing files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.fields import blank_to_double, parse_day, parse_timestamp
from airledger.operators.lines import (
    constraint_check,
    data_lines,
    select_raw_rows,
    split_lines,
    typed_projection,
)
from airledger.schema import POSITION_COLUMNS
from airledger.sources.tables import read_table


def violations(landing_lines: DataFrame) -> DataFrame:
    """Return all flight schema violations by file, line and column."""
    return constraint_check(data_lines(landing_lines))


def rejection_reasons(landing_lines: DataFrame) -> DataFrame:
    """Count the failing lines and files for each column and rule.

    ``sole_cause`` counts files with no other violation. It helps prioritize upstream fixes, as those would then load.
    """
    return (
        violations(landing_lines)
        .groupBy("file_id", "column_name", "rule")
        .agg(F.count("*").alias("lines"))
        .withColumn(
            "is_only_fault", F.count("*").over(Window.partitionBy("file_id")) == 1
        )
        .groupBy("column_name", "rule")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("files"),
            F.count_if("is_only_fault").alias("sole_cause"),
        )
    )


def run_typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid data line into a typed flight record, even if its file also has invalid lines."""
    return typed_projection(_read_data_lines(spark, data_dir))


def run_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema violations for the input tables in ``data_dir``."""
    return violations(read_table(spark, data_dir, "landing_lines"))


def run_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the schema violations for the input tables in ``data_dir``."""
    return rejection_reasons(read_table(spark, data_dir, "landing_lines"))


def run_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``firstseen`` and ``lastseen`` for each 16-field line. Invalid timestamps become null."""
    timestamp_cols = (
        parse_timestamp(name).alias(name) for name in ("firstseen", "lastseen")
    )
    return _read_raw_rows(spark, data_dir).select("file_id", "line_no", *timestamp_cols)


def run_parse_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reporting day for each 16-field line. Invalid dates become null."""
    return _read_raw_rows(spark, data_dir).select(
        "file_id", "line_no", parse_day("day").alias("day")
    )


def run_blank_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the position columns for each 16-field line. Blank, non-numeric and non-finite values become null."""
    position_cols = (blank_to_double(name).alias(name) for name in POSITION_COLUMNS)
    return _read_raw_rows(spark, data_dir).select("file_id", "line_no", *position_cols)


def _read_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_lines(read_table(spark, data_dir, "landing_lines"))


def _read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_raw_rows(split_lines(_read_data_lines(spark, data_dir)))

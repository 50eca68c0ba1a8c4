"""Column profiling and plausibility checks for rows that passed schema validation."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import has_plausible_duration
from airledger.functions.geo import FIRST_POSITION, LAST_POSITION, is_valid_position
from airledger.schema import (
    FLIGHT_COLUMNS,
    POSITION_COLUMNS,
    TEXT_COLUMNS,
    TIME_COLUMNS,
)
from airledger.sources.tables import read_table


def column_profile(flights: DataFrame) -> DataFrame:
    """Compute the null, blank and exact distinct counts and the value range of each flight column.

    Always returns 16 rows. Values are compared as stored, so case and whitespace matter. Text columns report
    ``max_length``, position columns a numeric range, and time columns a timestamp range; inapplicable measures
    are null.
    """
    text_profile = _profile_columns(
        flights.select(*TEXT_COLUMNS),
        F.expr("sum(if(value = '', n, 0)) AS blank_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    numeric_profile = _profile_columns(
        flights.select(*POSITION_COLUMNS),
        F.min("value").alias("min_number"),
        F.max("value").alias("max_number"),
    )
    time_profile = _profile_columns(
        flights.select([F.col(name).cast("timestamp_ntz") for name in TIME_COLUMNS]),
        F.min("value").alias("min_time"),
        F.max("value").alias("max_time"),
    )
    profiles = text_profile.unionByName(
        numeric_profile, allowMissingColumns=True
    ).unionByName(time_profile, allowMissingColumns=True)
    name_expr = F.explode(F.lit(list(FLIGHT_COLUMNS))).alias("column_name")
    column_names = flights.sparkSession.range(1, numPartitions=1).select(name_expr)
    count_cols = ["row_count", "null_count", "blank_count", "distinct_count"]
    return (
        column_names.join(profiles, "column_name", "left")
        .fillna(0, count_cols)
        .select(
            "column_name",
            *count_cols,
            "max_length",
            "min_number",
            "max_number",
            "min_time",
            "max_time",
        )
    )


def _profile_columns(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Profile columns of a single data type, deriving all statistics from pre-aggregated value counts."""
    unpivoted = df.unpivot([], df.columns, "column_name", "value")
    return (
        unpivoted.groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            F.count("value").alias("distinct_count"),
            *agg_exprs,
        )
    )


def plausibility_audit(flights: DataFrame) -> DataFrame:
    """Count the rows per load that violate each plausibility rule, and those that violate at least one.

    The address must be six hex digits, and the duration between one second and 24 hours. The day must be the date
    of the first or last signal. Positions must be in range and not (0, 0); a missing coordinate is not a violation.
    A load with unusually many violations suggests a fault in the feed.
    """
    rules = {
        "bad_address": ~F.coalesce(
            F.col("icao24").rlike(r"\A[0-9A-Fa-f]{6}\z"), F.lit(False)
        ),
        "bad_duration": ~has_plausible_duration(),
        "bad_day": ~F.col("day").isin(
            F.col("firstseen").cast("date"), F.col("lastseen").cast("date")
        ),
        "bad_position": ~is_valid_position(FIRST_POSITION)
        | ~is_valid_position(LAST_POSITION),
    }
    flagged = flights.withColumns(rules).withColumn(
        "implausible", reduce(or_, map(F.col, rules))
    )
    violation_counts = (
        F.count_if(name).alias(name) for name in (*rules, "implausible")
    )
    return flagged.groupBy("load_id").agg(
        F.count("*").alias("row_count"), *violation_counts
    )


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the flights table in ``data_dir``."""
    return column_profile(read_table(spark, data_dir, "flights"))


def run_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plausibility checks on the flights in ``data_dir``."""
    return plausibility_audit(read_table(spark, data_dir, "flights"))

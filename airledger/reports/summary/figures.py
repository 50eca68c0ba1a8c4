"""One query per summary metric. Computing them together with :mod:`airledger.operators.summary` is cheaper."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import transponder
from airledger.operators.summary import (
    compute_metrics,
    stamp_updated_at,
    standing,
    compute_totals,
)
from airledger.plans import DEFAULT_AS_OF
from airledger.reports.summary.destinations import destination_counts
from airledger.sources.tables import read_table


def row_count(flights: DataFrame) -> DataFrame:
    """Count rows, including duplicates."""
    return flights.agg(F.count("*").alias("row_count"))


def last_seen(flights: DataFrame) -> DataFrame:
    """Return the timestamp of the latest signal, or null if there are no flights."""
    return flights.agg(F.max("lastseen").alias("last_transponder_seen_at"))


def unique_transponders(flights: DataFrame) -> DataFrame:
    """Return the exact, case-insensitive count of distinct addresses, including blank but excluding null."""
    return flights.agg(
        F.count_distinct(transponder()).alias("count_of_unique_transponders")
    )


def scalar_subquery(df: DataFrame, subquery: DataFrame) -> DataFrame:
    """Add a scalar subquery's result to every row. If the subquery is empty, all rows are kept and get null."""
    (column_name,) = subquery.columns
    return df.withColumn(column_name, subquery.scalar())


def run_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights in ``data_dir``."""
    return row_count(read_table(spark, data_dir, "flights"))


def run_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest signal timestamp for the flights in ``data_dir``."""
    return last_seen(read_table(spark, data_dir, "flights"))


def run_unique_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct transponders for the flights in ``data_dir``."""
    return unique_transponders(read_table(spark, data_dir, "flights"))


def run_scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and most popular destination as a single row, even if there are no flights."""
    flights = read_table(spark, data_dir, "flights")
    top_destination = (
        destination_counts(flights).orderBy(standing("n", "destination")).limit(1)
    )
    return scalar_subquery(
        row_count(flights),
        top_destination.select(F.col("destination").alias("most_popular_destination")),
    )


def run_stamp_updated_at(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the four metrics separately for each load and add the computation timestamp."""
    return stamp_updated_at(
        compute_metrics(
            compute_totals(read_table(spark, data_dir, "flights"), ["load_id"]),
            ["load_id"],
        ),
        as_of,
    )

"""Ingestion latency and daily volume checks for the flight feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import HOUR, seconds_between
from airledger.operators.quantiles import compute_distribution
from airledger.sources.tables import read_table, read_tables

BASELINE_DAYS = 7


def load_lateness(flights: DataFrame, flight_loads: DataFrame) -> DataFrame:
    """Compute ingestion latency per reporting day, measured from each row's last signal to its load's commit.

    This indicates how long to wait before treating a day as complete. Quantiles are exact, delays may be negative,
    and rows from unknown loads are excluded.
    """
    delays = flights.join(flight_loads, "load_id").withColumn(
        "delay", seconds_between("lastseen", "loaded_at")
    )
    daily_stats = (
        flights.groupBy("day", "load_id")
        .count()
        .join(flight_loads, "load_id")
        .groupBy("day")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    quantiles = {
        "median_delay_seconds": 50,
        "p99_delay_seconds": 99,
        "max_delay_seconds": 100,
    }
    return daily_stats.join(
        compute_distribution(delays, ["day"], "delay", HOUR, **quantiles).drop(
            "n", "mean"
        ),
        "day",
    )


def daily_volume_gaps(flights: DataFrame) -> DataFrame:
    """Classify the row volume of every date from the first to the last day as ``missing``, ``low`` or ``ok``.

    The ``baseline`` is the mean row count of the previous seven dates, including empty ones. A date is ``low`` if
    its count is below half the baseline. The first seven dates have no baseline.
    """
    volumes = flights.groupBy("day").agg(F.count("*").alias("n"))
    date_range = volumes.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    calendar = date_range.select(
        "first_day", F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    rolling_counts = (
        volumes.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
        )
        .groupBy(F.date_add("day", "days_later").alias("day"))
        .agg(
            F.expr("sum(if(days_later = 0, n, 0)) AS row_count"),
            F.expr("sum(if(days_later > 0, n, 0)) AS before"),
        )
    )
    row_count = F.col("row_count")
    baseline = F.when(
        F.datediff("day", "first_day") >= BASELINE_DAYS, F.col("before") / BASELINE_DAYS
    )
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count < baseline / 2, "low")
        .otherwise("ok")
    )
    daily_counts = calendar.join(rolling_counts, "day", "left").fillna(0)
    return daily_counts.select(
        "day", row_count, baseline.alias("baseline"), status.alias("status")
    )


def run_load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency for the flights in ``data_dir``."""
    return load_lateness(*read_tables(spark, data_dir, "flights", "flight_loads"))


def run_daily_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing and low-volume days for the flights in ``data_dir``."""
    return daily_volume_gaps(read_table(spark, data_dir, "flights"))

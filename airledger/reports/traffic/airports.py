"""Airport traffic reports. A movement is a departure or an arrival at a known airport."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.flights import code, is_known
from airledger.functions.times import DAY, HOUR
from airledger.operators.intervals import look_ahead
from airledger.session import get_shuffle_partitions
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table

TRAILING_DAYS = 7


def movements(flights: DataFrame) -> DataFrame:
    """Unpivot each flight into up to two movement rows with ``airport``, ``time`` and ``is_departure``."""
    stack_expr = "stack(2, origin, firstseen, true, destination, lastseen, false) AS (airport, time, is_departure)"
    return (
        flights.selectExpr(stack_expr)
        .filter(is_known("airport"))
        .withColumn("airport", code("airport"))
    )


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Count departures and arrivals per airport and date, with a trailing seven-day mean of movements.

    Departures are dated by ``firstseen`` and arrivals by ``lastseen``. Dates without movements have no row, but
    count as zero in the mean.
    """
    daily_counts = (
        movements(flights)
        .groupBy("airport", F.col("time").cast("date").alias("traffic_date"))
        .agg(
            F.count_if("is_departure").alias("departures"),
            F.count_if(~F.col("is_departure")).alias("arrivals"),
        )
    )
    trailing_window = (
        Window.partitionBy("airport")
        .orderBy(F.unix_date("traffic_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_counts.withColumn(
        "mean_movements_7d",
        F.sum(F.expr("departures + arrivals")).over(trailing_window) / TRAILING_DAYS,
    )


def airport_peak_hour(flights: DataFrame) -> DataFrame:
    """Find each airport's busiest 60-minute sliding window, breaking ties by earliest start.

    Clock hours would understate a peak that spans an hour boundary, so a window is evaluated from every movement.
    """
    # AQE sizes partitions by bytes, and these narrow rows compress so well that it would assign too many to a task.
    num_partitions = get_shuffle_partitions(flights.sparkSession)
    # Timestamps have second precision, so the window's inclusive end is 3599 seconds after its start.
    window_counts = look_ahead(
        _get_movement_events(flights), ["airport"], HOUR - 1, num_partitions
    )
    earliest_peak = F.min(F.struct((-F.col("events_ahead")).alias("fewer"), "time"))
    return window_counts.groupBy("airport").agg(
        F.sum("events").alias("movements"),
        F.max("events_ahead").alias("peak_movements"),
        earliest_peak["time"].alias("peak_start"),
    )


def _get_movement_events(flights: DataFrame) -> DataFrame:
    """Return movements as ``airport``, ``time`` and ``events``, with at most 86,400 rows per airport and date.

    Few movements share a timestamp, so aggregating all of them per second would add a full shuffle for little gain.
    Only skewed (airport, date) keys are pre-aggregated, where duplicate timestamps would otherwise overload one task.
    """
    key_cols = ["airport", "date"]
    events = movements(flights).selectExpr(
        "airport", "CAST(time AS date) AS date", "time", "1L AS events"
    )
    hot_keys = materialize(
        events.groupBy(key_cols).count().filter(F.col("count") > DAY)
    )
    if not hot_keys.isEmpty():
        per_second = (
            events.join(hot_keys, key_cols, "left_semi")
            .groupBy(*key_cols, "time")
            .agg(F.count("*").alias("events"))
        )
        events = events.join(hot_keys, key_cols, "left_anti").unionByName(per_second)
    return events.drop("date")


def run_airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily movements per airport for the flights in ``data_dir``."""
    return airport_daily_traffic(read_table(spark, data_dir, "flights"))


def run_airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's peak hour for the flights in ``data_dir``."""
    return airport_peak_hour(read_table(spark, data_dir, "flights"))

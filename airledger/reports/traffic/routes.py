"""Route traffic reports. A route is a directed pair of known airports; origin and destination may be the same."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.flights import (
    code,
    duration,
    has_positive_duration,
    has_route,
    is_known,
    transponder,
)
from airledger.functions.geo import track_km
from airledger.functions.times import MINUTE
from airledger.operators.quantiles import compute_distribution
from airledger.sources.tables import read_table

ROUTE_COLUMNS = ["origin", "destination"]


def top_destinations_per_origin(flights: DataFrame, top: int = 3) -> DataFrame:
    """Return the ``top`` most popular destinations per origin, with their share of that origin's flights.

    Ties are broken by the smallest airport code. Flights are pre-aggregated per route, so even a hub has only one
    row per destination to rank.
    """
    origin_window = Window.partitionBy("origin")
    return (
        flights.filter(has_route())
        .groupBy(*map(code, ROUTE_COLUMNS))
        .agg(F.count("*").alias("n"))
        .select(
            "origin",
            F.row_number()
            .over(origin_window.orderBy(F.desc("n"), "destination"))
            .alias("rank"),
            "destination",
            "n",
            (F.col("n") / F.sum("n").over(origin_window)).alias("share"),
        )
        .filter(F.col("rank") <= top)
    )


def route_changes(flights: DataFrame) -> DataFrame:
    """Classify each route's month-over-month trend, comparing only consecutive months that both have flights.

    Routes flown in either month are included. ``n`` is the current month's flight count and ``n_before`` is the
    previous month's.
    """
    month = F.trunc("day", "month").alias("month")
    months = flights.select(month).distinct()
    comparable_months = months.join(
        months.select(F.add_months("month", 1).alias("month")), "month", "left_semi"
    )
    current_count = F.col("n")
    previous_count = F.col("n_before")
    trend = (
        F.when(previous_count == 0, "opened")
        .when(current_count == 0, "closed")
        .when(current_count > previous_count, "up")
        .when(current_count < previous_count, "down")
        .otherwise("same")
    )
    return (
        flights.filter(has_route())
        .groupBy(month, *map(code, ROUTE_COLUMNS))
        .count()
        .selectExpr(
            *ROUTE_COLUMNS,
            "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (month, n, n_before)"
        )
        .join(comparable_months, "month", "left_semi")
        .groupBy("month", *ROUTE_COLUMNS)
        .agg(F.sum(current_count).alias("n"), F.sum(previous_count).alias("n_before"))
        .withColumn("trend", trend)
    )


def route_statistics(flights: DataFrame) -> DataFrame:
    """Compute flight and aircraft counts, exact median and 90th-percentile duration, and mean distance per route.

    Flights without a positive duration are excluded. Distance is the great-circle distance from the first to the
    last position, averaged over the flights that have both.
    """
    valid_flights = flights.filter(has_route() & has_positive_duration()).select(
        *map(code, ROUTE_COLUMNS), transponder(), duration(), track_km()
    )
    routes = valid_flights.groupBy(ROUTE_COLUMNS).agg(
        F.count_distinct(F.when(is_known("transponder"), F.col("transponder"))).alias(
            "transponders"
        ),
        F.avg("km").alias("mean_km"),
    )
    durations = compute_distribution(
        valid_flights,
        ROUTE_COLUMNS,
        "seconds",
        5 * MINUTE,
        median_seconds=50,
        p90_seconds=90,
    )
    return routes.join(durations, ROUTE_COLUMNS).select(
        *ROUTE_COLUMNS, "n", "transponders", "median_seconds", "p90_seconds", "mean_km"
    )


def run_top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top destinations per origin for the flights in ``data_dir``."""
    return top_destinations_per_origin(read_table(spark, data_dir, "flights"))


def run_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month route changes for the flights in ``data_dir``."""
    return route_changes(read_table(spark, data_dir, "flights"))


def run_route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route statistics for the flights in ``data_dir``."""
    return route_statistics(read_table(spark, data_dir, "flights"))

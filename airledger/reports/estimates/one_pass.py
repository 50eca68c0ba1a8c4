"""Approximate aggregations that scan the flights once and shuffle only sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import (
    code,
    code_or_blank,
    duration,
    has_positive_duration,
    has_route,
)
from airledger.sources.tables import read_table

POPULAR_ONE_IN = 1000
MAX_TRACKED_ROUTES = 20_000
QUANTILE_SKETCH_SIZE = 8192


def _lane() -> Column:
    """Assign each partition to one of 256 buckets for a two-stage merge, so no single task merges every sketch."""
    return (F.spark_partition_id() % 256).alias("lane")


def approx_popular_routes(flights: DataFrame) -> DataFrame:
    """Find the routes with at least 0.1% of all flights, using a frequent-items sketch.

    With 20,000 counters the sketch never underestimates, and overestimates by at most 0.011% of the total. So no
    popular route is missed, and none under 0.089% is reported.
    """
    route_key = F.concat(F.length("origin"), F.lit(":"), "origin", "destination")
    top_routes = (
        flights.filter(has_route())
        .select(code("origin"), code("destination"))
        .select(route_key.alias("route"), _lane())
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {MAX_TRACKED_ROUTES}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Unlike a global aggregation, grouping by a constant returns no row when there are no sketches to merge.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ROUTES}) AS sketch"),
            F.sum("n").alias("total"),
        )
        .selectExpr(
            f"approx_top_k_estimate(sketch, {2 * POPULAR_ONE_IN}) AS routes", "total"
        )
    )
    origin_length, airport_codes = (F.split("item", ":", 2)[index] for index in (0, 1))
    return (
        top_routes.select(F.inline("routes"), "total")
        .filter(F.col("count") * POPULAR_ONE_IN >= F.col("total"))
        .select(
            F.left(airport_codes, origin_length.cast("int")).alias("origin"),
            F.substr(airport_codes, origin_length.cast("int") + 1).alias("destination"),
            F.col("count").alias("approx_n"),
            "total",
        )
    )


def approx_duration_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations per aircraft type and overall (null type). Rank error is about 0.04%."""
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}_seconds"
        )
        for percentile in (50, 90, 99)
    )
    return (
        flights.filter(has_positive_duration())
        .select(code_or_blank("typecode"), duration(), _lane())
        .groupBy("typecode", "lane")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint("seconds", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .rollup("typecode")
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("typecode", "n", *quantiles)
    )


def run_approx_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the popular routes for the flights in ``data_dir``."""
    return approx_popular_routes(read_table(spark, data_dir, "flights"))


def run_approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles for the flights in ``data_dir``."""
    return approx_duration_quantiles(read_table(spark, data_dir, "flights"))

"""Flight counts by destination. Grouping is case-insensitive; blank and null destinations are separate groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import code, is_known
from airledger.operators.summary import standing
from airledger.sources.tables import read_table


def destination_counts(flights: DataFrame) -> DataFrame:
    """Count rows per destination."""
    return flights.groupBy(code("destination")).agg(F.count("*").alias("n"))


def top_destination(flights: DataFrame) -> DataFrame:
    """Return exactly two rows: the most frequent destination overall (as in the summary) and among known airports."""

    def build_top_destination_expr(known_only: bool) -> Column:
        is_eligible = is_known("destination") if known_only else F.lit(True)
        flight_count = F.when(is_eligible, F.col("n"))
        return F.struct(
            F.lit(known_only).alias("known_only"),
            F.min(F.when(is_eligible, standing("n", "destination")))["code"].alias(
                "destination"
            ),
            F.zeroifnull(F.max(flight_count)).alias("n"),
            F.zeroifnull(F.sum(flight_count)).alias("total"),
        )

    results = destination_counts(flights).agg(
        F.array(
            build_top_destination_expr(False), build_top_destination_expr(True)
        ).alias("results")
    )
    return results.select(F.inline("results"))


def run_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights in ``data_dir`` per destination."""
    return destination_counts(read_table(spark, data_dir, "flights"))


def run_top_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most popular destination for the flights in ``data_dir``."""
    return top_destination(read_table(spark, data_dir, "flights"))

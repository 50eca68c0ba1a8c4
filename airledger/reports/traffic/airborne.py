"""Peak concurrency of airborne flights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.flights import has_plausible_duration
from airledger.functions.times import HOUR, from_epoch_seconds
from airledger.operators.intervals import split_at_period_boundaries
from airledger.sources.tables import read_table


def airborne_peaks(flights: DataFrame) -> DataFrame:
    """Compute the airborne flight count, peak concurrency and earliest peak time for each clock hour.

    Only flights with a plausible duration are included. Intervals are half-open, so a flight that lands as another
    takes off doesn't overlap it.

    Flights are split at hour boundaries, making each hour independent. Starts and ends are aggregated per second
    before the shuffle, so each window partition holds at most 3600 rows regardless of the number of flights.
    """
    deltas = (
        split_at_period_boundaries(flights.filter(has_plausible_duration()), HOUR)
        .selectExpr("period", "stack(2, start, 1, end, -1) AS (second, change)")
        .filter(F.col("second") < F.col("period") + HOUR)
        .groupBy("period", "second")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS starts"))
    )
    earliest_peak = F.min(F.struct((-F.col("airborne")).alias("fewer"), "second"))
    return (
        deltas.withColumn(
            "airborne",
            F.sum("change").over(Window.partitionBy("period").orderBy("second")),
        )
        .groupBy("period")
        .agg(
            F.sum("starts").alias("n"),
            F.max("airborne").alias("peak_airborne"),
            earliest_peak["second"].alias("peak"),
        )
        .select(
            from_epoch_seconds("period").alias("hour_start"),
            "n",
            "peak_airborne",
            from_epoch_seconds("peak").alias("peak_at"),
        )
    )


def run_airborne_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly airborne peaks for the flights in ``data_dir``."""
    return airborne_peaks(read_table(spark, data_dir, "flights"))

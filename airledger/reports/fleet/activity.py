"""Active aircraft counts and aircraft utilisation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.flights import has_plausible_duration, is_known, transponder
from airledger.functions.times import DAY, from_epoch_seconds
from airledger.operators.intervals import split_at_period_boundaries
from airledger.operators.timeline import SLICE, SlicedTimeline, running_sum
from airledger.sources.tables import read_table

TRAILING_DAYS = (1, 7, 28)


def rolling_transponders(flights: DataFrame) -> DataFrame:
    """Compute exact daily, rolling-window, first-seen and cumulative transponder counts per reporting day.

    A sighting marks its transponder as active only until the next sighting. At most one sighting per transponder
    therefore counts on any day, which reduces the distinct counts to sums over a small table of days and gaps.
    """
    max_window_days = F.lit(max(TRAILING_DAYS))
    transponder_window = Window.partitionBy("transponder").orderBy("day")
    sightings = (
        flights.select(transponder(), "day")
        .distinct()
        .withColumn("is_first", F.lag("day").over(transponder_window).isNull())
        .withColumn(
            "lasts",
            F.least(
                F.datediff(F.lead("day").over(transponder_window), "day"),
                max_window_days,
            ),
        )
        .groupBy("day", "is_first", "lasts")
        .agg(F.count("transponder").alias("n"))
    )
    active_counts = [
        F.expr(f"sum(if(age < {days}, n, 0)) AS active_{days}d")
        for days in TRAILING_DAYS
    ]
    daily = (
        sightings.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *active_counts,
            F.expr("sum(if(age = 0 AND is_first, n, 0)) AS first_timers"),
            F.min("age").alias("age"),
        )
        .filter("age = 0")
        .withColumn(SLICE, F.year("day"))
    )
    return (
        SlicedTimeline([], ["day"])
        .running(daily, seen_so_far=running_sum("first_timers"))
        .drop("age", SLICE)
    )


def aircraft_utilisation(flights: DataFrame) -> DataFrame:
    """Compute airborne seconds and the number of disjoint airborne intervals (``spells``) per aircraft and date.

    Duplicate and overlapping records would inflate a plain sum of durations, so overlapping or adjacent flights are
    merged into one interval. A flight that crosses midnight contributes to both dates.

    Only the longest flight per start second is kept, so a window partition has at most 86,400 rows.
    """
    valid_flights = flights.filter(is_known("icao24") & has_plausible_duration())
    intervals = (
        split_at_period_boundaries(valid_flights, DAY)
        .groupBy(transponder(), "period", "start")
        .agg(F.max("end").alias("end"))
    )
    preceding_window = (
        Window.partitionBy("transponder", "period")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("covered", F.max("end").over(preceding_window))
        .groupBy("transponder", "period")
        .agg(
            F.sum(F.greatest("end", "covered") - F.greatest("start", "covered")).alias(
                "airborne_seconds"
            ),
            F.expr("count_if(covered IS NULL OR start > covered) AS spells"),
        )
        .withColumn("period", from_epoch_seconds("period").cast("date"))
        .withColumnRenamed("period", "flight_date")
    )


def run_rolling_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling transponder counts for the flights in ``data_dir``."""
    return rolling_transponders(read_table(spark, data_dir, "flights"))


def run_aircraft_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aircraft utilisation for the flights in ``data_dir``."""
    return aircraft_utilisation(read_table(spark, data_dir, "flights"))

"""Reports based on each aircraft's flight sequence. Rows are deduplicated on the columns each report uses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import (
    callsign,
    code_or_blank,
    has_positive_duration,
    is_known,
    transponder,
)
from airledger.functions.times import DAY, HOUR, MINUTE, seconds_between
from airledger.operators.quantiles import compute_distribution
from airledger.operators.timeline import (
    HOT_KEY_ROWS,
    Timeline,
    apply_over_timelines,
    running_sum,
)
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table

MAX_TURNAROUND_SECONDS = DAY
MAX_SIGNAL_LOSS_SECONDS = 30 * MINUTE


def aircraft_turnarounds(
    flights: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Compute ground time statistics per airport for turnarounds of up to one day.

    Two consecutive flights of an aircraft form a turnaround if the second departs from the first one's destination.
    Otherwise an intermediate flight is missing, and the gap is not a valid ground time.
    """
    legs = flights.filter(is_known("icao24") & has_positive_duration()).select(
        transponder(),
        "firstseen",
        "lastseen",
        code_or_blank("origin"),
        code_or_blank("destination"),
    )
    ground_times = materialize(
        apply_over_timelines(
            legs, "transponder", legs.columns[1:], _compute_ground_times, hot_key_rows
        )
    )
    return compute_distribution(
        ground_times, ["airport"], "ground", HOUR, median=50
    ).selectExpr(
        "airport",
        "n AS turnarounds",
        "median AS median_ground_seconds",
        "mean AS mean_ground_seconds",
    )


def _compute_ground_times(legs: DataFrame, timeline: Timeline) -> DataFrame:
    return (
        timeline.previous(legs.distinct(), airport="destination", landed="lastseen")
        .withColumn("ground", seconds_between("landed", "firstseen"))
        .filter(
            F.expr("airport != '' AND airport = origin")
            & F.col("ground").between(0, MAX_TURNAROUND_SECONDS)
        )
        .select("airport", "ground")
    )


def stitch_split_tracks(
    flights: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Merge track segments split by coverage gaps, and number each aircraft's flights sequentially.

    A segment continues the previous one if both have the same non-blank callsign, the previous segment has no
    destination, the current one has no origin, and the gap between them is at most 30 minutes.
    """
    pieces = flights.filter(
        is_known("icao24") & (F.col("lastseen") >= F.col("firstseen"))
    ).select(
        transponder(),
        "firstseen",
        "lastseen",
        callsign(),
        code_or_blank("origin"),
        code_or_blank("destination"),
    )
    return apply_over_timelines(
        pieces, "transponder", pieces.columns[1:], _chains, hot_key_rows
    )


def _chains(pieces: DataFrame, timeline: Timeline) -> DataFrame:
    pieces = timeline.previous(
        pieces.distinct(),
        was_called="callsign",
        went_to="destination",
        lost_at="lastseen",
    )
    is_same_flight = F.expr(
        "callsign != '' AND callsign = was_called AND went_to = '' AND origin = ''"
    )
    is_continuation = is_same_flight & seconds_between("lost_at", "firstseen").between(
        0, MAX_SIGNAL_LOSS_SECONDS
    )
    # Only a flight's first segment can have an origin, and only its last segment can have a destination.
    return (
        timeline.running(
            pieces, flight_no=running_sum(F.when(is_continuation, 0).otherwise(1))
        )
        .groupBy("transponder", "flight_no", "callsign")
        .agg(
            F.max("origin").alias("origin"),
            F.max("destination").alias("destination"),
            F.min("firstseen").alias("firstseen"),
            F.max("lastseen").alias("lastseen"),
            F.count("*").alias("pieces"),
        )
    )


def run_aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround statistics for the flights in ``data_dir``."""
    return aircraft_turnarounds(read_table(spark, data_dir, "flights"))


def run_stitch_split_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge split tracks for the flights in ``data_dir``."""
    return stitch_split_tracks(read_table(spark, data_dir, "flights"))

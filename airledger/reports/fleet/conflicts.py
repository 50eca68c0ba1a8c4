"""Detect addresses used by several aircraft at once, which cause transponders to be undercounted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import (
    callsign,
    has_positive_duration,
    is_known,
    transponder,
)
from airledger.operators.timeline import (
    HOT_KEY_ROWS,
    Timeline,
    apply_over_timelines,
    running_max,
    running_min,
)
from airledger.sources.tables import read_table


def transponder_conflicts(
    flights: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Find transponders whose tracks overlap under different callsigns, with track counts and the first overlap time.

    ``tracks`` counts a transponder's distinct tracks that have a callsign, and ``conflicting_tracks`` counts those in
    any such overlap. Tracks that only share an endpoint don't conflict.
    """
    tracks = (
        flights.filter(is_known("icao24") & has_positive_duration())
        .select(transponder(), "firstseen", "lastseen", callsign())
        .filter("callsign != ''")
    )
    return apply_over_timelines(
        tracks, "transponder", tracks.columns[1:], _find_conflicts, hot_key_rows
    )


def _find_conflicts(tracks: DataFrame, timeline: Timeline) -> DataFrame:
    """Detect conflicting tracks with a sweep line instead of a self-join.

    Each track is compared with the preceding track that ends last. If their callsigns differ, two aircraft are
    airborne until the earlier of the two end times. A start time before the running maximum of those overlap ends is
    *contested*, and a track is in conflict if and only if it contains a contested timestamp.
    """
    tracks = timeline.running(
        tracks.distinct(), longest=running_max(F.struct("lastseen", "callsign"))
    )
    tracks = timeline.previous(tracks, rival="longest")
    overlap_end = F.when(
        F.col("rival.callsign") != F.col("callsign"),
        F.least("rival.lastseen", "lastseen"),
    )
    tracks = timeline.running(tracks, contested_until=running_max(overlap_end))
    contested_start = F.when(
        F.col("firstseen") < F.col("contested_until"), F.col("firstseen")
    )
    return (
        timeline.reversed()
        .running(tracks, next_contested=running_min(contested_start))
        .groupBy("transponder")
        .agg(
            F.count("*").alias("tracks"),
            F.count_if(F.col("next_contested") < F.col("lastseen")).alias(
                "conflicting_tracks"
            ),
            F.min("next_contested").alias("first_conflict_at"),
        )
        .filter("conflicting_tracks > 0")
    )


def run_transponder_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transponder address conflicts for the flights in ``data_dir``."""
    return transponder_conflicts(read_table(spark, data_dir, "flights"))

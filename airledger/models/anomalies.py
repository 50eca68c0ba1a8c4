"""Score flights for anomalies to find those that need review.

Each flight gets four robust z-scores against its peer groups. They measure distance from the group median on a log
scale, so half the typical value is as anomalous as double. Medians and quartiles keep the outliers themselves from
shifting the baseline.

Baselines of routes and aircraft with few other flights are shrunk toward the aircraft type's baseline, and those of
rare types toward the global baseline. This way even a new aircraft's first flight on a new route can be scored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import (
    callsign,
    code,
    duration,
    has_route,
    is_known,
    transponder,
)
from airledger.functions.geo import track_km
from airledger.operators.joins import salted_join
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table

_IQR_PER_STDDEV = 1.349
_SHRINKAGE_PEER_COUNT = 2
_MEASURES = ("seconds", "km", "speed")


class _Comparison(NamedTuple):
    name: str
    peers: str
    measure: str
    least_spread: float


# Routes get a lower minimum spread: flights on one route vary little, while an aircraft may fly any distance.
_COMPARISONS = (
    _Comparison("duration_for_route", "route", "seconds", 0.05),
    _Comparison("distance_for_route", "route", "km", 0.05),
    _Comparison("duration_for_aircraft", "aircraft", "seconds", 0.4),
    _Comparison("speed_for_aircraft", "aircraft", "speed", 0.2),
)

# Added before the log transform, so that a few minutes or kilometres don't make a short flight look anomalous.
_TOLERANCE_SECONDS = 600
_TOLERANCE_KM = 50


def flight_anomaly_scores(flights: DataFrame) -> DataFrame:
    """Return each flight with its signed deviations, their combined ``score``, and the largest one as ``reason``.

    A deviation is null only if the flight's measure is missing. Normal flights score below about 3. Negative
    durations are clamped to zero.
    """
    features = _build_features(flights)
    scored = features
    for group_col in ("type", "route", "aircraft"):
        measures = [
            comparison.measure
            for comparison in _COMPARISONS
            if comparison.peers == group_col
        ] or _MEASURES
        baselines = (
            features.filter(F.col(group_col).isNotNull())
            .groupBy(group_col)
            .agg(_baseline_stats(measures), F.count("*"))
        )
        baselines = materialize(baselines.toDF(group_col, f"of_{group_col}", "flights"))
        scored = salted_join(scored, baselines, [group_col], "flights", "left").drop(
            "flights"
        )
    scored = scored.withColumn(
        "of_all", materialize(features.select(_baseline_stats(_MEASURES))).scalar()
    )

    deviations = {
        comparison.name: _deviation(comparison) for comparison in _COMPARISONS
    }
    largest = F.greatest(
        *(
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in deviations
        )
    )
    return scored.withColumns(deviations).select(
        *features.drop(*_MEASURES, "type", "route", "aircraft").columns,
        *deviations,
        F.sqrt(sum(F.zeroifnull(name) ** 2 for name in deviations)).alias("score"),
        F.when(largest["size"] > 0, largest["name"]).alias("reason"),
    )


def _build_features(flights: DataFrame) -> DataFrame:
    """Select each flight's identifying columns, log-transformed measures and peer group keys."""
    return flights.select(
        transponder(),
        callsign(),
        code("origin"),
        code("destination"),
        "firstseen",
        "lastseen",
        "load_id",
        F.log(F.greatest(duration(), F.lit(0)) + _TOLERANCE_SECONDS).alias("seconds"),
        F.log(track_km() + _TOLERANCE_KM).alias("km"),
        F.when(is_known("typecode"), code("typecode")).alias("type"),
        F.when(has_route(), F.struct(code("origin"), code("destination"))).alias(
            "route"
        ),
        F.when(is_known("icao24"), transponder()).alias("aircraft"),
    ).withColumn("speed", F.col("km") - F.col("seconds"))


def _baseline_stats(measures: Sequence[str]) -> Column:
    """Aggregate each measure into its non-null count ``n``, ``median`` and ``spread`` (normalized IQR)."""
    stats = []
    for measure in measures:
        q1, median, q3 = (
            F.percentile_approx(measure, [0.25, 0.5, 0.75], 1000)[i] for i in range(3)
        )
        spread = ((q3 - q1) / _IQR_PER_STDDEV).alias("spread")
        stats.append(
            F.struct(F.count(measure).alias("n"), median.alias("median"), spread).alias(
                measure
            )
        )
    return F.struct(*stats).alias("norms")


def _deviation(comparison: _Comparison) -> Column:
    """Compute a robust z-score, blending the global, type and peer baselines by each group's count of other flights."""
    global_stats = F.col("of_all")[comparison.measure]
    median = global_stats["median"]
    variance = global_stats["spread"] ** 2
    for group in ("type", comparison.peers):
        group_stats = F.col(f"of_{group}")[comparison.measure]
        peer_count_squared = F.greatest(group_stats["n"] - 1, F.lit(0)) ** 2
        weight = peer_count_squared / (peer_count_squared + _SHRINKAGE_PEER_COUNT**2)
        median = weight * F.zeroifnull(group_stats["median"]) + (1 - weight) * median
        variance = (
            weight * F.zeroifnull(group_stats["spread"]) ** 2 + (1 - weight) * variance
        )
    return (F.col(comparison.measure) - median) / F.greatest(
        F.sqrt(variance), F.lit(comparison.least_spread)
    )


def run_flight_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for the flights table in ``data_dir``."""
    return flight_anomaly_scores(read_table(spark, data_dir, "flights"))

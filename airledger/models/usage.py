"""Clustering of aircraft by usage pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import (
    duration,
    has_plausible_duration,
    is_known,
    transponder,
)
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table

_MEASURES = ("n", "mean_seconds", "flights_per_day")
_SPREAD_EPSILON = 1e-12


def aircraft_usage(flights: DataFrame) -> DataFrame:
    """Compute the flight count, mean flight duration and flights per active day for each aircraft."""
    return (
        flights.filter(is_known("icao24") & has_plausible_duration())
        .groupBy(transponder())
        .agg(
            F.count("*").alias("n"),
            F.avg(duration()).alias("mean_seconds"),
            (F.count("*") / F.count_distinct("day")).alias("flights_per_day"),
        )
    )


def aircraft_usage_clusters(
    flights: DataFrame, clusters: int = 4, starts: int = 3
) -> DataFrame:
    """Return :func:`aircraft_usage` with a ``cluster`` column, numbered by ascending flight duration.

    Runs k-means on the three metrics after log-transforming and standardising them. K-means can converge to a poor
    local optimum, so it is run ``starts`` times and the lowest-cost model is kept.
    """
    usage = materialize(aircraft_usage(flights))
    log_cols = [F.log(name) for name in _MEASURES]
    means, stddevs = usage.select(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    scales = [
        1 / stddev if stddev and stddev > _SPREAD_EPSILON else 0.0 for stddev in stddevs
    ]
    if not any(scales):
        return usage.withColumn("cluster", F.lit(0))

    scaled_features = F.array(
        *(
            (log_col - mean) * scale
            for log_col, mean, scale in zip(log_cols, means, scales)
        )
    )
    features_df = usage.withColumn("features", array_to_vector(scaled_features))
    candidates = (
        KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-3).fit(features_df)
        for seed in range(starts)
    )
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)

    centroid_durations = [
        centroid[_MEASURES.index("mean_seconds")] for centroid in model.clusterCenters()
    ]
    ids_by_duration = sorted(
        range(len(centroid_durations)), key=centroid_durations.__getitem__
    )
    cluster = F.array_position(F.lit(ids_by_duration), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *usage.columns, cluster.cast("int").alias("cluster")
    )


def run_aircraft_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster aircraft using the flights table in ``data_dir``."""
    return aircraft_usage_clusters(read_table(spark, data_dir, "flights"))

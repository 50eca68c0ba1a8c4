"""Receiver coverage analysis and inference of missing destinations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import code, is_known, transponder
from airledger.functions.geo import (
    LAST_POSITION,
    cartesian_km,
    great_circle_km,
    is_valid_position,
)
from airledger.operators.quantiles import compute_distribution
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table

_ALTITUDE_BIN_METRES = 10
_COORDINATE_BIN_DEGREES = 0.001
_AIRPORT_POSITION = ("airport_latitude", "airport_longitude")


def coverage_grid(flights: DataFrame) -> DataFrame:
    """Count track endpoints, missing destinations and transponders per one-degree cell, with the median altitude.

    Many unmatched endpoints at cruising altitude indicate the edge of receiver coverage; near the ground they
    indicate an airfield unknown to the feed. Each cell is identified by its south-west corner.
    """
    cell_cols = ["lat_cell", "lon_cell"]
    endpoints = flights.filter(is_valid_position(LAST_POSITION)).withColumns(
        {
            name: F.floor(coordinate).cast("int")
            for name, coordinate in zip(cell_cols, LAST_POSITION)
        }
    )
    counts = endpoints.groupBy(cell_cols).agg(
        F.count("*").alias("n"),
        F.count_if(~is_known("destination")).alias("unmatched"),
        F.count_distinct(F.when(is_known("icao24"), transponder())).alias(
            "transponders"
        ),
    )
    altitudes = compute_distribution(
        endpoints, cell_cols, "altitude_2", _ALTITUDE_BIN_METRES, median_altitude=50
    ).drop("n", "mean")
    return counts.join(altitudes, cell_cols, "left")


def airport_locations(flights: DataFrame) -> DataFrame:
    """Estimate each known destination's location as the median latitude and longitude of its track endpoints."""
    coordinates = (
        flights.filter(is_valid_position(LAST_POSITION) & is_known("destination"))
        .select(code("destination").alias("airport"), *LAST_POSITION)
        .toDF("airport", *_AIRPORT_POSITION)
        .unpivot("airport", list(_AIRPORT_POSITION), "axis", "degrees")
    )
    medians = compute_distribution(
        coordinates, ["airport", "axis"], "degrees", _COORDINATE_BIN_DEGREES, median=50
    )
    return (
        medians.groupBy("airport").pivot("axis", list(_AIRPORT_POSITION)).max("median")
    )


def infer_missing_destinations(
    flights: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """Match each track endpoint without a destination to the nearest airport within ``radius_km``, if any.

    Rows with the same time and position are grouped into one endpoint, with their count in ``n``. Distance ties
    are broken by the smallest airport code.

    The spatial join uses a 3D Cartesian grid, which has no discontinuity at the poles or the antimeridian. Each
    airport is replicated to the cells its radius overlaps (at most eight), so an endpoint is compared only with the
    airports in its own cell.
    """

    def to_cell_index(km: Column) -> Column:
        return F.floor(km / (2 * radius_km))

    airports = airport_locations(flights)
    for axis, km in cartesian_km(_AIRPORT_POSITION).items():
        airports = airports.withColumn(
            axis,
            F.explode(
                F.sequence(to_cell_index(km - radius_km), to_cell_index(km + radius_km))
            ),
        )

    endpoint_cell = {
        axis: to_cell_index(km) for axis, km in cartesian_km(LAST_POSITION).items()
    }
    distance = F.col("distance_km")
    return (
        flights.filter(is_valid_position(LAST_POSITION) & ~is_known("destination"))
        .groupBy("lastseen", *LAST_POSITION)
        .agg(F.count("*").alias("n"))
        .withColumns(endpoint_cell)
        .join(materialize(airports), list(endpoint_cell), "left")
        .withColumn("distance_km", great_circle_km(LAST_POSITION, _AIRPORT_POSITION))
        .groupBy("lastseen", *LAST_POSITION, "n")
        .agg(
            F.min(F.when(distance <= radius_km, F.struct(distance, "airport"))).alias(
                "nearest"
            )
        )
        .select(
            "lastseen", *LAST_POSITION, "n", "nearest.airport", "nearest.distance_km"
        )
    )


def run_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coverage grid for the flights in ``data_dir``."""
    return coverage_grid(read_table(spark, data_dir, "flights"))


def run_airport_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate airport locations from the flights in ``data_dir``."""
    return airport_locations(read_table(spark, data_dir, "flights"))


def run_infer_missing_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing destinations for the flights in ``data_dir``."""
    return infer_missing_destinations(read_table(spark, data_dir, "flights"))

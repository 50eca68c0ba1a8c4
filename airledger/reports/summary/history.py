"""Point-in-time queries over the flights and their summary."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger import status
from airledger.functions.flights import code, transponder
from airledger.functions.times import (
    DAY,
    seconds_between,
    time_literal,
    time_bucket,
    whole_second,
)
from airledger.operators.joins import as_of_join
from airledger.operators.summary import standing
from airledger.operators.timeline import (
    SLICE,
    SlicedTimeline,
    running_max,
    running_min,
    running_sum,
)
from airledger.schema import METRIC_COLUMNS
from airledger.sources.tables import read_tables

_LOADS_PER_SLICE = 10_000


def table_scan_as_of(
    flights: DataFrame, flight_loads: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the rows from loads committed at or before ``as_of``, to reproduce a historical report.

    Loads become visible atomically, regardless of their flights' event times. Loads missing from ``flight_loads``
    were never committed.
    """
    visible_loads = flight_loads.filter(F.col("loaded_at") <= time_literal(as_of))
    # This upper bound is pushed down to the scan, which uses file statistics to skip later loads.
    (max_load_id,) = visible_loads.select(F.max("load_id")).first()
    return (
        flights.filter(F.col("load_id") <= max_load_id)
        .join(visible_loads, "load_id", "left_semi")
        .select(flights.columns)
    )


def summary_history(flights: DataFrame, flight_loads: DataFrame) -> DataFrame:
    """Compute the cumulative summary after each load, including empty ones. Flights from unknown loads are excluded."""
    loads = flight_loads.select("load_id", F.col("load_id").alias("step"))
    history = _compute_cumulative_metrics(
        flights, loads, F.floor(F.col("step") / _LOADS_PER_SLICE)
    )
    return flight_loads.join(
        history.withColumnRenamed("step", "load_id"), "load_id"
    ).select("load_id", "loaded_at", "rows_added", *METRIC_COLUMNS)


def summary_at_request(
    summary_requests: DataFrame, flights: DataFrame, flight_loads: DataFrame
) -> DataFrame:
    """Reconstruct the summary served to each request, with its age. Requests before the first load get a 404.

    A request sees all loads committed at or before its timestamp, regardless of load ID order.
    """
    loads = flight_loads.select("load_id", F.col("loaded_at").alias("step"))
    history = _compute_cumulative_metrics(flights, loads, time_bucket("step", DAY))
    versions = history.select(F.col("step").alias("last_updated"), *METRIC_COLUMNS)
    # Commit times have second precision, so any number of requests within the same second share one result.
    requests = summary_requests.withColumn("requested_at", whole_second("requested_at"))
    return as_of_join(
        requests, versions, [], at="requested_at", valid_from="last_updated"
    ).select(
        "request_id",
        F.when(F.col("last_updated").isNull(), status.NOT_FOUND)
        .otherwise(status.OK)
        .alias("status_code"),
        *METRIC_COLUMNS,
        "last_updated",
        seconds_between("last_updated", "requested_at").alias("age_seconds"),
    )


def _compute_cumulative_metrics(
    flights: DataFrame, loads: DataFrame, slice_expr: Column
) -> DataFrame:
    """Compute metrics over all loads up to each ``step``, using running aggregates to avoid recomputing per step.

    A transponder is counted from the step where it first appears. Destination counts never decrease, so the top
    destination after a step is the one with the best ranking key (``standing``) seen so far.
    """
    loaded_flights = flights.join(loads, "load_id")
    new_transponders = (
        loaded_flights.filter("icao24 IS NOT NULL")
        .groupBy(transponder())
        .agg(F.min("step").alias("step"))
        .selectExpr("step", "true AS newcomer")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("destination").orderBy("step")
    )
    arrivals = (
        loaded_flights.groupBy("step", code("destination"))
        .agg(F.count("*").alias("n"), F.max("lastseen").alias("lastseen"))
        .select(
            "step",
            "n",
            "lastseen",
            standing(cumulative_count, "destination").alias("standing"),
        )
    )
    changes = (
        arrivals.unionByName(new_transponders, allowMissingColumns=True)
        .unionByName(loads.select("step"), allowMissingColumns=True)
        .groupBy("step")
        .agg(
            F.zeroifnull(F.sum("n")).alias("rows_added"),
            F.max("lastseen").alias("lastseen"),
            F.count("newcomer").alias("newcomers"),
            F.min("standing").alias("standing"),
        )
    )
    history = SlicedTimeline([], ["step"]).running(
        changes.withColumn(SLICE, slice_expr),
        row_count=running_sum("rows_added"),
        last_transponder_seen_at=running_max("lastseen"),
        count_of_unique_transponders=running_sum("newcomers"),
        leader=running_min("standing"),
    )
    return history.withColumn("most_popular_destination", F.col("leader.code")).select(
        "step", "rows_added", *METRIC_COLUMNS
    )


def run_table_scan_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Return a snapshot of the flights in ``data_dir`` at ``as_of``."""
    return table_scan_as_of(
        *read_tables(spark, data_dir, "flights", "flight_loads"), as_of
    )


def run_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative summary after each load in ``data_dir``."""
    return summary_history(*read_tables(spark, data_dir, "flights", "flight_loads"))


def run_summary_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the response to each logged request in ``data_dir``."""
    return summary_at_request(
        *read_tables(spark, data_dir, "summary_requests", "flights", "flight_loads")
    )

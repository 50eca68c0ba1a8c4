"""Serve summary requests from the precomputed row, without reading ``flights``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airledger import status
from airledger.functions.times import time_text
from airledger.plans import DEFAULT_AS_OF
from airledger.plans.refresh import create_refreshed_temp_store
from airledger.schema import METRIC_COLUMNS, FLIGHT_METRICS_SCHEMA, SUMMARY_ID
from airledger.sources.store import Snapshot, create_empty_df
from airledger.sources.tables import read_table

# Error messages returned to clients.
NO_SUMMARY_MESSAGE = "No summary data available. Refresh job may not have run yet."
INVALID_SUMMARY_MESSAGE = "The stored summary lacks a count."


def summary_lookup(metrics: DataFrame, summary_id: int = SUMMARY_ID) -> DataFrame:
    """Return the stored metrics and their ``updated_at``. The result is empty before the first refresh."""
    return metrics.filter(F.col("id") == summary_id).select(
        *METRIC_COLUMNS, "updated_at"
    )


def summary_response(summary: DataFrame) -> DataFrame:
    """Select the five response fields, formatting both timestamps as strings."""
    return summary.select(
        "row_count",
        time_text("last_transponder_seen_at").alias("last_transponder_seen_at"),
        "count_of_unique_transponders",
        "most_popular_destination",
        time_text("updated_at").alias("last_updated"),
    )


def summary_json(metrics: DataFrame) -> DataFrame:
    """Return exactly one row with ``status_code``, the five response fields and a JSON ``body`` that preserves nulls.

    The status is 404 if the summary is missing and 500 if either count is null. The body then contains only an error.
    """
    response = summary_response(summary_lookup(metrics)).agg(
        F.first(F.struct("*")).alias("summary")
    )
    summary = F.col("summary")
    is_missing = summary.isNull()
    is_valid = (
        summary["row_count"].isNotNull()
        & summary["count_of_unique_transponders"].isNotNull()
    )
    json_body = F.to_json(summary, {"ignoreNullFields": "false"})
    return response.select(
        F.when(is_valid, status.OK)
        .when(is_missing, status.NOT_FOUND)
        .otherwise(status.FAILED)
        .alias("status_code"),
        F.when(is_valid, summary).alias("fields"),
        F.when(is_valid, json_body)
        .when(is_missing, _build_error_body(NO_SUMMARY_MESSAGE))
        .otherwise(_build_error_body(INVALID_SUMMARY_MESSAGE))
        .alias("body"),
    ).select("status_code", "fields.*", "body")


def serve_summary(snapshot: Snapshot) -> Row:
    """Return the response row for a web handler to send. An uninitialized store is treated as having no summary."""
    is_initialized = "flight_metrics" in snapshot
    return summary_json(
        snapshot.read("flight_metrics")
        if is_initialized
        else create_empty_df(snapshot.spark, FLIGHT_METRICS_SCHEMA)
    ).first()


def _build_error_body(message: str) -> Column:
    return F.to_json(F.struct(F.lit(message).alias("error")))


def run_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response from the ``flight_metrics`` table in ``data_dir``."""
    return summary_json(read_table(spark, data_dir, "flight_metrics"))


def run_summary_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the summary over all flights, then look it up."""
    return summary_lookup(
        create_refreshed_temp_store(spark, data_dir, as_of)
        .snapshot()
        .read("flight_metrics")
    )


def run_summary_response(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the summary over all flights, then return it in the response format."""
    return summary_response(run_summary_lookup(spark, data_dir, as_of))

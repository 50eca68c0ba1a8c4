"""Reconciliation of the stored summary against the flights table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.summary import compute_metrics, compute_totals
from airledger.plans.serve import summary_lookup
from airledger.schema import METRIC_COLUMNS
from airledger.sources.tables import read_tables


def summary_audit(flights: DataFrame, flight_metrics: DataFrame) -> DataFrame:
    """Compare each stored metric with its recomputed value, both cast to strings. Always returns four rows.

    If there is no stored summary, every stored value is null. The comparison is null-safe and case-insensitive.
    """
    actual = _unpivot_metrics(compute_metrics(compute_totals(flights)), "actual")
    stored = _unpivot_metrics(summary_lookup(flight_metrics), "stored")
    matches = F.upper("stored").eqNullSafe(F.upper("actual"))
    return actual.join(stored, "metric", "left").select(
        "metric", "stored", "actual", matches.alias("matches")
    )


def _unpivot_metrics(summary: DataFrame, value_col: str) -> DataFrame:
    return summary.select(
        [F.col(metric).cast("string") for metric in METRIC_COLUMNS]
    ).unpivot([], METRIC_COLUMNS, "metric", value_col)


def run_summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored summary against the flights in ``data_dir``."""
    return summary_audit(*read_tables(spark, data_dir, "flights", "flight_metrics"))

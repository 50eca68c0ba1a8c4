"""Summary metrics grouped by period, airline and aircraft type.

Flights are aggregated once, at the finest grain. Coarser grains roll up those totals, so their distinct counts
are exact without rescanning the flights.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import code_or_blank, operator
from airledger.operators.summary import merge_totals, compute_metrics, compute_totals
from airledger.sources.tables import read_table

_PERIOD_STACK_EXPR = """
    stack(4, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'), 'all', NULL)
    AS (grain, period_start)
"""
_FLEET_STACK_EXPR = """
    stack(3, 'operator', operator, NULL, 'type', NULL, typecode, 'both', operator, typecode)
    AS (level, operator, typecode)
"""
_TOTALS_COLUMNS = ("kind", "code", "n", "last_seen")


def summary_by_period(flights: DataFrame) -> DataFrame:
    """Compute metrics per reporting day, week (from Monday) and month, plus an overall row that is always present."""
    group_cols = ["grain", "period_start"]
    totals = merge_totals(
        compute_totals(flights, ["day"]).selectExpr(
            _PERIOD_STACK_EXPR, *_TOTALS_COLUMNS
        ),
        group_cols,
    )
    overall = flights.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("grain")
    )
    return compute_metrics(
        totals.unionByName(overall, allowMissingColumns=True), group_cols
    )


def summary_by_operator_and_type(flights: DataFrame) -> DataFrame:
    """Compute metrics by airline, by aircraft type and by both. Unknown values are grouped under a blank key."""
    group_cols = ["level", "operator", "typecode"]
    keyed_flights = flights.withColumns(
        {"operator": operator(), "typecode": code_or_blank("typecode")}
    )
    return compute_metrics(
        merge_totals(
            compute_totals(keyed_flights, ["operator", "typecode"]).selectExpr(
                _FLEET_STACK_EXPR, *_TOTALS_COLUMNS
            ),
            group_cols,
        ),
        group_cols,
    )


def run_summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by period for the flights in ``data_dir``."""
    return summary_by_period(read_table(spark, data_dir, "flights"))


def run_summary_by_operator_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by airline and aircraft type for the flights in ``data_dir``."""
    return summary_by_operator_and_type(read_table(spark, data_dir, "flights"))

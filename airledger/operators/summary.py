"""The four summary metrics: row count, last seen time, distinct transponders and most popular destination.

All are derived from *totals*: one row per transponder and one per destination, with ``kind``, ``code``, ``n`` and
``last_seen``. Totals are mergeable, so a refresh needs only the new flights. Partial aggregation runs before the
shuffle, so hot keys such as the blank destination and the default address cause no skew.

Codes are case-insensitive and not trimmed. A blank address counts as a transponder, but a null one doesn't. Blank
and null destinations are both ranked, and ties are broken by the smallest code, with nulls last.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import ColumnOrName, as_column
from airledger.functions.flights import code, transponder
from airledger.functions.times import time_literal
from airledger.schema import SUMMARY_ID

TRANSPONDER = "transponder"
DESTINATION = "destination"


def to_totals(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert each flight to unaggregated totals. The two scans share no flight column, so nothing is read twice."""

    def select_totals(
        df: DataFrame, kind: str, code_column: Column, *extra_columns: Column
    ) -> DataFrame:
        return df.select(
            *by,
            F.lit(kind).alias("kind"),
            code_column.alias("code"),
            F.expr("1L AS n"),
            *extra_columns
        )

    transponders = select_totals(
        flights.filter("icao24 IS NOT NULL"), TRANSPONDER, transponder()
    )
    destinations = select_totals(
        flights, DESTINATION, code("destination"), F.col("lastseen").alias("last_seen")
    )
    return destinations.unionByName(transponders, allowMissingColumns=True)


def merge_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge totals into one row per group, kind and code."""
    return totals.groupBy(*by, "kind", "code").agg(
        F.sum("n").alias("n"), F.max("last_seen").alias("last_seen")
    )


def compute_totals(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate flights into totals, overall or per group."""
    return merge_totals(to_totals(flights, by), by)


def standing(flight_count: ColumnOrName, destination: ColumnOrName) -> Column:
    """Build a sort key that orders the most popular destination first. Its ``code`` field holds the destination."""
    destination = as_column(destination)
    return F.struct(
        (-as_column(flight_count)).alias("fewer"),
        destination.isNull().alias("missing"),
        destination.alias("code"),
    )


def compute_metrics(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four metrics from merged totals. Without ``by``, always return one row, even for empty input."""
    is_destination = F.col("kind") == DESTINATION
    return totals.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(is_destination, F.col("n"))), F.lit(0)).alias(
            "row_count"
        ),
        F.max("last_seen").alias("last_transponder_seen_at"),
        F.count_if(~is_destination).alias("count_of_unique_transponders"),
        F.min(F.when(is_destination, standing("n", "code")))["code"].alias(
            "most_popular_destination"
        ),
    )


def stamp_updated_at(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Set ``updated_at`` to ``as_of``, or to the current UTC time, in whole seconds."""
    return df.withColumn("updated_at", time_literal(as_of))


def build_summary_row(totals: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build the ``flight_metrics`` row from the totals."""
    return stamp_updated_at(
        compute_metrics(totals).select(F.lit(SUMMARY_ID).cast("long").alias("id"), "*"),
        as_of,
    )

"""Resolve transponder addresses to aircraft. Both addresses and registrations can change or be reassigned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import code, is_known, transponder
from airledger.operators.components import connected_components
from airledger.operators.joins import look_up
from airledger.operators.timeline import (
    HOT_KEY_ROWS,
    Timeline,
    apply_over_timelines,
    running_max,
)
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table


def registration_history(
    flights: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build the SCD Type 2 registration history of each transponder. The latest period has a null ``valid_to``.

    If rows for the same sighting disagree, the minimum registration is used.
    """
    registered_flights = flights.filter(is_known("icao24") & is_known("registration"))
    rows = registered_flights.select(transponder(), "firstseen", code("registration"))
    return apply_over_timelines(
        rows, "transponder", ["firstseen"], _build_registration_periods, hot_key_rows
    )


def _build_registration_periods(rows: DataFrame, timeline: Timeline) -> DataFrame:
    sightings = rows.groupBy(*timeline.partition, "firstseen").agg(
        F.min("registration").alias("registration")
    )
    sightings = timeline.previous(sightings, carried_before="registration")
    changed_at = F.when(
        ~F.col("registration").eqNullSafe(F.col("carried_before")), F.col("firstseen")
    )
    sightings = timeline.running(sightings, valid_from=running_max(changed_at))
    return (
        timeline.reversed()
        .previous(sightings, next_seen="firstseen")
        .groupBy("transponder", "valid_from", "registration")
        .agg(
            F.max_by("next_seen", "firstseen").alias("valid_to"),
            F.count("*").alias("sightings"),
        )
        .select("transponder", "valid_from", "valid_to", "registration", "sightings")
    )


def airframe_identities(flights: DataFrame) -> DataFrame:
    """Group transponders linked transitively by shared registrations. The group ID is the group's minimum address.

    A registration's transponders are linked to one representative, their minimum (``keeper``), rather than pairwise.
    Most registrations have a single transponder, so the resulting graph is far smaller than the fleet.
    """
    pairs = materialize(
        flights.filter(is_known("icao24"))
        .select(transponder(), code("registration"))
        .distinct()
    )
    registered_pairs = pairs.filter(is_known("registration"))
    representatives = registered_pairs.groupBy("registration").agg(
        F.min("transponder").alias("keeper")
    )
    edges = look_up(registered_pairs, representatives, ["registration"]).selectExpr(
        "transponder AS source", "keeper AS target"
    )
    nodes = (
        pairs.selectExpr("transponder AS node", "0 AS kept")
        .union(representatives.selectExpr("keeper", "1"))
        .groupBy("node")
        .agg(F.sum("kept").alias("kept"))
    )
    members = connected_components(nodes, edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("transponders"),
        F.sum("kept").alias("registrations"),
    )
    return look_up(members, groups, ["component"]).selectExpr(
        "node AS transponder", "group_id", "transponders", "registrations"
    )


def run_registration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registration history for the flights in ``data_dir``."""
    return registration_history(read_table(spark, data_dir, "flights"))


def run_airframe_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve airframe identities for the flights in ``data_dir``."""
    return airframe_identities(read_table(spark, data_dir, "flights"))

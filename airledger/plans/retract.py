"""Retract loads using soft deletes.

A retraction only records the load in ``retracted_loads``, which hides its rows from every reader. No ``flights`` data
file is rewritten, however many loads share it. The next compaction removes the rows permanently.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import time_literal, resolve_as_of
from airledger.operators.joins import look_up
from airledger.operators.pruning import build_batched_in_filters
from airledger.plans import DEFAULT_AS_OF
from airledger.plans.current_flights import revert_retracted_loads
from airledger.plans.refresh import recompute_summary
from airledger.plans.serve import summary_lookup
from airledger.plans.setup import create_temp_store_with_tables
from airledger.schema import METRIC_COLUMNS
from airledger.sources.database import TOTALS, create_tables, last_load_id, table_scan
from airledger.sources.scratch import Scratch
from airledger.sources.store import Snapshot, Store, rerun_if_overtaken


@rerun_if_overtaken
def retract_loads(
    store: Store, loads: DataFrame, as_of: datetime | None = None
) -> None:
    """Soft-delete the loads (``load_id``, ``reason``) and refresh the summary in one commit. Idempotent.

    The loads are also reverted in ``current_flights``. Load IDs that haven't been assigned yet are skipped, so they
    can't hide a future load.
    """
    as_of = resolve_as_of(as_of)
    with store.transaction() as transaction, Scratch(store.spark) as scratch:
        create_tables(transaction)
        loads = loads.filter(
            F.col("load_id") <= last_load_id(transaction)
        ).dropDuplicates(["load_id"])
        loads = scratch.save(
            loads.join(transaction.read("retracted_loads"), "load_id", "left_anti")
        )
        audit_columns = {
            "rows_deleted": F.zeroifnull("count"),
            "retracted_at": time_literal(as_of),
        }
        for is_retracted in build_batched_in_filters(loads.select("load_id")):
            row_counts = (
                transaction.read("flights")
                .filter(is_retracted)
                .groupBy("load_id")
                .count()
            )
            retractions = loads.filter(is_retracted).join(row_counts, "load_id", "left")
            transaction.append(
                "retracted_loads", retractions.withColumns(audit_columns)
            )
            revert_retracted_loads(transaction, is_retracted)
            transaction.drop(TOTALS)
        # Max and distinct count can't be updated incrementally after a delete, so recompute the summary.
        if TOTALS not in transaction:
            recompute_summary(transaction, as_of)


def find_superseded_loads(flight_loads: DataFrame) -> DataFrame:
    """Return all but the latest load for each object key, each with a retraction reason."""
    latest = flight_loads.groupBy("object_key").agg(
        F.max(F.struct("loaded_at", "load_id"))["load_id"].alias("latest")
    )
    return (
        look_up(flight_loads, latest, ["object_key"])
        .filter("load_id != latest")
        .select(
            "load_id", F.concat(F.lit("superseded by load "), "latest").alias("reason")
        )
    )


def retract_superseded_loads(store: Store, as_of: datetime | None = None) -> None:
    """Retract every load whose file was later reloaded, unless that later load was itself retracted."""
    snapshot = store.snapshot()
    active_loads = table_scan(snapshot, "flight_loads").join(
        snapshot.read("retracted_loads"), "load_id", "left_anti"
    )
    retract_loads(store, find_superseded_loads(active_loads), as_of)


def retraction_report(snapshot: Snapshot) -> DataFrame:
    """Report the number of retracted loads and rows, along with the summary of the remaining flights."""
    counts = F.struct(
        F.count("*").alias("loads_retracted"),
        F.zeroifnull(F.sum("rows_deleted")).alias("rows_deleted"),
    )
    retracted = snapshot.read("retracted_loads").agg(counts).scalar()
    summary = summary_lookup(snapshot.read("flight_metrics"))
    return summary.withColumn("retracted", retracted).select(
        "retracted.*", *METRIC_COLUMNS
    )


def run_retract_superseded_loads(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Retract the superseded loads from a copy of the flights and return the retraction report."""
    store = create_temp_store_with_tables(
        spark, data_dir, ["flights", "flight_loads"], copy=True
    )
    retract_superseded_loads(store, as_of)
    return retraction_report(store.snapshot())

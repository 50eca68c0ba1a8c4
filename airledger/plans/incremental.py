"""Incrementally maintain an exact summary of an externally loaded flights table, without rescanning it.

The store holds only the totals, the summary and the processed load IDs. Don't load flights into the same store.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.pruning import build_batched_in_filters
from airledger.plans.refresh import increment_summary
from airledger.plans.serve import summary_lookup
from airledger.schema import METRIC_COLUMNS, FLIGHT_METRICS_SCHEMA
from airledger.sources.database import TOTALS
from airledger.sources.scratch import Scratch
from airledger.sources.store import Snapshot, Store, rerun_if_overtaken

PROCESSED_LOADS = "taken_loads"


@rerun_if_overtaken
def take_loads(
    store: Store, flights: DataFrame, offered: DataFrame, as_of: datetime | None = None
) -> None:
    """Add the unprocessed loads in ``offered.load_id`` to the summary. Loads may arrive in any order.

    The exact set of new load IDs is pushed down to the scan, regardless of its size, so other loads aren't read.
    """
    offered = offered.select("load_id").distinct()
    with store.transaction() as transaction, Scratch(store.spark) as scratch:
        if "flights" in transaction:
            raise ValueError(
                "This store has a flights table of its own, which its summary stands for."
            )
        transaction.create("flight_metrics", FLIGHT_METRICS_SCHEMA)
        transaction.create(PROCESSED_LOADS, offered.schema)
        new_load_ids = scratch.save(
            offered.join(transaction.read(PROCESSED_LOADS), "load_id", "left_anti")
        )
        for is_new in build_batched_in_filters(new_load_ids):
            transaction.append(PROCESSED_LOADS, new_load_ids.filter(is_new))
            increment_summary(transaction, flights.filter(is_new), as_of)
        if TOTALS not in transaction:
            increment_summary(transaction, flights.limit(0), as_of)


def incremental_summary(snapshot: Snapshot) -> DataFrame:
    """Return the stored metrics and the number of processed loads."""
    load_count = snapshot.read(PROCESSED_LOADS).agg(F.count("*")).scalar()
    return summary_lookup(snapshot.read("flight_metrics")).select(
        *METRIC_COLUMNS, load_count.alias("loads_taken")
    )

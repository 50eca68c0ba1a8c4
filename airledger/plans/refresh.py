"""Keep the stored summary in sync with the ``flights`` table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.summary import (
    DESTINATION,
    TRANSPONDER,
    merge_totals,
    to_totals,
    build_summary_row,
    compute_totals,
)
from airledger.plans import DEFAULT_AS_OF
from airledger.plans.setup import create_temp_store_with_tables
from airledger.schema import SUMMARY_ID
from airledger.sources.database import TOTALS, create_tables, table_scan
from airledger.sources.store import Store, Transaction, rerun_if_overtaken


@rerun_if_overtaken
def refresh_summary(store: Store, as_of: datetime | None = None) -> None:
    """Recompute the summary from all flights and store it, timestamped with ``as_of`` or the current UTC time."""
    with store.transaction() as transaction:
        create_tables(transaction)
        recompute_summary(transaction, as_of)


def recompute_summary(transaction: Transaction, as_of: datetime | None) -> None:
    """Run a full refresh within an existing transaction. Scans three columns of ``flights``, each once."""
    _write_summary(
        transaction,
        compute_totals(table_scan(transaction, "flights")),
        as_of,
        replaced=[DESTINATION, TRANSPONDER],
    )


def increment_summary(
    transaction: Transaction, new_flights: DataFrame, as_of: datetime | None
) -> None:
    """Incrementally add new flights to the stored totals. The summary stays exact without reading earlier flights.

    Destination totals are rewritten. Transponders only need a distinct count, so only new ones are appended.
    """
    new_totals = to_totals(new_flights)
    transaction.create(TOTALS, new_totals.schema)
    merged_totals = merge_totals(
        transaction.read(TOTALS, [DESTINATION]).unionByName(new_totals)
    )
    updates = merged_totals.join(
        transaction.read(TOTALS, [TRANSPONDER]), ["kind", "code"], "left_anti"
    )
    _write_summary(transaction, updates, as_of, replaced=[DESTINATION])


def append_load(
    transaction: Transaction, flights: DataFrame, as_of: datetime | None
) -> None:
    """Append typed rows with their ``load_id``, including duplicate and late-arriving rows, and refresh the summary."""
    appended = transaction.append("flights", flights)
    if TOTALS in transaction:
        increment_summary(transaction, appended, as_of)
    else:
        recompute_summary(transaction, as_of)


def _write_summary(
    transaction: Transaction,
    totals: DataFrame,
    as_of: datetime | None,
    replaced: list[str],
) -> None:
    """Write the totals and upsert the summary row. Its key is a constant, so no join is needed."""
    transaction.replace(TOTALS, totals, F.col("kind"), replaced)
    summary = build_summary_row(transaction.read(TOTALS), as_of)
    other_rows = transaction.read("flight_metrics").filter(F.col("id") != SUMMARY_ID)
    transaction.replace("flight_metrics", other_rows.unionByName(summary))


def create_refreshed_temp_store(
    spark: SparkSession, data_dir: str, as_of: datetime | None
) -> Store:
    """Create a temporary store with the flights in ``data_dir`` and an up-to-date summary."""
    store = create_temp_store_with_tables(spark, data_dir, ["flights"])
    refresh_summary(store, as_of)
    return store


def run_flight_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the summary over all flights and return the stored row."""
    return (
        create_refreshed_temp_store(spark, data_dir, as_of)
        .snapshot()
        .read("flight_metrics")
    )

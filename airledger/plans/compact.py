"""Deduplicate and compact append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.pruning import build_batched_in_filters
from airledger.plans import create_temp_store
from airledger.plans.retract import retract_superseded_loads
from airledger.plans.setup import create_temp_store_with_tables
from airledger.plans.upsert import delete_rows
from airledger.schema import FLIGHT_COLUMNS
from airledger.sources.database import create_tables
from airledger.sources.folder import Folder
from airledger.sources.store import Store, Transaction, rerun_if_overtaken
from airledger.sources.tables import read_table

DISTINCT_FLIGHTS = "distinct_flights"
SMALL_WRITE_BYTES = 2**30


def distinct_flights(flights: DataFrame) -> DataFrame:
    """Deduplicate identical flights, adding the number of copies and their first and last load IDs."""
    return flights.groupBy(*FLIGHT_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
    )


@rerun_if_overtaken
def dedupe_flights(store: Store, flights: DataFrame) -> None:
    """Write the flights to ``distinct_flights`` without duplicates from re-uploads. The source is unchanged."""
    with store.transaction() as transaction:
        transaction.replace(DISTINCT_FLIGHTS, distinct_flights(flights))


@rerun_if_overtaken
def compact(store: Store, small_bytes: int = SMALL_WRITE_BYTES) -> None:
    """Compact the small writes in a store's tables and permanently delete the rows of retracted loads.

    Readers see the same rows before and after. In large writes, only files containing retracted rows are rewritten,
    so the cost scales with the changed data rather than the size of the store.
    """
    with store.transaction() as transaction:
        create_tables(transaction)
        for is_retracted in build_batched_in_filters(
            transaction.read("retracted_loads").select("load_id")
        ):
            delete_rows(transaction, "flights", is_retracted)
        compact_small_writes(transaction, small_bytes)


def compact_small_writes(
    transaction: Transaction, small_bytes: int = SMALL_WRITE_BYTES
) -> None:
    """Merge each partition's small writes. Spark packs small files into full-sized tasks, so there is no shuffle."""

    def is_small(write: list[str]) -> bool:
        return (
            sum(Folder(transaction.spark, location).size() for location in write)
            < small_bytes
        )

    for table in transaction.tables():
        for partition, writes in transaction.writes(table).items():
            if (
                len(writes) > 1
                and len(small_writes := list(filter(is_small, writes))) > 1
            ):
                rows = transaction.take_out(
                    table, [location for write in small_writes for location in write]
                )
                transaction.append(
                    table, rows, None if partition is None else F.lit(partition)
                )


def run_dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated flights and read them back."""
    store = create_temp_store(spark)
    dedupe_flights(store, read_table(spark, data_dir, "flights"))
    return store.snapshot().read(DISTINCT_FLIGHTS)


def run_compact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract superseded loads, compact the store, and count the rows still physically stored for each load."""
    store = create_temp_store_with_tables(spark, data_dir, ["flights", "flight_loads"])
    retract_superseded_loads(store)
    compact(store)
    return (
        store.snapshot()
        .read("flights")
        .groupBy("load_id")
        .agg(F.count("*").alias("row_count"))
    )

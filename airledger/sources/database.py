"""Table creation and read access for the flight database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger import status
from airledger.schema import DATABASE_SCHEMAS
from airledger.sources.store import Snapshot, Transaction

TOTALS = "summary_totals"
"""Aggregate table backing the summary. If it is missing, the next load rebuilds it from all flights."""

LAST_LOAD_ID = "last_load_id"
"""Key of the high-water mark for assigned load IDs. If it is missing, the next load recomputes it."""


def create_tables(transaction: Transaction) -> None:
    """Create any missing database tables, leaving existing tables and their rows unchanged."""
    if "flights" not in transaction:
        transaction.marks[LAST_LOAD_ID] = 0
    for table, schema in DATABASE_SCHEMAS.items():
        transaction.create(table, schema)


def table_scan(snapshot: Snapshot, table: str) -> DataFrame:
    """Read all committed rows of a table.

    ``flights`` excludes retracted loads. ``flight_loads`` is a view of successful loads.
    """
    if table == "flights":
        return exclude_retracted_loads(snapshot, snapshot.read(table))
    if table == "flight_loads":
        successful_loads = snapshot.read("load_log").filter(
            F.col("status") == status.LOADED
        )
        return successful_loads.select("load_id", "object_key", "loaded_at")
    return snapshot.read(table)


def exclude_retracted_loads(snapshot: Snapshot, flights: DataFrame) -> DataFrame:
    """Filter out flights that belong to retracted loads."""
    return flights.join(
        snapshot.read("retracted_loads"), "load_id", "left_anti"
    ).select(flights.columns)


def last_load_id(snapshot: Snapshot) -> int:
    """Return the highest load ID in use. Only the first load after an import needs to scan for it."""
    if LAST_LOAD_ID in snapshot.marks:
        return snapshot.marks[LAST_LOAD_ID]
    load_ids = (
        snapshot.read("flights")
        .select("load_id")
        .union(snapshot.read("load_log").select("load_id"))
    )
    return load_ids.select(F.max("load_id")).first()[0] or 0


def register_views(snapshot: Snapshot) -> None:
    """Register each table in the snapshot as a temp view of the same name for ``spark.sql``."""
    for table in (*snapshot.tables(), "flight_loads"):
        table_scan(snapshot, table).createOrReplaceTempView(table)

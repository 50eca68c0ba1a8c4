"""Maintain a keyed table with only the latest version of each flight.

Flights are keyed by transponder and ``firstseen``. Later loads may contain corrected versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import is_known, transponder
from airledger.functions.times import week_of
from airledger.operators.batches import split_by_range
from airledger.plans import create_temp_store
from airledger.plans.upsert import delete_rows, upsert_by_week
from airledger.schema import FLIGHT_COLUMNS, STORED_FLIGHTS_SCHEMA
from airledger.sources.database import last_load_id, table_scan
from airledger.sources.store import Store, Transaction, rerun_if_overtaken
from airledger.sources.tables import read_table

CURRENT_FLIGHTS = "current_flights"
UNKEYED_FLIGHTS = "unkeyed_flights"

KEY_COLUMNS = ("transponder", "firstseen")

_LAST_APPLIED_LOAD_KEY = "last_load_in_current_flights"


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the row with the highest ``load_id`` per key, breaking ties by highest ``lastseen``, then other columns."""
    tiebreak_columns = [
        name for name in FLIGHT_COLUMNS if name not in ("firstseen", "lastseen")
    ]
    latest = versions.groupBy(*KEY_COLUMNS).agg(
        F.max(F.struct("load_id", "lastseen", *tiebreak_columns)).alias("winner")
    )
    return latest.select(*KEY_COLUMNS, "winner.*").select(versions.columns)


@rerun_if_overtaken
def apply_loads(store: Store, flights: DataFrame) -> None:
    """Idempotently upsert a batch of complete loads into ``current_flights`` in a single commit.

    Rows without a transponder have no key and are written to ``unkeyed_flights`` instead.
    """
    with store.transaction() as transaction:
        _merge_flights(transaction, flights)


@rerun_if_overtaken
def apply_new_loads(store: Store) -> None:
    """Incrementally update ``current_flights`` with new loads from the store's own ``flights`` table."""
    with store.transaction() as transaction:
        flights = table_scan(transaction, "flights")
        last_applied_id = transaction.marks.get(_LAST_APPLIED_LOAD_KEY)
        transaction.marks[_LAST_APPLIED_LOAD_KEY] = latest_load_id = last_load_id(
            transaction
        )
        if latest_load_id != last_applied_id:
            _merge_flights(
                transaction,
                (
                    flights
                    if last_applied_id is None
                    else flights.filter(F.col("load_id") > last_applied_id)
                ),
            )


def revert_retracted_loads(transaction: Transaction, is_retracted: Column) -> None:
    """Delete the rows of newly retracted loads and restore the versions they superseded."""
    if _LAST_APPLIED_LOAD_KEY not in transaction.marks:
        return
    delete_rows(transaction, UNKEYED_FLIGHTS, is_retracted)
    deleted_keys = delete_rows(
        transaction, CURRENT_FLIGHTS, is_retracted, week_of("firstseen")
    ).select(*KEY_COLUMNS)
    min_firstseen, max_firstseen = deleted_keys.select(
        *(agg_func("firstseen").cast("string") for agg_func in (F.min, F.max))
    ).first()
    if min_firstseen:
        in_time_range = F.col("firstseen").between(
            *(
                F.lit(bound).cast("timestamp_ntz")
                for bound in (min_firstseen, max_firstseen)
            )
        )
        applied_flights = table_scan(transaction, "flights").filter(
            F.col("load_id") <= transaction.marks[_LAST_APPLIED_LOAD_KEY]
        )
        versions = _select_keyed_flights(applied_flights.filter(in_time_range)).join(
            deleted_keys, list(KEY_COLUMNS), "left_semi"
        )
        transaction.append(
            CURRENT_FLIGHTS, latest_versions(versions), week_of("firstseen")
        )


def _select_keyed_flights(flights: DataFrame) -> DataFrame:
    return flights.filter(is_known("icao24")).select(
        transponder(), *STORED_FLIGHTS_SCHEMA.names
    )


def _merge_flights(transaction: Transaction, flights: DataFrame) -> None:
    upsert_by_week(
        transaction,
        CURRENT_FLIGHTS,
        _select_keyed_flights(flights),
        KEY_COLUMNS,
        "firstseen",
        latest_versions,
    )
    transaction.create(UNKEYED_FLIGHTS, STORED_FLIGHTS_SCHEMA)
    applied_load_ids = transaction.read(UNKEYED_FLIGHTS).select("load_id").distinct()
    transaction.append(
        UNKEYED_FLIGHTS,
        flights.filter(~is_known("icao24")).join(
            applied_load_ids, "load_id", "left_anti"
        ),
    )


def run_current_flights(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the table from all loads, batch by batch in load order, and read it back."""
    store = create_temp_store(spark)
    for batch in split_by_range(
        read_table(spark, data_dir, "flights"), "load_id", num_batches
    ):
        apply_loads(store, batch)
    return store.snapshot().read(CURRENT_FLIGHTS)

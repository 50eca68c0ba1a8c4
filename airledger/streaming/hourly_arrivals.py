"""Arrival counts per airport and clock hour, updated incrementally as loads stream in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.flights import code, is_known
from airledger.functions.times import HOUR, from_epoch_seconds, time_bucket
from airledger.plans import create_temp_store
from airledger.plans.upsert import upsert_by_week
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, Transaction
from airledger.sources.tables import read_table
from airledger.streaming.backfill import backfill
from airledger.streaming.sink import write_stream_to_store

TABLE = "hourly_arrivals"

_KEY_COLUMNS = ("destination", "hour_start")


def hourly_arrivals(
    store: Store, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert counts into ``hourly_arrivals``. A late row updates its own hour, rewriting only the affected file.

    The stored table is the only state, so executor state does not grow with history.
    """
    arrivals = flights.filter(is_known("destination")).select(
        code("destination"),
        from_epoch_seconds(time_bucket("lastseen", HOUR) * HOUR).alias("hour_start"),
        F.expr("1L AS arrivals"),
        F.col("load_id").alias("last_load_id"),
    )
    return write_stream_to_store(arrivals, store, TABLE, _apply_batch, every)


def _apply_batch(
    transaction: Transaction, arrivals: DataFrame, scratch: Scratch
) -> None:
    upsert_by_week(
        transaction,
        TABLE,
        scratch.save(_aggregate_arrivals(arrivals)),
        _KEY_COLUMNS,
        "hour_start",
        _aggregate_arrivals,
    )


def _aggregate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*_KEY_COLUMNS).agg(
        F.sum("arrivals").alias("arrivals"), F.max("last_load_id").alias("last_load_id")
    )


def run_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flights through the job in load order and return its output table."""
    flights = read_table(spark, data_dir, "flights").select(
        "destination", "lastseen", "load_id"
    )
    store = create_temp_store(spark)
    backfill(store, hourly_arrivals, (flights, "load_id"))
    return store.snapshot().read(TABLE)

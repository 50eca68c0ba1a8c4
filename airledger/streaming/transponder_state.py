"""Each transponder's latest sighting and position, updated incrementally as loads stream in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.flights import code, is_known, transponder
from airledger.functions.times import week_of
from airledger.plans import create_temp_store
from airledger.plans.upsert import replace_matches
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, Transaction
from airledger.sources.tables import read_table
from airledger.streaming.backfill import backfill
from airledger.streaming.sink import write_stream_to_store

TABLE = "transponder_state"


def transponder_state(
    store: Store, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``transponder_state``. A late row is counted but never overwrites a more recent sighting.

    Spark's state store holds one row per transponder and emits the rows each batch changed. Partial aggregation
    before the shuffle prevents skew from frequently used addresses.
    """
    sighting = F.struct(
        "lastseen", "load_id", code("destination"), "latitude_2", "longitude_2"
    )
    state = (
        flights.filter(is_known("icao24"))
        .groupBy(transponder())
        .agg(
            F.count("*").alias("n"),
            F.min("firstseen").alias("first_seen"),
            F.max(sighting).alias("latest"),
        )
        .selectExpr(
            "transponder",
            "n",
            "first_seen",
            "latest.lastseen AS last_seen",
            "latest.destination",
            "latest.latitude_2 AS latitude",
            "latest.longitude_2 AS longitude",
        )
    )
    return write_stream_to_store(state, store, TABLE, _apply_batch, every)


def _apply_batch(
    transaction: Transaction, changed: DataFrame, scratch: Scratch
) -> None:
    """Upsert the changed rows. Partitioning by week of last sighting avoids rewriting files of idle transponders."""
    transaction.create(TABLE, changed.schema)
    changed = scratch.save(changed)
    replace_matches(
        transaction,
        TABLE,
        changed,
        ["transponder"],
        lambda stale_df: changed,
        week_of("last_seen"),
    )


def run_transponder_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flights through the job in load order and return its output table."""
    input_columns = (
        "icao24",
        "firstseen",
        "lastseen",
        "destination",
        "latitude_2",
        "longitude_2",
        "load_id",
    )
    store = create_temp_store(spark)
    backfill(
        store,
        transponder_state,
        (read_table(spark, data_dir, "flights").select(*input_columns), "load_id"),
    )
    return store.snapshot().read(TABLE)

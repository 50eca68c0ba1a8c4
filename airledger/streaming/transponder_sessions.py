"""Sessionize each aircraft's flights into duty sessions, with at most four hours on the ground between flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.flights import is_known, transponder
from airledger.functions.times import HOUR, add_seconds, week_of
from airledger.operators.intervals import merge_sessions
from airledger.plans import create_temp_store
from airledger.plans.upsert import replace_matches
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, Transaction
from airledger.sources.tables import read_table
from airledger.streaming.backfill import backfill
from airledger.streaming.sink import write_stream_to_store

TABLE = "transponder_sessions"
GAP_SECONDS = 4 * HOUR


def transponder_sessions(
    store: Store, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``transponder_sessions``, including open sessions. A late flight may merge two stored sessions.

    Spark's session windows emit a session only after the watermark closes it, and drop later rows. This job uses the
    stored table as its state instead, merging in each flight as a single-flight session.
    """
    sessions = flights.filter(
        is_known("icao24") & (F.col("lastseen") >= F.col("firstseen"))
    ).select(
        transponder(),
        F.expr("firstseen AS session_start"),
        F.expr("lastseen AS session_end"),
        F.expr("1L AS n"),
    )
    return write_stream_to_store(sessions, store, TABLE, _apply_batch, every)


def _apply_batch(
    transaction: Transaction, sessions: DataFrame, scratch: Scratch
) -> None:
    """Merge each transponder's new flights with its stored sessions that fall within the session gap."""

    def merge_with_batch(stored_sessions: DataFrame) -> DataFrame:
        return merge_sessions(
            stored_sessions.unionByName(sessions), ["transponder"], GAP_SECONDS
        )

    transaction.create(TABLE, sessions.schema)
    (first_week,) = sessions.select(
        week_of(add_seconds(F.min("session_start"), -GAP_SECONDS)).cast("string")
    ).first()
    if first_week is None:
        return
    weeks = [week for week in transaction.parts(TABLE) if week >= first_week]
    time_bounds = sessions.groupBy(F.col("transponder").alias("active")).agg(
        add_seconds(F.min("session_start"), -GAP_SECONDS).alias("since"),
        add_seconds(F.max("session_end"), GAP_SECONDS).alias("until"),
    )
    join_condition = F.expr(
        "transponder = active AND session_end >= since AND session_start <= until"
    )
    replace_matches(
        transaction,
        TABLE,
        scratch.save(time_bounds),
        join_condition,
        merge_with_batch,
        week_of("session_end"),
        weeks,
    )


def run_transponder_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flights through the job in load order and return its output table."""
    flights = read_table(spark, data_dir, "flights").select(
        "icao24", "firstseen", "lastseen", "load_id"
    )
    store = create_temp_store(spark)
    backfill(store, transponder_sessions, (flights, "load_id"))
    return store.snapshot().read(TABLE)

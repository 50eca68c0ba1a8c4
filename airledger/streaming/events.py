"""Streaming job for event-driven loading."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import epoch_seconds
from airledger.plans import DEFAULT_AS_OF, create_temp_store
from airledger.plans.events import EVENT_LOG, handle_notifications
from airledger.sources.landing import LandingSource, LandingTables
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, Transaction
from airledger.sources.tables import read_table
from airledger.streaming.backfill import backfill
from airledger.streaming.sink import write_stream_to_store


def load_on_notification(
    store: Store,
    notifications: DataFrame,
    landing: LandingSource,
    every: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Load the uploads referenced by each batch of notifications and log a response for every record."""

    def apply_batch(
        transaction: Transaction, batch: DataFrame, scratch: Scratch
    ) -> None:
        handle_notifications(transaction, scratch.save(batch), scratch, landing, as_of)

    return write_stream_to_store(
        notifications, store, "load_on_notification", apply_batch, every
    )


def run_load_on_notification(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Stream all notifications through the job in the order received and return the event log."""
    store = create_temp_store(spark)
    job = partial(
        load_on_notification,
        landing=LandingTables.read(spark, data_dir, suffix=""),
        as_of=as_of,
    )
    backfill(
        store,
        job,
        (read_table(spark, data_dir, "notifications"), epoch_seconds("received_at")),
        batches=2,
    )
    return (
        store.snapshot()
        .read(EVENT_LOG)
        .withColumn("file_id", F.col("file_id").cast("long"))
    )

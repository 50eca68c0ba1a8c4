"""Deduplicate events that may be delivered more than once into one work item per upload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import epoch_seconds
from airledger.operators.notifications import parse_notifications
from airledger.plans import create_temp_store
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, Transaction
from airledger.sources.tables import read_table
from airledger.streaming.backfill import backfill
from airledger.streaming.sink import write_stream_to_store

TABLE = "work_queue"
MALFORMED_EVENTS_TABLE = "malformed_events"

_UPLOAD_KEY_COLUMNS = ("bucket", "object_key", "sequencer")


def work_queue(
    store: Store, notifications: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each upload to ``work_queue`` once, no matter how late a duplicate notification arrives.

    Spark's state store tracks the uploads already seen, so the cost of a batch is independent of the queue size. Each
    malformed record has its own deduplication key, so it passes through to ``malformed_events``.
    """
    malformed_key = F.when(
        ~F.col("valid"), F.struct("notification_id", "position", "received_at")
    )
    records = parse_notifications(notifications).select(
        *_UPLOAD_KEY_COLUMNS, "uri", malformed_key.alias("malformed")
    )
    return write_stream_to_store(
        records.dropDuplicates([*_UPLOAD_KEY_COLUMNS, "malformed"]),
        store,
        TABLE,
        _apply_batch,
        every,
    )


def _apply_batch(
    transaction: Transaction, records: DataFrame, scratch: Scratch
) -> None:
    records = scratch.save(records)
    transaction.append(TABLE, records.filter("malformed IS NULL").drop("malformed"))
    transaction.append(
        MALFORMED_EVENTS_TABLE,
        records.filter("malformed IS NOT NULL").select("malformed.*"),
    )


def run_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all notifications through the job in the order received and return the queue."""
    store = create_temp_store(spark)
    backfill(
        store,
        work_queue,
        (read_table(spark, data_dir, "notifications"), epoch_seconds("received_at")),
    )
    return store.snapshot().read(TABLE)

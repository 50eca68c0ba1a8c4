"""Match uploads to their notifications to detect files whose load was triggered late or not at all."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airledger.functions.times import (
    MINUTE,
    add_seconds,
    epoch_seconds,
    seconds_between,
    week_of,
)
from airledger.operators.intervals import look_ahead
from airledger.operators.joins import look_up
from airledger.operators.notifications import parse_notifications
from airledger.plans import create_temp_store
from airledger.plans.upsert import get_week_partitions
from airledger.sources.landing import CSV
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, Transaction
from airledger.sources.tables import read_tables
from airledger.streaming.backfill import backfill
from airledger.streaming.sink import write_stream_to_store

TABLE = "upload_matches"
ANNOUNCEMENTS = "announcements"
NOTIFICATION_TIMEOUT_SECONDS = 15 * MINUTE

_KEY_COLUMNS = ("bucket", "object_key")
_TABLE_SCHEMA = """
    file_id bigint, bucket string, object_key string, landed_at timestamp_ntz,
    deliveries bigint, delay_seconds bigint, unannounced boolean
"""


def match_uploads(uploads: DataFrame, notification_records: DataFrame) -> DataFrame:
    """Add each upload's count of notification records within 15 minutes after landing, and the delay to the first."""
    event_counts = (
        uploads.selectExpr(*_KEY_COLUMNS, "landed_at AS time", "0 AS events")
        .union(
            notification_records.selectExpr(
                *_KEY_COLUMNS, "received_at AS time", "1 AS events"
            )
        )
        .groupBy(*_KEY_COLUMNS, "time")
        .agg(F.sum("events").alias("events"))
    )
    matches = look_ahead(
        event_counts, _KEY_COLUMNS, NOTIFICATION_TIMEOUT_SECONDS
    ).select(
        *_KEY_COLUMNS,
        F.col("time").alias("landed_at"),
        F.col("events_ahead").alias("deliveries"),
        seconds_between("time", "next_event").alias("delay_seconds"),
        (F.col("events_ahead") == 0).alias("unannounced"),
    )
    return look_up(uploads, matches, [*_KEY_COLUMNS, "landed_at"])


def unannounced_uploads(
    store: Store,
    landing_files: DataFrame,
    notifications: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``upload_matches`` from both streams, regardless of which side arrives first.

    A stream-stream outer join requires watermarks and would drop late events. Instead, both sides are stored in
    weekly partitions, and each batch recomputes the matches for the weeks it can affect.
    """
    uploads = landing_files.filter(F.col("object_key").endswith(CSV)).select(
        "file_id", *_KEY_COLUMNS, "landed_at"
    )
    notification_records = (
        parse_notifications(notifications)
        .filter("valid")
        .select(*_KEY_COLUMNS, "received_at")
    )
    return write_stream_to_store(
        uploads.unionByName(notification_records, allowMissingColumns=True),
        store,
        TABLE,
        _apply_batch,
        every,
    )


def _apply_batch(transaction: Transaction, batch: DataFrame, scratch: Scratch) -> None:
    transaction.create(TABLE, StructType.fromDDL(_TABLE_SCHEMA))
    batch = scratch.save(batch)
    affected_times = F.array(
        "landed_at",
        "received_at",
        add_seconds("received_at", -NOTIFICATION_TIMEOUT_SECONDS),
    )
    weeks = get_week_partitions(
        batch.select(F.explode(affected_times).alias("time")).dropna(), "time"
    )
    if not weeks:
        return
    new_notifications = batch.filter("received_at IS NOT NULL").select(
        *_KEY_COLUMNS, "received_at"
    )
    transaction.append(ANNOUNCEMENTS, new_notifications, week_of("received_at"))

    new_uploads = batch.filter("landed_at IS NOT NULL").drop("received_at")
    uploads = (
        transaction.read(TABLE, weeks)
        .select(new_uploads.columns)
        .unionByName(new_uploads)
    )
    next_weeks = [str(date.fromisoformat(week) + timedelta(weeks=1)) for week in weeks]
    notification_records = transaction.read(
        ANNOUNCEMENTS, sorted({*weeks, *next_weeks})
    )
    transaction.replace(
        TABLE, match_uploads(uploads, notification_records), week_of("landed_at"), weeks
    )


def run_unannounced_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads and notifications through the job in time order and return each upload's match result."""
    files, events = read_tables(spark, data_dir, "landing_files", "notifications")
    store = create_temp_store(spark)
    backfill(
        store,
        unannounced_uploads,
        (files, epoch_seconds("landed_at")),
        (events, epoch_seconds("received_at")),
    )
    return (
        store.snapshot()
        .read(TABLE)
        .select("file_id", "deliveries", "delay_seconds", "unannounced")
    )

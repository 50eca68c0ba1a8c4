"""Event-driven ingestion: load the upload referenced by each object-created record and log a response per record."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger import status
from airledger.operators.joins import as_of_join, look_up
from airledger.operators.notifications import parse_notifications
from airledger.plans import DEFAULT_AS_OF, create_temp_store
from airledger.plans.ingest import load, get_pending_uploads
from airledger.plans.portions import CommitBound, iter_upload_batches
from airledger.sources.database import create_tables, last_load_id
from airledger.sources.landing import LandingSource, LandingTables
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, Transaction, rerun_if_overtaken
from airledger.sources.tables import read_table

EVENT_LOG = "event_log"
_EVENT_LOG_SCHEMA = "notification_id bigint, position int, status_code int, file_id string, rows_loaded bigint"


@rerun_if_overtaken
def notification_ingest(
    store: Store,
    landing: LandingSource,
    notifications: DataFrame,
    as_of: datetime | None = None,
) -> None:
    """Process notifications not yet in ``event_log``, committing the log entries, rows and summary atomically.

    The status code is 400 for a malformed record, 500 for a missing or invalid upload, and 200 otherwise. Each
    upload is loaded once and its rows are attributed to the first record that references it, so redeliveries add
    no rows. Buckets and keys are used only as values to match against the landing source.
    """
    with store.transaction() as transaction, Scratch(store.spark) as scratch:
        handle_notifications(transaction, notifications, scratch, landing, as_of)


def handle_notifications(
    transaction: Transaction,
    notifications: DataFrame,
    scratch: Scratch,
    landing: LandingSource,
    as_of: datetime | None,
) -> None:
    """Process notifications as in :func:`notification_ingest`, within a transaction that the caller commits."""
    create_tables(transaction)
    transaction.create(EVENT_LOG, StructType.fromDDL(_EVENT_LOG_SCHEMA))
    new_notifications = notifications.join(
        transaction.read(EVENT_LOG), "notification_id", "left_anti"
    )
    uploads = scratch.save(landing.uploads().filter("NOT ignored"))
    records, metrics = scratch.save_and_measure(
        _resolve_file_ids(new_notifications, uploads), records=F.count("*")
    )
    if not metrics["records"]:
        return
    previous_load_id = last_load_id(transaction)
    for batch in iter_upload_batches(
        get_pending_uploads(transaction, uploads.join(records, "file_id", "left_semi")),
        CommitBound(),
    ):
        load(transaction, batch, landing.fetch(batch, scratch), as_of)
    transaction.append(
        EVENT_LOG,
        _build_responses(records, transaction.read("load_log"), previous_load_id),
    )


def _resolve_file_ids(notifications: DataFrame, uploads: DataFrame) -> DataFrame:
    """Resolve each record to the ``file_id`` of the upload stored at its object key when the event was received."""
    records = parse_notifications(notifications)
    join_keys = ["bucket", "object_key"]
    versions = uploads.select(*join_keys, "landed_at", "file_id")
    return (
        as_of_join(
            records.filter("valid"),
            versions,
            join_keys,
            at="received_at",
            valid_from="landed_at",
        )
        .unionByName(records.filter("NOT valid"), allowMissingColumns=True)
        .select("received_at", "notification_id", "position", "valid", "file_id")
    )


def _build_responses(
    records: DataFrame, load_log: DataFrame, previous_load_id: int
) -> DataFrame:
    """Build the response for each record. Loads up to ``previous_load_id`` were already counted by earlier runs."""
    records = records.withColumn("file_id", F.col("file_id").cast("string"))
    arrival_order = F.struct("received_at", "notification_id", "position")
    load_results = (
        records.groupBy("file_id")
        .agg(F.min(arrival_order).alias("first_turn"))
        .join(load_log, "file_id")
        .groupBy("file_id", "first_turn")
        .agg(
            F.min("status_code").alias("verdict"),
            F.sum(
                F.when(F.col("load_id") > previous_load_id, F.col("rows_loaded"))
            ).alias("new_rows"),
        )
    )
    fallback_status = F.when(F.col("valid"), status.FAILED).otherwise(status.BAD_EVENT)
    return look_up(records, load_results, ["file_id"]).withColumns(
        {
            "status_code": F.coalesce("verdict", fallback_status),
            "rows_loaded": F.zeroifnull(
                F.when(arrival_order == F.col("first_turn"), F.col("new_rows"))
            ),
        }
    )


def run_notification_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Process all notifications against the landing tables, regardless of key suffix, and return the responses."""
    store = create_temp_store(spark)
    landing = LandingTables.read(spark, data_dir, suffix="")
    notification_ingest(
        store, landing, read_table(spark, data_dir, "notifications"), as_of
    )
    return (
        store.snapshot()
        .read(EVENT_LOG)
        .withColumn("file_id", F.col("file_id").cast("long"))
    )

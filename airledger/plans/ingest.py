"""Main ingestion job: load uploads into ``flights`` and refresh the summary, atomically per file.

Pending uploads are processed in batches rather than file by file. Their rows, their ``load_log`` entries and the new
summary become visible in one commit. Logged uploads are skipped, so the job is idempotent: it can be rerun after any
failure, and concurrent jobs can safely receive the same uploads.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import status
from airledger.functions.times import time_literal, resolve_as_of
from airledger.operators.lines import select_valid_rows
from airledger.operators.outcomes import is_salvageable, load_outcomes
from airledger.plans import DEFAULT_AS_OF, create_temp_store
from airledger.plans.portions import (
    CommitBound,
    with_running_totals,
    iter_upload_batches,
)
from airledger.plans.refresh import append_load
from airledger.plans.setup import set_up
from airledger.sources.database import LAST_LOAD_ID, create_tables, last_load_id
from airledger.sources.landing import LandingSource, LandingTables
from airledger.sources.scratch import Scratch
from airledger.sources.store import Snapshot, Store, Transaction, rerun_if_overtaken

logger = logging.getLogger(__name__)


def atomic_load_refresh(
    store: Store,
    landing: LandingSource,
    as_of: datetime | None = None,
    quarantine: bool = False,
    bound: CommitBound = CommitBound(),
    uploads: DataFrame | None = None,
) -> None:
    """Load all pending uploads in arrival order. The source is listed only once.

    Args:
        as_of: Timestamp recorded on the loads and the summary. Defaults to the current UTC time.
        quarantine: Load the valid rows of a file with bad lines and write those lines to the ``quarantine`` table,
            instead of rolling the file back. Files previously rolled back for bad lines are reprocessed.
        bound: Size limits per commit, so that a long backfill can resume where it stopped.
        uploads: Subset of the source's uploads to consider. Defaults to all of them.
    """

    @rerun_if_overtaken
    def commit_batch(batch: DataFrame, lines: DataFrame, expected_version: int) -> None:
        with store.transaction() as transaction:
            if transaction.version != expected_version:
                batch = get_pending_uploads(transaction, batch, quarantine)
            load(transaction, batch, lines, as_of, quarantine)

    initial_snapshot = store.snapshot()
    pending = get_pending_uploads(
        initial_snapshot, landing.uploads() if uploads is None else uploads, quarantine
    )
    for batch_number, batch in enumerate(iter_upload_batches(pending, bound), start=1):
        with Scratch(store.spark) as scratch:
            commit_batch(
                batch,
                landing.fetch(batch, scratch),
                initial_snapshot.version + batch_number,
            )
    set_up(store)


def salvage_rolled_back(
    store: Store, landing: LandingSource, as_of: datetime | None = None
) -> None:
    """Reprocess uploads that were rolled back for bad lines, loading the valid rows and quarantining the rest.

    Other uploads are unaffected. Each reprocessed upload gets a second log entry, so a rerun is a no-op.
    """
    set_up(store)
    uploads = landing.uploads()
    rolled_back = store.snapshot().read("load_log").filter(is_salvageable())
    salvageable = uploads.join(
        rolled_back, _is_same_upload(uploads, rolled_back), "left_semi"
    ).filter("NOT ignored")
    atomic_load_refresh(store, landing, as_of, quarantine=True, uploads=salvageable)


def get_pending_uploads(
    snapshot: Snapshot, uploads: DataFrame, quarantine: bool = False
) -> DataFrame:
    """Return uploads with no final outcome in the log, including any ignored under a different file extension."""
    if "load_log" not in snapshot:
        return uploads
    processed = snapshot.read("load_log").withColumn(
        "ignored", F.col("status") == status.IGNORED
    )
    if quarantine:
        processed = processed.filter(~is_salvageable())
    join_condition = _is_same_upload(uploads, processed) & (
        uploads["ignored"] == processed["ignored"]
    )
    return uploads.join(processed, join_condition, "left_anti")


def _is_same_upload(uploads: DataFrame, load_log: DataFrame) -> Column:
    return uploads["file_id"].cast("string") == load_log["file_id"]


def load(
    transaction: Transaction,
    uploads: DataFrame,
    checked_lines: DataFrame,
    as_of: datetime | None,
    quarantine: bool = False,
) -> None:
    """Log each upload's outcome. If any uploads are accepted, append their rows and refresh the summary.

    The uploads belong to one commit, which bounds their number, so their load IDs are broadcast to avoid a shuffle.
    """
    create_tables(transaction)
    as_of = resolve_as_of(as_of)
    previous_load_id = last_load_id(transaction)
    numbered = with_running_totals(
        uploads.select("file_id", "object_key", "landed_at", "ignored"), number=F.lit(1)
    )
    audit_columns = {
        "load_id": F.col("number") + previous_load_id,
        "loaded_at": time_literal(as_of),
        "commit_no": F.lit(transaction.version),
    }
    log_entries = transaction.append(
        "load_log",
        load_outcomes(numbered, checked_lines, quarantine).withColumns(audit_columns),
    )
    is_accepted = F.col("status") == status.LOADED
    file_count, accepted_count = log_entries.select(
        F.count("*"), F.count_if(is_accepted)
    ).first()
    transaction.marks[LAST_LOAD_ID] = previous_load_id + file_count
    logger.info("Accepted %d of %d uploads", accepted_count, file_count)
    if not accepted_count:
        return
    accepted = log_entries.filter(is_accepted).select(
        F.col("file_id").cast(checked_lines.schema["file_id"].dataType), "load_id"
    )
    lines = checked_lines.join(F.broadcast(accepted), "file_id")
    if quarantine:
        transaction.append("quarantine", lines.filter("problems IS NOT NULL"))
    append_load(transaction, select_valid_rows(lines), as_of)


def run_load_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Load the uploads from the landing tables and return the load log with each file's outcome and its cause."""
    store = create_temp_store(spark)
    atomic_load_refresh(store, LandingTables.read(spark, data_dir), as_of)
    load_log = store.snapshot().read("load_log")
    return load_log.withColumn("file_id", F.col("file_id").cast("long")).drop(
        "load_id", "loaded_at", "reason", "commit_no"
    )

"""Jobs that watch a landing folder.

Each trigger lists the folder on the executors. New uploads are detected from the store's own tables rather than a
checkpoint, so overwritten files are picked up again and no process has to keep every path in memory. A backlog is
committed in batches.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airledger.plans.ingest import atomic_load_refresh
from airledger.plans.portions import CommitBound, iter_upload_batches
from airledger.schema import RAW_FLIGHTS_SCHEMA
from airledger.sources.landing import LandingFolder
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, rerun_if_overtaken
from airledger.streaming.sink import compact_if_due, start

STAGING_TABLE = "raw_flights"
STAGED_UPLOADS = "staged_uploads"


def file_arrival_stream(
    store: Store,
    landing: LandingFolder,
    every: str | None = None,
    bound: CommitBound = CommitBound(),
) -> StreamingQuery:
    """Append the raw rows of each new upload to ``raw_flights``, exactly once, with their file and line number.

    ``staged_uploads`` records every processed upload, with ``fault`` set for those that could not be read.
    """

    @rerun_if_overtaken
    def create_tables() -> None:
        with store.transaction() as transaction:
            transaction.create(STAGING_TABLE, RAW_FLIGHTS_SCHEMA)
            transaction.create(
                STAGED_UPLOADS,
                StructType.fromDDL("file_id string, object_key string, fault string"),
            )

    @rerun_if_overtaken
    def commit_uploads(batch: DataFrame) -> None:
        with store.transaction() as transaction, Scratch(store.spark) as scratch:
            new_uploads = scratch.save(
                batch.join(transaction.read(STAGED_UPLOADS), "file_id", "left_anti")
            )
            raw_rows, read_errors = landing.fetch_raw(new_uploads, scratch)
            transaction.append(STAGING_TABLE, raw_rows)
            transaction.append(
                STAGED_UPLOADS, new_uploads.join(read_errors, "file_id", "left")
            )

    def stage_uploads(uploads: DataFrame) -> None:
        pending_uploads = uploads.filter("NOT ignored").join(
            store.snapshot().read(STAGED_UPLOADS), "file_id", "left_anti"
        )
        for batch in iter_upload_batches(pending_uploads, bound):
            commit_uploads(batch)

    create_tables()
    return _start_landing_stream(store, landing, stage_uploads, every)


def refresh_on_arrival(
    store: Store,
    landing: LandingFolder,
    every: str | None = None,
    as_of: datetime | None = None,
    quarantine: bool = False,
    bound: CommitBound = CommitBound(),
) -> StreamingQuery:
    """Load files as they arrive or are overwritten. Each commit includes a summary of all data loaded so far.

    Each upload is accepted or rolled back independently, so a bad file doesn't stop the stream. Uploads already
    loaded by the batch job are skipped, so the stream can take over after a backfill.
    """

    def load_uploads(uploads: DataFrame) -> None:
        atomic_load_refresh(
            store, landing, as_of, quarantine, bound, uploads.filter("NOT ignored")
        )

    return _start_landing_stream(store, landing, load_uploads, every)


def _start_landing_stream(
    store: Store,
    landing: LandingFolder,
    process_uploads: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    @rerun_if_overtaken
    def maybe_compact() -> None:
        with store.transaction() as transaction:
            compact_if_due(transaction, "watcher", transaction.version)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        process_uploads(landing.uploads(files))
        maybe_compact()

    return start(landing.stream(), process_batch, Scratch(store.spark).location, every)

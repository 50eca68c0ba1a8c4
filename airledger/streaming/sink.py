"""A streaming sink that applies each micro-batch to a store exactly once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.plans.compact import compact_small_writes
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, Transaction, rerun_if_overtaken

BATCHES_BETWEEN_FOLDS = 100
"""Compaction interval in batches. Every batch adds small files, so streams compact them periodically."""

BatchHandler = Callable[[Transaction, DataFrame, Scratch], None]


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    job: str,
    apply: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``apply`` on each micro-batch in its own transaction.

    The checkpoint is saved in the store under the ``job`` name, so a restarted query resumes from it.
    """
    return start(
        stream,
        partial(commit_batch, store, job, apply),
        store.root.child(f"checkpoints/{job}"),
        every,
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered at the ``every`` interval, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def compact_if_due(transaction: Transaction, job: str, batches: int) -> None:
    """Compact the store's small writes if the job has processed enough batches since its last compaction."""
    marker_key = f"last_fold_by_{job}"
    if batches - transaction.marks.get(marker_key, 0) >= BATCHES_BETWEEN_FOLDS:
        compact_small_writes(transaction)
        transaction.marks[marker_key] = batches


@rerun_if_overtaken
def commit_batch(
    store: Store, job: str, apply: BatchHandler, batch: DataFrame, batch_id: int
) -> None:
    """Apply a micro-batch unless it has already been committed.

    Spark replays a batch if it stopped between the store commit and its own checkpoint commit. The batch ID is
    committed together with the changes, so replays can be detected.
    """
    marker_key = f"last_batch_of_{job}"
    with store.transaction() as transaction, Scratch(store.spark) as scratch:
        last_committed_id = transaction.marks.get(marker_key, -1)
        if batch_id > last_committed_id:
            apply(transaction, batch, scratch)
            transaction.marks[marker_key] = batch_id
            compact_if_due(transaction, job, batch_id)
        elif batch_id == last_committed_id:
            # Force evaluation: stateful operators save their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint of {job} is at batch {batch_id}, but the store is at {last_committed_id}."
            )

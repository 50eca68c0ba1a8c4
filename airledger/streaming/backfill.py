"""Replay historical data through a streaming job to backfill its output table."""

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.functions import ColumnOrName
from airledger.operators.batches import split_by_range
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store


def backfill(
    store: Store,
    job: Callable[..., StreamingQuery],
    *sources: tuple[DataFrame, ColumnOrName],
    batches: int = 3,
) -> None:
    """Run ``job(store, *streams)`` over all rows of ``sources``, each a (DataFrame, numeric ordering column) pair.

    Each batch is written to a streaming input directory, then the job is restarted from its checkpoint.
    """
    spark = store.spark
    with Scratch(spark) as scratch:
        input_dirs = [scratch.child(f"feed-{index}") for index in range(len(sources))]
        for source_batches in zip_longest(
            *(split_by_range(df, order_col, batches) for df, order_col in sources)
        ):
            for batch, input_dir in zip(source_batches, input_dirs):
                if batch is not None:
                    batch.write.parquet(input_dir, mode="append")
            streams = [
                spark.readStream.schema(df.schema).parquet(path)
                for (df, _), path in zip(sources, input_dirs)
            ]
            job(store, *streams).awaitTermination()

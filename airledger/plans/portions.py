"""Split a backlog of uploads into batches of bounded size, one per commit."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import MINUTE, time_bucket
from airledger.operators.timeline import SLICE, SlicedTimeline, running_sum
from airledger.sources.scratch import Scratch


@dataclass(frozen=True)
class CommitBound:
    """Per-commit limits: at most ``files`` uploads, with no more added once the total reaches ``size`` bytes."""

    files: int = 100_000
    size: int = 2**38


def with_running_totals(uploads: DataFrame, **values: Column) -> DataFrame:
    """Add a running total for each of ``values`` in arrival order, including the current upload."""
    sums = {name: running_sum(value) for name, value in values.items()}
    bucketed = uploads.withColumn(SLICE, time_bucket("landed_at", MINUTE))
    return (
        SlicedTimeline([], ["landed_at", "file_id"])
        .running(bucketed, **sums)
        .drop(SLICE)
    )


def iter_upload_batches(uploads: DataFrame, limit: CommitBound) -> Iterator[DataFrame]:
    """Materialize the uploads once and yield them in arrival order, one batch per commit."""
    # A minimum cost per upload lets a single byte budget enforce both the file count and size limits.
    max_files = min(limit.files, limit.size)
    min_cost = -(-limit.size // max_files)
    budget = min_cost * max_files
    cost = F.greatest(F.when(~F.col("ignored"), F.col("size")), F.lit(min_cost))
    with Scratch(uploads.sparkSession) as scratch:
        uploads, stats = scratch.save_and_measure(
            uploads, total=F.zeroifnull(F.sum(cost))
        )
        if stats["total"] <= budget:
            yield from [uploads] if stats["total"] else []
            return
        with_offsets = scratch.save(
            with_running_totals(uploads, spent=cost).withColumn(
                "spent", F.col("spent") - cost
            )
        )
        offset, start = F.col("spent"), 0
        while start is not None:
            yield with_offsets.filter(
                (offset >= start) & (offset < start + budget)
            ).drop("spent")
            (start,) = (
                with_offsets.filter(offset >= start + budget)
                .select(F.min(offset))
                .first()
            )

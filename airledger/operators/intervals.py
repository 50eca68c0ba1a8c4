"""Time interval operators that avoid range joins and never need all of a key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import (
    add_seconds,
    epoch_seconds,
    from_epoch_seconds,
    time_bucket,
)

_MICROS_PER_SECOND = 1_000_000
_PROBES_PER_BUCKET = 8


def split_at_period_boundaries(flights: DataFrame, seconds: int) -> DataFrame:
    """Split each flight into one row per period of ``seconds`` that it overlaps. Flights must have a duration.

    Adds columns in epoch seconds: the ``period`` start, and the segment's ``start`` and exclusive ``end``.
    """
    start = F.col("start")
    end = F.col("end")
    period = F.col("period")
    return (
        flights.withColumns(
            {"start": epoch_seconds("firstseen"), "end": epoch_seconds("lastseen")}
        )
        .withColumn(
            "period",
            F.explode(
                F.sequence(start - F.pmod(start, seconds), end - 1, F.lit(seconds))
            ),
        )
        .withColumns(
            {"start": F.greatest(start, period), "end": F.least(end, period + seconds)}
        )
    )


def merge_sessions(
    sessions: DataFrame, key: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's sessions (``session_start``, ``session_end``, ``n``) that are at most ``gap_seconds`` apart.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, even for a hot key.
    """
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n").alias("n"),
    )
    window = Window.partitionBy(*key).orderBy("session_start")
    merge_cutoff = add_seconds(
        F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        gap_seconds,
    )
    return (
        sessions.groupBy(*key, time_bucket("session_start", gap_seconds))
        .agg(*session_aggs)
        .withColumn("opens", F.col("session_start") > merge_cutoff)
        .withColumn("session_no", F.count_if("opens").over(window))
        .groupBy(*key, "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )


def look_ahead(
    moments: DataFrame, key: Sequence[str], seconds: int, partitions: int | None = None
) -> DataFrame:
    """For each row, summarise its key's events in the inclusive window ``[time, time + seconds]``.

    ``moments`` has the key columns, a ``time`` and an ``events`` count, which may be 0. Rows with the same key and time
    fall in each other's window. Adds ``events_ahead``, the event count, and ``next_event``, the earliest event time.

    Rows are bucketed by time. Those near the start of a bucket are replicated to the previous one, so each bucket
    contains its rows' full windows. Counts are differences of running sums, so each bucket takes linear time. Buckets
    are distributed over ``partitions`` partitions if given; otherwise adaptive query execution picks the number.
    """
    events = F.col("events")
    bucket_seconds = _PROBES_PER_BUCKET * seconds
    row_bucket = time_bucket("time", bucket_seconds)
    first_bucket = time_bucket(add_seconds("time", -seconds), bucket_seconds)
    offset_micros = (
        F.col("time") - from_epoch_seconds(F.col("_slice") * bucket_seconds)
    ) * _MICROS_PER_SECOND
    bucket_window = Window.partitionBy(*key, "_slice")
    asc_window = bucket_window.orderBy("_micros")
    sum_through_end = F.sum(events).over(
        asc_window.rangeBetween(Window.unboundedPreceding, seconds * _MICROS_PER_SECOND)
    )
    sum_before_start = F.zeroifnull(
        F.sum(events).over(asc_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    first_event = F.min(F.when(events > 0, F.col("time"))).over(
        bucket_window.orderBy(F.desc("_micros"))
    )
    bucketed = moments.withColumn(
        "_slice", F.explode(F.sequence(first_bucket, row_bucket))
    )
    # Repartition explicitly, because the window's own shuffle would also include the sort key.
    bucketed = (
        bucketed.repartition(partitions, *key, "_slice")
        if partitions
        else bucketed.repartition(*key, "_slice")
    )
    return (
        bucketed.withColumn("_micros", offset_micros.cast("long"))
        .withColumn("events_ahead", sum_through_end - sum_before_start)
        .withColumn("next_event", F.when(F.col("events_ahead") > 0, first_event))
        .filter(F.col("_slice") == row_bucket)
        .drop("_slice", "_micros")
    )

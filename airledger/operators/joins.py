"""Joins that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import HOUR, time_bucket
from airledger.operators.timeline import SLICE, SlicedTimeline, running_max

_SALT_BUCKETS = 1024


def upsert_by_key(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``rows`` upserted, fully replacing any existing rows with the same key."""
    return (
        target.join(rows, list(key), "left_anti")
        .unionByName(rows)
        .select(target.columns)
    )


def look_up(
    rows: DataFrame, per_key: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to an aggregate that has one row per key.

    Adaptive query execution splits skewed partitions only if both join sides come directly from a shuffle. An
    aggregate on the join key doesn't, because Spark reuses its partitioning, so it is rebalanced first.
    """
    return rows.join(per_key.hint("rebalance"), list(key), how)


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    key: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Salt and join rows to a materialized table with a few rows per key and each key's row count in ``count_col``.

    Unlike :func:`look_up`, this splits hot keys regardless of Spark configuration or downstream operations. A key gets
    one salt bucket per 1/1,024 of all rows, so fewer than 1,024 keys have multiple buckets, and only those keys are
    broadcast. Rows with a null key never match and are distributed across all buckets.
    """
    key_counts = per_key.groupBy(*key).agg(F.max(count_col).alias("_size"))
    num_buckets = F.ceil(
        F.col("_size") / key_counts.select(F.sum("_size")).scalar() * _SALT_BUCKETS
    )
    hot_keys = F.broadcast(
        key_counts.select(*key, num_buckets.alias("_lanes")).filter("_lanes > 1")
    )

    has_null_key = reduce(or_, (F.col(name).isNull() for name in key))
    num_buckets = F.when(has_null_key, _SALT_BUCKETS).otherwise(
        F.coalesce("_lanes", F.lit(1))
    )
    rows = rows.withColumn(
        "_salt", F.xxhash64(F.spark_partition_id(), *rows.columns)
    ).join(hot_keys, list(key), "left")
    rows = rows.withColumn("_lane", F.pmod("_salt", num_buckets)).drop(
        "_salt", "_lanes"
    )
    replicated = per_key.join(hot_keys, list(key), "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return rows.join(replicated.drop("_lanes"), [*key, "_lane"], how).drop("_lane")


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: Sequence[str], at: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key for which ``valid_from <= at``.

    Ties on ``valid_from`` go to the version with the greatest remaining column values. Unmatched rows get
    nulls. To avoid a range join, the distinct timestamps of both sides are unioned into one timeline, and the
    latest version is forward-filled along it.
    """
    value_cols = [name for name in versions.columns if name not in (*key, valid_from)]
    version_events = versions.select(
        *key,
        F.col(valid_from).alias(at),
        F.struct(valid_from, *value_cols).alias("version")
    )
    timeline = (
        version_events.unionByName(rows.select(*key, at), allowMissingColumns=True)
        .groupBy(*key, at)
        .agg(F.max("version").alias("version"))
        .withColumn(SLICE, time_bucket(at, HOUR))
    )
    effective_versions = SlicedTimeline(key, [at]).running(
        timeline, version=running_max("version")
    )
    return look_up(rows, effective_versions.select(*key, at, "version.*"), [*key, at])

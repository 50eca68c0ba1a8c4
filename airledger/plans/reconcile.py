"""Reconcile a store's processed files by counting the stored rows rather than trusting the load log's counts."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import status
from airledger.plans import DEFAULT_AS_OF, create_temp_store
from airledger.plans.ingest import atomic_load_refresh, salvage_rolled_back
from airledger.plans.serve import summary_lookup
from airledger.sources.database import table_scan
from airledger.sources.landing import LandingTables
from airledger.sources.store import Snapshot


def with_stored_rows(snapshot: Snapshot, loads: DataFrame) -> DataFrame:
    """Add the visible row count (``rows_stored``) and latest sighting (``last_seen``) for each ``load_id``."""
    aggregates = F.count("*").alias("rows_stored"), F.max("lastseen").alias("last_seen")
    load_stats = table_scan(snapshot, "flights").groupBy("load_id").agg(*aggregates)
    return loads.join(load_stats, "load_id", "left").fillna({"rows_stored": 0})


def summary_row_count(snapshot: Snapshot) -> Column:
    """Return the stored summary's ``row_count`` as a constant column, or 0 if there is no summary."""
    summary = summary_lookup(snapshot.read("flight_metrics")).select("row_count")
    return F.zeroifnull(summary.scalar()).alias("summary_row_count")


def count_outcomes(snapshot: Snapshot, after_load: int = 0) -> DataFrame:
    """Count files, loaded rows and bad lines per status, for load IDs greater than ``after_load``."""
    sums = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("rows_loaded", "bad_lines")
    )
    new_loads = snapshot.read("load_log").filter(F.col("load_id") > after_load)
    return new_loads.groupBy("status").agg(F.count("*").alias("files"), *sums)


def stored_files(snapshot: Snapshot) -> DataFrame:
    """Return each loaded file's visible row count and commit count, along with the summary's row count.

    Use this after a crash: every file must have exactly one commit, and the row counts must add up to the summary's.
    """
    per_file = _get_loads_with_row_counts(snapshot).groupBy("file_id", "object_key")
    aggregates = F.sum("rows_stored").alias("rows_stored"), F.max("last_seen").alias(
        "last_seen"
    )
    return per_file.agg(*aggregates, F.count("*").alias("commits")).select(
        "*", summary_row_count(snapshot)
    )


def published_loads(snapshot: Snapshot, commits: Iterable[Snapshot]) -> DataFrame:
    """Return the files loaded by the given commits, each with the summary row count as of its commit.

    Use this after concurrent jobs: each commit's count must equal the cumulative row count at that commit.
    """
    counts = [
        summary_lookup(commit.read("flight_metrics")).select(
            F.lit(commit.version).cast("long"), "row_count"
        )
        for commit in commits
    ]
    commit_row_counts = reduce(DataFrame.union, counts).toDF(
        "commit_no", "rows_at_commit"
    )
    loads = _get_loads_with_row_counts(snapshot).join(commit_row_counts, "commit_no")
    return loads.select(
        "file_id", "object_key", "rows_stored", *commit_row_counts.columns
    )


def quarantine_report(snapshot: Snapshot) -> DataFrame:
    """Report the loaded row count and the quarantined line numbers for each loaded file."""
    quarantined = (
        snapshot.read("quarantine")
        .groupBy("load_id")
        .agg(F.collect_list("line_no").alias("line_nos"))
    )
    line_nos = F.coalesce(F.sort_array("line_nos"), F.array())
    return (
        _get_loads_with_row_counts(snapshot)
        .join(quarantined, "load_id", "left")
        .select(
            "file_id",
            F.col("rows_stored").alias("rows_loaded"),
            F.size(line_nos).cast("long").alias("lines_quarantined"),
            line_nos.alias("quarantined_line_nos"),
            "last_seen",
        )
    )


def salvage_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Report each loaded file's status (``loaded`` or ``salvaged``), before/after row counts and bad line count."""
    rolled_back = after.read("load_log").filter(F.col("status") == status.ROLLED_BACK)
    salvaged = rolled_back.select(
        "file_id", F.lit(status.SALVAGED).alias("status")
    ).distinct()
    quarantined = (
        after.read("quarantine").groupBy("file_id").agg(F.count("*").alias("lines"))
    )
    return (
        stored_files(after)
        .join(
            stored_files(before).selectExpr("file_id", "rows_stored AS earlier"),
            "file_id",
            "left",
        )
        .join(salvaged, "file_id", "left")
        .join(quarantined, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("status", F.lit(status.LOADED)).alias("status"),
            F.zeroifnull("earlier").alias("rows_before"),
            F.col("rows_stored").alias("rows_after"),
            F.zeroifnull("lines").alias("lines_quarantined"),
            "last_seen",
            "summary_row_count",
        )
    )


def _get_loads_with_row_counts(snapshot: Snapshot) -> DataFrame:
    return with_stored_rows(
        snapshot, snapshot.read("load_log").filter(F.col("status") == status.LOADED)
    )


def run_quarantine_load(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Load the uploads from the landing tables, quarantining only the bad lines, and report on each file."""
    store = create_temp_store(spark)
    atomic_load_refresh(
        store, LandingTables.read(spark, data_dir), as_of, quarantine=True
    )
    return quarantine_report(store.snapshot()).withColumn(
        "file_id", F.col("file_id").cast("long")
    )


def run_salvage_rolled_back(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Load the landing tables in strict mode, salvage twice to simulate a scheduled job, and report on each file."""
    store = create_temp_store(spark)
    landing = LandingTables.read(spark, data_dir)
    atomic_load_refresh(store, landing, as_of)
    before_salvage = store.snapshot()
    for _ in range(2):
        salvage_rolled_back(store, landing, as_of)
    return salvage_report(before_salvage, store.snapshot()).withColumn(
        "file_id", F.col("file_id").cast("long")
    )

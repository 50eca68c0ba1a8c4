"""Export flights as monthly CSV archives that can be reloaded losslessly, or as a feed for streaming jobs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airledger.functions.fields import NULL_MARKERS
from airledger.operators.lines import validate_lines
from airledger.schema import (
    FLIGHT_SCHEMA,
    FLIGHT_COLUMNS,
    POSITION_COLUMNS,
    TEXT_COLUMNS,
)
from airledger.sources.database import last_load_id, table_scan
from airledger.sources.folder import Folder
from airledger.sources.scratch import Scratch
from airledger.sources.store import Store, create_empty_df
from airledger.sources.tables import read_table

_FEED_PREFIX = "loads-up-to-"
_SWAP_PREFIX = "swapping-"

_LANDING_CSV_OPTIONS = {
    "header": True,
    "compression": "gzip",
    "escape": '"',
    "nullValue": NULL_MARKERS[0],
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def monthly_csv_export(flights: DataFrame, location: str) -> None:
    """Write the flights as CSV, partitioned into ``month=YYYY-MM`` folders by the month of ``day``.

    Only the months present in ``flights`` are replaced. The job doesn't own the output folder, so nothing is deleted:
    replaced partitions move to ``<location>.replaced``, where loads won't pick them up. If a run fails mid-swap, the
    next run restores the old partition. Each task writes its own files, so there is no shuffle and no single-task
    bottleneck per month. The format doesn't support line feeds in text fields, so they are replaced with spaces.
    """
    csv_rows = flights.selectExpr(
        *(f"CAST({name} AS string)" for name in FLIGHT_COLUMNS)
    ).fillna("", POSITION_COLUMNS)
    csv_rows = csv_rows.withColumns(
        {name: F.replace(name, F.lit("\n"), F.lit(" ")) for name in TEXT_COLUMNS}
    )
    writer = (
        csv_rows.withColumn("month", F.substring("day", 1, 7))
        .write.partitionBy("month")
        .options(**_LANDING_CSV_OPTIONS)
    )
    export_folder = Folder(flights.sparkSession, location)
    backup_folder = Folder(export_folder.spark, f"{export_folder.location}.replaced")
    _recover_pending_swaps(export_folder, backup_folder)
    with backup_folder.draft() as staging_dir:
        writer.csv(backup_folder.child(staging_dir))
        for month in Folder(
            export_folder.spark, backup_folder.child(staging_dir)
        ).names("month="):
            if export_folder.holds(month):
                export_folder.rename(
                    month, f"{_SWAP_PREFIX}{month}", into=backup_folder
                )
            backup_folder.rename(f"{staging_dir}/{month}", month, into=export_folder)
    _recover_pending_swaps(export_folder, backup_folder)


def _recover_pending_swaps(export_folder: Folder, backup_folder: Folder) -> None:
    """Archive each swapped-out partition, or restore it if its replacement is missing."""
    for name in backup_folder.names(_SWAP_PREFIX):
        month = name.removeprefix(_SWAP_PREFIX)
        if export_folder.holds(month):
            backup_folder.rename(name, f"{month}-{uuid.uuid4().hex}")
        else:
            backup_folder.rename(name, month, into=export_folder)


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read exported flights with their ``month``, using the same parsing as a load. Invalid lines raise an error."""
    if not Folder(spark, location).names("month="):
        return create_empty_df(
            spark, StructType([StructField("month", StringType()), *FLIGHT_SCHEMA])
        )
    raw_lines = spark.read.schema("value string, month string").text(
        location, lineSep="\n"
    )
    validated = validate_lines(
        raw_lines.withColumnRenamed("value", "line").filter(
            F.col("line") != ",".join(FLIGHT_COLUMNS)
        )
    )
    error_message = F.format_string(
        "The export of %s has a bad line (%s): %s", "month", "problems", "line"
    )
    return validated.filter(
        F.assert_true(F.col("problems").isNull(), error_message).isNull()
    ).drop("line", "problems")


def export_new_loads(store: Store, location: str) -> None:
    """Incrementally export committed loads to a Parquet folder for streaming jobs to consume.

    Streams can't read the store's folders directly, because those also contain files from failed runs. Each export
    is published atomically, and its folder name records the high-water mark for the next run.
    """
    feed = Folder(store.spark, location)
    snapshot = store.snapshot()
    high_water_marks = [
        int(name.removeprefix(_FEED_PREFIX)) for name in feed.names(_FEED_PREFIX)
    ]
    flights = table_scan(snapshot, "flights")
    latest_load_id = last_load_id(snapshot)
    if latest_load_id not in high_water_marks:
        with feed.draft() as staging_dir:
            (
                flights.filter(F.col("load_id") > max(high_water_marks))
                if high_water_marks
                else flights
            ).write.parquet(feed.child(staging_dir))
            feed.rename(staging_dir, f"{_FEED_PREFIX}{latest_load_id}")


def run_monthly_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all flights to scratch space and read the files back."""
    location = Scratch(spark).child("export")
    monthly_csv_export(read_table(spark, data_dir, "flights"), location)
    return read_export(spark, location)

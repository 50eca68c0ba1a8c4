"""Record-level reports for object-created event notifications."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.notifications import parse_notifications
from airledger.sources.tables import read_table


def run_parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bucket, key and URI from each notification record and flag malformed records."""
    return parse_notifications(read_table(spark, data_dir, "notifications")).drop(
        "received_at", "sequencer"
    )

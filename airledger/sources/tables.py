"""Readers for a directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from airledger import schema

SCHEMAS = {
    "flights": schema.STORED_FLIGHTS_SCHEMA,
    "flight_metrics": schema.FLIGHT_METRICS_SCHEMA,
    "flight_loads": "load_id bigint, object_key string, loaded_at timestamp_ntz",
    "landing_files": "file_id bigint, bucket string, object_key string, landed_at timestamp_ntz",
    "landing_lines": "file_id bigint, line_no bigint, line string",
    "landing_objects": "object_id bigint, bucket string, object_key string, landed_at timestamp_ntz, content binary",
    "notifications": "notification_id bigint, received_at timestamp_ntz, body string",
    "summary_requests": "request_id bigint, requested_at timestamp_ntz, path string",
}

# By default a stream skips files that are a week older than the newest one, as restored or moved files often are.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's directory as a stream of its existing files and any added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    return reader.parquet(table_path(data_dir, name))

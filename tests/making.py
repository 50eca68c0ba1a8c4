"""Builders for small test inputs. All flights, addresses and events in the tests are synthetic."""

import gzip
import json
import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from airledger import schema

HEADER = ",".join(schema.FLIGHT_COLUMNS)
NOON = datetime(2024, 1, 1, 12)
AS_OF = datetime(2024, 2, 1)

_TIMESTAMP_TYPE = pa.timestamp("us")
_SCHEMAS = {
    "flights": to_arrow_schema(schema.STORED_FLIGHTS_SCHEMA),
    "flight_metrics": to_arrow_schema(schema.FLIGHT_METRICS_SCHEMA),
    "flight_loads": pa.schema(
        {"load_id": "int64", "object_key": "string", "loaded_at": _TIMESTAMP_TYPE}
    ),
    "landing_files": pa.schema(
        {
            "file_id": "int64",
            "bucket": "string",
            "object_key": "string",
            "landed_at": _TIMESTAMP_TYPE,
        }
    ),
    "landing_lines": pa.schema(
        {"file_id": "int64", "line_no": "int64", "line": "string"}
    ),
    "landing_objects": pa.schema(
        {
            "object_id": "int64",
            "bucket": "string",
            "object_key": "string",
            "landed_at": _TIMESTAMP_TYPE,
            "content": "binary",
        }
    ),
    "notifications": pa.schema(
        {"notification_id": "int64", "received_at": _TIMESTAMP_TYPE, "body": "string"}
    ),
    "summary_requests": pa.schema(
        {"request_id": "int64", "requested_at": _TIMESTAMP_TYPE, "path": "string"}
    ),
}


def flight(**changes) -> dict:
    """Return a valid stored flight record, with ``changes`` overriding the defaults."""
    values = (
        "AAA101",
        "AA101",
        "a00001",
        "N101AA",
        "B738",
        "KJFK",
        "KLAX",
        NOON,
        NOON + timedelta(hours=6),
    )
    positions = (40.64, -73.78, 0.0, 33.94, -118.41, 38.1)
    return (
        dict(
            zip(
                schema.STORED_FLIGHTS_SCHEMA.names,
                (*values, date(2024, 1, 1), *positions, 1),
            )
        )
        | changes
    )


def line(**changes) -> str:
    """Return the CSV line for a valid flight, with ``changes`` overriding the raw field text."""
    record = flight(**changes)
    return ",".join(str(record[name]) for name in schema.FLIGHT_COLUMNS)


def line_of(stored: dict) -> str:
    """Serialize a stored flight to a CSV line that round-trips exactly."""
    quoted = {
        name: '"' + str(value).replace('"', '""') + '"'
        for name, value in stored.items()
    }
    return line(
        **{
            name: "\\N" if stored[name] is None else quoted[name]
            for name in schema.FLIGHT_COLUMNS
        }
    )


def make_s3_event(
    *keys: str, bucket: str = "inbox", sequencer: str | None = "01"
) -> str:
    """Return the JSON body of an S3 object-created event with one record per key."""
    objects = (
        {"key": quote_plus(key, safe="/"), "sequencer": sequencer} for key in keys
    )
    return json.dumps(
        {
            "Records": [
                {"s3": {"bucket": {"name": bucket}, "object": obj}} for obj in objects
            ]
        }
    )


def write_upload(
    folder: Path,
    key: str,
    *lines: str,
    header: str | None = HEADER,
    at: datetime | None = None,
) -> Path:
    """Write an upload file, gzipped if the key ends in ``.gz``. ``at`` sets its modification time, in UTC."""
    path = folder / key
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(
        f"{text}\n" for text in (lines if header is None else (header, *lines))
    ).encode()
    path.write_bytes(gzip.compress(content) if key.endswith(".gz") else content)
    if at:
        os.utime(path, (at.replace(tzinfo=timezone.utc).timestamp(),) * 2)
    return path


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using the named input table's schema."""
    arrow_schema = _SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Build the named input table as a DataFrame. See :func:`make_arrow_table`."""
    return _to_spark(spark, make_arrow_table(name, rows))


def make_dataframe(
    spark: SparkSession, column_names: str, rows: list[tuple]
) -> DataFrame:
    """Build a DataFrame from space-separated column names and rows, inferring the column types."""
    return _to_spark(
        spark,
        pa.table([list(column) for column in zip(*rows)], names=column_names.split()),
    )


def _to_spark(spark: SparkSession, arrow_table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(folder: Path, rows_by_table: dict[str, list]) -> str:
    """Write all input tables to a folder as Parquet; tables missing from ``rows_by_table`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)

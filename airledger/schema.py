"""Table schemas and column constraints for the flight database."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SUMMARY_ID = 1
"""ID of the single ``flight_metrics`` row that is refreshed and served."""


def _text(name: str, max_length: int) -> StructField:
    return StructField(name, StringType(), metadata={"max_length": max_length})


# Flight record fields, in CSV column order.
FLIGHT_SCHEMA = StructType(
    [
        _text("callsign", 20),
        _text("number", 20),
        _text("icao24", 20),
        _text("registration", 20),
        _text("typecode", 20),
        _text("origin", 4),
        _text("destination", 4),
        StructField("firstseen", TimestampNTZType(), nullable=False),
        StructField("lastseen", TimestampNTZType(), nullable=False),
        StructField("day", DateType(), nullable=False),
        StructField("latitude_1", DoubleType()),
        StructField("longitude_1", DoubleType()),
        StructField("altitude_1", DoubleType()),
        StructField("latitude_2", DoubleType()),
        StructField("longitude_2", DoubleType()),
        StructField("altitude_2", DoubleType()),
    ]
)

FLIGHT_COLUMNS = tuple(FLIGHT_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in FLIGHT_SCHEMA if field.dataType == StringType()
)
TIME_COLUMNS = ("firstseen", "lastseen", "day")
POSITION_COLUMNS = tuple(
    field.name for field in FLIGHT_SCHEMA if field.dataType == DoubleType()
)

STORED_FLIGHTS_SCHEMA = StructType(
    [
        *FLIGHT_SCHEMA,
        StructField(
            "load_id", LongType(), nullable=False, metadata={"bookkeeping": True}
        ),
    ]
)

RAW_FLIGHTS_SCHEMA = StructType(
    [
        StructField("file_id", StringType(), nullable=False),
        StructField("object_key", StringType(), nullable=False),
        StructField("line_no", LongType(), nullable=False),
        *(StructField(name, StringType()) for name in FLIGHT_COLUMNS),
    ]
)

FLIGHT_METRICS_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("row_count", LongType()),
        StructField("last_transponder_seen_at", TimestampNTZType()),
        StructField("count_of_unique_transponders", LongType()),
        _text("most_popular_destination", 50),
        StructField("updated_at", TimestampNTZType()),
    ]
)

METRIC_COLUMNS = (
    "row_count",
    "last_transponder_seen_at",
    "count_of_unique_transponders",
    "most_popular_destination",
)

LOAD_LOG_SCHEMA = StructType(
    [
        StructField("load_id", LongType(), nullable=False),
        StructField("file_id", StringType()),
        StructField("object_key", StringType(), nullable=False),
        StructField("status", StringType(), nullable=False),
        StructField("status_code", IntegerType()),
        StructField("data_lines", LongType()),
        StructField("bad_lines", LongType()),
        StructField("first_bad_line", LongType()),
        StructField("rows_loaded", LongType()),
        StructField("error", StringType()),
        StructField("reason", StringType()),
        StructField("loaded_at", TimestampNTZType(), nullable=False),
        StructField("commit_no", LongType()),
    ]
)

IMPORT_LOG_SCHEMA = StructType(
    [
        StructField("load_id", LongType(), nullable=False),
        StructField("batch", StringType(), nullable=False),
        StructField("status", StringType(), nullable=False),
        StructField("rows_offered", LongType(), nullable=False),
        StructField("bad_rows", LongType(), nullable=False),
        StructField("bad_columns", ArrayType(StringType()), nullable=False),
        StructField("imported_at", TimestampNTZType(), nullable=False),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("load_id", LongType(), nullable=False),
        StructField("file_id", StringType(), nullable=False),
        StructField("line_no", LongType(), nullable=False),
        StructField("line", StringType(), nullable=False),
        StructField("problems", StringType(), nullable=False),
    ]
)

RETRACTED_LOADS_SCHEMA = StructType(
    [
        StructField("load_id", LongType(), nullable=False),
        StructField("reason", StringType()),
        StructField("rows_deleted", LongType(), nullable=False),
        StructField("retracted_at", TimestampNTZType(), nullable=False),
    ]
)

DATABASE_SCHEMAS = {
    "flights": STORED_FLIGHTS_SCHEMA,
    "flight_metrics": FLIGHT_METRICS_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "retracted_loads": RETRACTED_LOADS_SCHEMA,
}

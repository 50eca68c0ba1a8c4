"""Create the database, import existing tables, and describe their schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from airledger import status
from airledger.operators.constraints import count_violations
from airledger.operators.joins import upsert_by_key
from airledger.plans import create_temp_store
from airledger.sources.database import LAST_LOAD_ID, TOTALS, create_tables, table_scan
from airledger.sources.store import Snapshot, Store, rerun_if_overtaken
from airledger.sources.tables import read_table, table_path

_DATA_TABLES = ("flights", "flight_metrics")


@rerun_if_overtaken
def set_up(store: Store) -> None:
    """Create the database and its tables if they don't exist. Idempotent."""
    with store.transaction() as transaction:
        create_tables(transaction)


def import_tables(
    store: Store, data_dir: str, tables: Sequence[str], copy: bool = False
) -> None:
    """Seed a store from any of the existing ``flights``, ``flight_loads`` and ``flight_metrics`` tables.

    All flights are validated first, and any constraint violation aborts the import with a ``ValueError``.
    The flight data files are referenced in place unless ``copy`` is set.
    """
    if (
        "flights" in tables
        and (
            violations := count_violations(
                read_table(store.spark, data_dir, "flights")
            ).first()
        ).bad_rows
    ):
        raise ValueError(
            f"{violations.bad_rows} flights break the limits on {', '.join(violations.bad_columns)}."
        )
    _adopt(store, data_dir, tables, copy)


def create_temp_store_with_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str], copy: bool = False
) -> Store:
    """Create a temporary store from the given tables. They represent already stored data, so validation is skipped."""
    store = create_temp_store(spark)
    _adopt(store, data_dir, tables, copy)
    return store


@rerun_if_overtaken
def _adopt(store: Store, data_dir: str, tables: Sequence[str], copy: bool) -> None:
    spark = store.spark
    with store.transaction() as transaction:
        create_tables(transaction)
        if transaction.folders("flights") or transaction.folders("load_log"):
            raise ValueError(
                "The store already has loads, whose numbers would clash with the imported ones."
            )
        transaction.drop(TOTALS)
        transaction.marks.pop(LAST_LOAD_ID, None)
        if "flights" in tables and copy:
            transaction.append("flights", read_table(spark, data_dir, "flights"))
        elif "flights" in tables:
            transaction.attach("flights", table_path(data_dir, "flights"))
        if "flight_loads" in tables:
            status_columns = {
                "status": F.lit(status.LOADED),
                "status_code": F.lit(status.OK),
            }
            loads = read_table(spark, data_dir, "flight_loads").withColumns(
                status_columns
            )
            transaction.append(
                "load_log",
                transaction.read("load_log").unionByName(
                    loads, allowMissingColumns=True
                ),
            )
        if "flight_metrics" in tables:
            metrics = read_table(spark, data_dir, "flight_metrics")
            transaction.replace(
                "flight_metrics",
                upsert_by_key(transaction.read("flight_metrics"), metrics, ["id"]),
            )


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per non-bookkeeping column, with its data type, its constraints and its table's row count."""

    def describe_table(table: str) -> DataFrame:
        data_fields = [
            field
            for field in snapshot.schema(table)
            if not field.metadata.get("bookkeeping")
        ]
        columns = F.array(
            *(
                _describe_column(field, position)
                for position, field in enumerate(data_fields, start=1)
            )
        )
        row_count = table_scan(snapshot, table).agg(F.count("*").alias("table_rows"))
        return row_count.select(
            F.lit(table).alias("table_name"), F.inline(columns), "table_rows"
        )

    return reduce(
        DataFrame.unionByName,
        (describe_table(table) for table in snapshot.tables() if table in _DATA_TABLES),
    )


def _describe_column(field: StructField, position: int) -> Column:
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(position).alias("position"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.lit(not field.nullable).alias("required"),
        F.lit(field.metadata.get("max_length")).cast("int").alias("max_length"),
    )


def run_create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a database, rerun setup to simulate a redeployment, and describe its columns."""
    store = create_temp_store(spark)
    set_up(store)
    import_tables(store, data_dir, ["flights", "flight_metrics"], copy=True)
    set_up(store)
    return describe_tables(store.snapshot())


def run_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the flights into a store and read all committed rows back."""
    store = create_temp_store(spark)
    import_tables(store, data_dir, ["flights"], copy=True)
    return table_scan(store.snapshot(), "flights")

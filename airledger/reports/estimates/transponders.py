"""Estimate distinct transponder counts for any set of days and destinations from stored HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import code_or_blank, transponder
from airledger.plans import create_temp_store
from airledger.sources.store import Store
from airledger.sources.tables import read_table

SKETCHES = "transponder_sketches"

LOG2_REGISTERS = 13
"""A sketch takes at most 8 KB and has a standard error of about 1.2%. Low-cardinality counts are nearly exact."""


def store_sketches(store: Store, flights: DataFrame) -> None:
    """Store the row count and a sketch of the transponders for each day and destination."""
    # The sketch ignores empty strings, so add a prefix to count the blank address as a transponder.
    prefixed_address = F.concat(F.lit("@"), transponder())
    sketches = flights.groupBy("day", code_or_blank("destination")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(prefixed_address, LOG2_REGISTERS).alias("sketch"),
    )
    with store.transaction() as transaction:
        transaction.replace(SKETCHES, sketches)


def approx_unique_transponders(transponder_sketches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct transponders per destination and month. A null in either marks a subtotal."""
    return (
        transponder_sketches.withColumn("month", F.trunc("day", "month"))
        .cube("destination", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_transponders"
            ),
        )
    )


def run_approx_unique_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches for the flights in ``data_dir``, then compute the estimates from those sketches alone."""
    store = create_temp_store(spark)
    store_sketches(store, read_table(spark, data_dir, "flights"))
    return approx_unique_transponders(store.snapshot().read(SKETCHES))

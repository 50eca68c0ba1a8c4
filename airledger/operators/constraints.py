"""Not-null and max-length constraint checks for flight rows that are already typed."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.schema import FLIGHT_SCHEMA


def _violation_conditions() -> dict[str, Column]:
    """Map each constrained column to its violation condition, sorted by column name."""
    null_checks = {
        field.name: F.col(field.name).isNull()
        for field in FLIGHT_SCHEMA
        if not field.nullable
    }
    max_lengths = {
        field.name: field.metadata["max_length"]
        for field in FLIGHT_SCHEMA
        if "max_length" in field.metadata
    }
    conditions = null_checks | {
        name: F.length(name) > max_length for name, max_length in max_lengths.items()
    }
    return {name: conditions[name] for name in sorted(conditions)}


def count_violations(flights: DataFrame, *group_cols: str) -> DataFrame:
    """Count total (``rows_offered``) and invalid (``bad_rows``) rows per group, and list the sorted ``bad_columns``."""
    conditions = _violation_conditions()
    invalid_columns = F.array(
        *(
            F.when(F.bool_or(is_violated), name)
            for name, is_violated in conditions.items()
        )
    )
    return flights.groupBy(*group_cols).agg(
        F.count("*").alias("rows_offered"),
        F.count_if(reduce(or_, conditions.values())).alias("bad_rows"),
        F.array_compact(invalid_columns).alias("bad_columns"),
    )

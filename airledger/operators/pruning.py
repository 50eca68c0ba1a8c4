"""Build IN filters from a DataFrame of integers so that scans can skip files through predicate pushdown."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_IN_LIST_SIZE = 100_000


def build_in_filter(values_df: DataFrame) -> Column:
    """Build an IN filter from a single integer column. Values are collected to the driver, so their count must be bounded."""
    return _build_in_expr(
        values_df.columns[0], [value for (value,) in values_df.collect()]
    )


def build_batched_in_filters(
    values_df: DataFrame, batch_size: int = MAX_IN_LIST_SIZE
) -> Iterator[Column]:
    """Like :func:`build_in_filter`, but for any number of values: yield one filter per batch, in ascending order."""
    (column_name,), remaining = values_df.columns, values_df
    while batch := [
        value for (value,) in remaining.orderBy(column_name).take(batch_size)
    ]:
        yield _build_in_expr(column_name, batch)
        if len(batch) < batch_size:
            return
        remaining = values_df.filter(F.col(column_name) > batch[-1])


def _build_in_expr(column_name: str, values: list[int]) -> Column:
    """Build the IN expression from SQL text, because ``isin`` makes one JVM call per value."""
    return F.expr(
        f"`{column_name}` IN ({', '.join(f'{value:d}' for value in values)})"
        if values
        else "false"
    )

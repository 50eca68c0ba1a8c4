"""Helpers for comparing a DataFrame with the result of a reference SQL query in DuckDB."""

import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_test_data_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the tables in sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples, collecting through Arrow to avoid time zone conversion."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, within floating-point tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [column.type.id for column in actual.columns] == [
        column.type.id for column in expected.columns
    ]
    for row, ref_row in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert row == ref_row or all(
            map(_is_close, row, ref_row)
        ), f"{data_dir}: got {row}, expected {ref_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{data_dir}: got {actual.num_rows} rows, not {expected.num_rows}"


def parallel_map(func: Callable, inputs: Iterable) -> list:
    """Apply ``func`` to each input in a thread pool. Tiny Spark jobs mostly wait, so concurrent ones add little time."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(func, inputs))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

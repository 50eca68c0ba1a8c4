"""Check flight queries against their reference SQL on the supplied, edge-case and empty datasets."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import airledger
from airledger.crosscheck import render_duckdb_sql
from tests.comparing import assert_matches_sql

PACKAGE = Path(airledger.__file__).parent
FLIGHT_FOLDERS = (
    "functions",
    "models",
    "operators",
    "plans",
    "reports",
    "sources",
    "streaming",
)


def find_flight_files(pattern):
    return sorted(
        path for folder in FLIGHT_FOLDERS for path in (PACKAGE / folder).rglob(pattern)
    )


def collect_documented_queries():
    for module_path in find_flight_files("[a-z]*.py"):
        module = importlib.import_module(
            ".".join(module_path.relative_to(PACKAGE.parent).with_suffix("").parts)
        )
        for sql_path in sorted(module_path.parent.glob("*.sql")):
            if run_query := getattr(module, f"run_{sql_path.stem}", None):
                yield sql_path.stem, run_query


QUERIES = dict(collect_documented_queries())


@pytest.fixture(scope="module")
def comparisons(request, spark, all_inputs):
    """Run the comparisons for all selected tests concurrently, since a single one leaves most cores idle."""

    def compare(name, folder):
        assert_matches_sql(
            QUERIES[name](spark, folder), render_duckdb_sql(name), folder
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: [pool.submit(compare, name, folder) for folder in all_inputs]
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    for future in comparisons[name]:
        future.result()


def test_no_unused_sql_files():
    statements = {path.stem: path.read_text() for path in find_flight_files("*.sql")}
    included = set(re.findall(r"{{(\w+)}}", "".join(statements.values())))
    assert set(statements) == set(QUERIES) | included

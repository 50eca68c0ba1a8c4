"""Check that approximate results stay within their documented error bounds of the exact results."""

import math
from datetime import timedelta
from random import Random

import pytest

from airledger.reports.estimates.one_pass import (
    run_approx_duration_quantiles,
    run_approx_popular_routes,
)
from airledger.reports.estimates.transponders import run_approx_unique_transponders
from tests.comparing import run_sql, parallel_map, to_sorted_tuples
from tests.making import NOON, flight, write_tables


@pytest.fixture(scope="module")
def inputs(all_inputs, tmp_path_factory):
    """Extend ``all_inputs`` with a dataset whose address, route and duration cardinalities exceed sketch capacity."""
    rng = Random(0)

    def make_random_flight():
        num_airports = rng.choice([15, 5000])
        return flight(
            icao24=f"{rng.randrange(10**6):06x}",
            origin=str(rng.randrange(num_airports)),
            destination=f"{rng.randrange(num_airports):x}",
            lastseen=NOON + timedelta(seconds=int(rng.lognormvariate(9, 1))),
        )

    rows_by_table = {"flights": [make_random_flight() for _ in range(80_000)]}
    return [*all_inputs, write_tables(tmp_path_factory.mktemp("varied"), rows_by_table)]


def test_transponder_estimates_are_within_five_percent(spark, inputs):
    exact_sql = """
        SELECT code, month, count(*), count(DISTINCT lower(icao24))
        FROM (SELECT *, coalesce(upper(destination), '') AS code, date_trunc('month', day)::DATE AS month FROM flights)
        GROUP BY CUBE (code, month) HAVING count(*) > 0
    """

    def check(folder):
        estimated = to_sorted_tuples(run_approx_unique_transponders(spark, folder))
        exact = to_sorted_tuples(run_sql(exact_sql, folder))
        assert estimated == [
            (*group, pytest.approx(count, rel=0.05, abs=2 if count else 0))
            for *group, count in exact
        ]

    parallel_map(check, inputs)


def test_popular_routes_include_all_heavy_hitters_and_no_rare_routes(spark, inputs):
    exact_sql = """
        SELECT upper(origin), upper(destination), count(*) FROM flights WHERE origin <> '' AND destination <> ''
        GROUP BY ALL
    """

    def check(folder):
        exact = {
            (origin, destination): n
            for origin, destination, n in to_sorted_tuples(run_sql(exact_sql, folder))
        }
        total = sum(exact.values())
        reported = to_sorted_tuples(run_approx_popular_routes(spark, folder))
        assert {route for route, n in exact.items() if n >= 0.001 * total} <= {
            row[:2] for row in reported
        }
        for origin, destination, estimate, reported_total in reported:
            assert reported_total == total
            exact_count = exact[origin, destination]
            assert (
                0.00089 * total
                <= exact_count
                <= estimate
                <= exact_count + 0.00011 * total
            )

    parallel_map(check, inputs)


def test_duration_quantiles_are_within_rank_error(spark, inputs):
    exact_sql = """
        SELECT code, list_sort(list(date_diff('second', firstseen, lastseen)))
        FROM (SELECT *, coalesce(upper(typecode), '') AS code FROM flights WHERE lastseen > firstseen)
        GROUP BY ROLLUP (code) HAVING count(*) > 0
    """

    def check(folder):
        exact = dict(to_sorted_tuples(run_sql(exact_sql, folder)))
        estimated = to_sorted_tuples(run_approx_duration_quantiles(spark, folder))
        assert [row[:2] for row in estimated] == [
            (code, len(durations)) for code, durations in exact.items()
        ]
        for code, n, *estimates in estimated:
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                min_rank = math.floor((quantile - 0.001) * n)
                max_rank = math.ceil((quantile + 0.001) * n)
                assert estimate in exact[code][max(min_rank - 1, 0) : max_rank]

    parallel_map(check, inputs)

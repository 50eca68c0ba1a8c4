"""Tests for computing, updating and serving the flight summary."""

import json
from datetime import datetime

import pytest

from airledger.operators.summary import merge_totals, compute_metrics, compute_totals
from airledger.plans.incremental import incremental_summary, take_loads
from airledger.plans.refresh import refresh_summary
from airledger.plans.serve import NO_SUMMARY_MESSAGE, serve_summary, summary_json
from airledger.plans.setup import import_tables, set_up
from airledger.sources.tables import read_table
from tests.comparing import to_sorted_tuples
from tests.making import AS_OF, flight, make_dataframe, table, write_tables


@pytest.mark.parametrize(
    ("destinations", "winner"),
    [
        (["KLAX", "KLAX", "EGLL", "EGLL"], "EGLL"),
        (["klax", "KLAX", "EGLL"], "KLAX"),
        (["", "", "EGLL"], ""),
        ([None, None, "", "EGLL"], None),
        ([None, "ZZZZ"], "ZZZZ"),
        (["A ", "A ", "A"], "A "),
    ],
)
def test_most_popular_destination(spark, destinations, winner):
    flights_df = table(
        spark,
        "flights",
        [flight(destination=destination) for destination in destinations],
    )
    assert (
        compute_metrics(compute_totals(flights_df)).first()["most_popular_destination"]
        == winner
    )


def test_unique_transponder_count_includes_empty_string_and_excludes_null(spark):
    flights_df = table(
        spark,
        "flights",
        [flight(icao24=address) for address in ("ab", "AB", " ab", "", None)],
    )
    assert (
        compute_metrics(compute_totals(flights_df)).first()[
            "count_of_unique_transponders"
        ]
        == 3
    )


@pytest.mark.parametrize("split", ["load_id", "day", "callsign"])
def test_merged_partial_aggregates_match_full_summary(spark, awkward_tables, split):
    flights_df = read_table(spark, awkward_tables, "flights")
    assert to_sorted_tuples(
        compute_metrics(merge_totals(compute_totals(flights_df, [split])))
    ) == to_sorted_tuples(compute_metrics(compute_totals(flights_df)))


def test_refresh_replaces_summary_row_and_preserves_other_rows(store, tmp_path):
    stale_row = (1, 99, None, 99, "OLD", None)
    other_row = (2, 7, None, None, "", AS_OF)
    tables = {
        "flights": [flight(destination=None)],
        "flight_metrics": [stale_row, other_row],
    }
    import_tables(store, write_tables(tmp_path / "tables", tables), list(tables))
    refresh_summary(store)
    refresh_summary(store, AS_OF)
    assert to_sorted_tuples(store.snapshot().read("flight_metrics")) == [
        (1, 1, flight()["lastseen"], 1, None, AS_OF),
        other_row,
    ]


def test_overall_top_destination_need_not_rank_first_in_any_load(spark, store):
    loads = {1: "AAACC", 2: "BBBCC", 3: "D"}
    flights_df = table(
        spark,
        "flights",
        [
            flight(load_id=load_id, destination=dest)
            for load_id in loads
            for dest in loads[load_id]
        ],
    )
    summaries = []
    for load_ids in ([3, 1, 1], [1, 2], [2]):
        take_loads(
            store, flights_df, make_dataframe(spark, "load_id", list(zip(load_ids)))
        )
        summaries += to_sorted_tuples(
            incremental_summary(store.snapshot()).drop("last_transponder_seen_at")
        )
    assert summaries == [(6, 1, "A", 2), (11, 1, "C", 3), (11, 1, "C", 3)]


def test_store_with_own_summary_rejects_external_loads(spark, store):
    set_up(store)
    flights_df = table(spark, "flights", [flight()])
    with pytest.raises(ValueError, match="of its own"):
        take_loads(store, flights_df, flights_df)


def test_summary_json_preserves_nulls_empty_strings_and_dst_gap_timestamps(spark):
    response = summary_json(
        table(
            spark, "flight_metrics", [(1, 0, None, 0, "", datetime(2024, 3, 10, 2, 30))]
        )
    ).first()
    assert response["status_code"] == 200
    assert json.loads(response["body"]) == {
        "row_count": 0,
        "last_transponder_seen_at": None,
        "count_of_unique_transponders": 0,
        "most_popular_destination": "",
        "last_updated": "2024-03-10 02:30:00",
    }


@pytest.mark.parametrize(
    ("row", "status_code"),
    [((2, 1, AS_OF, 1, "A", AS_OF), 404), ((1, 1, AS_OF, None, "A", AS_OF), 500)],
)
def test_missing_or_invalid_summary_returns_error_response(spark, row, status_code):
    response = summary_json(table(spark, "flight_metrics", [row])).first()
    assert tuple(response)[:-1] == (status_code, None, None, None, None, None)
    assert list(json.loads(response["body"])) == ["error"]


def test_new_store_returns_no_summary_error(store):
    assert json.loads(serve_summary(store.snapshot())["body"]) == {
        "error": NO_SUMMARY_MESSAGE
    }

"""The operators that divide hot keys give what a plain loop over each key gives."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from airledger.crosscheck import render_duckdb_sql
from airledger.operators import quantiles
from airledger.operators.batches import split_by_range
from airledger.operators.intervals import look_ahead, merge_sessions
from airledger.operators.joins import as_of_join, upsert_by_key
from airledger.operators.pruning import build_batched_in_filters
from airledger.operators.quantiles import compute_distribution
from airledger.operators.timeline import (
    SLICE,
    SlicedTimeline,
    Timeline,
    running_max,
    running_sum,
)
from airledger.reports.fleet.conflicts import transponder_conflicts
from airledger.reports.fleet.registrations import registration_history
from airledger.reports.fleet.sequences import aircraft_turnarounds, stitch_split_tracks
from airledger.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    parallel_map,
    get_test_data_dir,
    to_sorted_tuples,
)
from tests.making import NOON, make_dataframe


def at(seconds: float):
    return NOON + timedelta(seconds=seconds)


@pytest.mark.parametrize("kind", [Timeline, SlicedTimeline])
@pytest.mark.parametrize("descending", [False, True])
def test_timelines_match_a_loop(spark, kind, descending):
    random = Random(1)
    steps = random.sample(range(400), 150)
    rows = [
        (random.choice("aaab"), step, random.choice([None, None, *range(9)]))
        for step in steps
    ]
    timeline = kind(["key"], ["step"], descending)
    sliced = make_dataframe(spark, "key step value", rows).withColumn(
        SLICE, F.expr("step div 10")
    )
    result = timeline.previous(sliced, before="value")
    result = timeline.running(
        result, total=running_sum("step"), best=running_max("value")
    )

    expected = []
    for key in "ab":
        own = sorted((row for row in rows if row[0] == key), reverse=descending)
        _, steps, values = zip(*own)
        best = accumulate(
            values,
            lambda one, other: max(
                (x for x in (one, other) if x is not None), default=None
            ),
        )
        expected += [
            (*row, *more)
            for row, *more in zip(own, (None, *values), accumulate(steps), best)
        ]
    assert to_sorted_tuples(result.drop(SLICE)) == sort_rows(expected)


@pytest.mark.parametrize(
    "report",
    [
        aircraft_turnarounds,
        stitch_split_tracks,
        transponder_conflicts,
        registration_history,
    ],
)
def test_slicing_hot_transponders_changes_no_report(spark, awkward_tables, report):
    def check(folder):
        result = report(read_table(spark, folder, "flights"), hot_key_rows=100)
        assert_matches_sql(result, render_duckdb_sql(report.__name__), folder)

    parallel_map(check, [awkward_tables, get_test_data_dir("sf0.01")])


@pytest.mark.parametrize(
    ("bin_width", "most_ranked"), [(0.001, 1000), (3, 1000), (1e9, 1000), (1e9, 1)]
)
def test_quantiles_do_not_depend_on_the_bins(
    spark, monkeypatch, bin_width, most_ranked
):
    monkeypatch.setattr(quantiles, "MOST_VALUES_RANKED", most_ranked)
    random = Random(2)
    rows = [
        (random.choice("aaaaab"), random.choice([None, 1.0, random.gauss(0, 20)]))
        for _ in range(500)
    ]
    rows += [("lone", 4.0), ("void", None)]
    rows += [("extreme", value) for value in (0.0, 5e-324, 1e-9, 7.0, 1e300, 1e301)]
    groups = defaultdict(list)
    for key, value in sort_rows(row for row in rows if row[1] is not None):
        groups[key].append(value)
    expected = [
        (
            key,
            len(own),
            pytest.approx(fmean(own)),
            *(own[math.ceil(len(own) * p / 100) - 1] for p in (1, 50, 100)),
        )
        for key, own in groups.items()
    ]
    result = compute_distribution(
        make_dataframe(spark, "key value", rows),
        ["key"],
        "value",
        bin_width,
        low=1,
        median=50,
        top=100,
    )
    assert to_sorted_tuples(result) == expected


@pytest.mark.parametrize("repeats", [0, 60])
def test_look_ahead_matches_counting_every_pair(spark, repeats):
    random = Random(3)
    moments = [
        (key, at(half / 2), random.randrange(3))
        for key in "ab"
        for half in random.sample(range(900), 90)
    ]
    moments += [
        (key, time, random.randrange(3))
        for key, time, _ in random.choices(moments, k=repeats)
    ]
    expected = []
    for key, time, events in moments:
        ahead = [
            (t, n)
            for k, t, n in moments
            if k == key and n and time <= t <= time + timedelta(seconds=10)
        ]
        expected.append(
            (
                key,
                time,
                events,
                sum(n for _, n in ahead),
                min((t for t, _ in ahead), default=None),
            )
        )
    assert to_sorted_tuples(
        look_ahead(make_dataframe(spark, "key time events", moments), ["key"], 10)
    ) == sort_rows(expected)


def test_sessions_merge_at_exactly_the_gap_and_under_a_long_one(spark):
    spans = [(0, 5), (15, 16), (27, 200), (40, 41), (100, 101), (210, 210)]
    sessions = make_dataframe(
        spark,
        "key session_start session_end n",
        [("a", at(start), at(end), 2) for start, end in spans],
    )
    assert to_sorted_tuples(merge_sessions(sessions, ["key"], 10)) == [
        ("a", at(0), at(16), 4),
        ("a", at(27), at(210), 8),
    ]


def test_as_of_join_takes_the_latest_version_however_old(spark):
    offered = [("a", at(0), 1), ("a", at(0), 2), ("a", at(10**6), 0), ("b", at(5), 7)]
    versions = make_dataframe(spark, "key since version", offered)
    probes = [
        ("a", at(-1)),
        ("a", at(0)),
        ("a", at(0)),
        ("a", at(10**6 - 0.5)),
        ("a", at(10**8)),
        ("c", at(9)),
    ]
    joined = as_of_join(
        make_dataframe(spark, "key time", probes),
        versions,
        ["key"],
        at="time",
        valid_from="since",
    )
    assert [row[-1] for row in to_sorted_tuples(joined)] == [None, 2, 2, 2, 0, None]


@pytest.mark.parametrize("most", [2, 3, 7])
def test_portions_select_each_wanted_number_once(spark, most):
    wanted = make_dataframe(spark, "id", list(zip([90, 3, 4, 50, 0, 7])))
    portions = [
        to_sorted_tuples(spark.range(100).filter(condition))
        for condition in build_batched_in_filters(wanted, most)
    ]
    assert (
        sum(portions, []) == to_sorted_tuples(wanted)
        and max(map(len, portions)) <= most
    )


def test_replace_by_key_displaces_whole_rows(spark):
    target = make_dataframe(spark, "value id", [("old", 1), ("kept", 2)])
    rows = make_dataframe(spark, "value id", [(None, 1), ("new", 3)])
    assert to_sorted_tuples(upsert_by_key(target, rows, ["id"])) == [
        (None, 1),
        ("kept", 2),
        ("new", 3),
    ]


@pytest.mark.parametrize(
    ("numbers", "batches"),
    [(list(range(30)), 3), ([1] + [5] * 20 + [9], 2), ([7] * 5, 1)],
)
def test_batches_hold_every_row_once_and_in_order(spark, numbers, batches):
    split = split_by_range(
        make_dataframe(spark, "number", list(zip(numbers))), "number", 3
    )
    assert len(split) == batches
    assert [
        number for batch in split for (number,) in to_sorted_tuples(batch)
    ] == numbers

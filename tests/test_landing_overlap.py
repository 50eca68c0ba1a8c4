"""Check that the load preview classifies every line and compares full rows only for candidate matches."""

from datetime import timedelta

from pyspark.sql import functions as F

from airledger.reports.uploads import repeats
from airledger.sources.scratch import materialize
from tests.comparing import to_sorted_tuples
from tests.making import HEADER, NOON, flight, line, table


def uploads(spark, *files):
    file_rows = [
        (file_id, "inbox", f"{file_id}.csv", NOON) for file_id in range(len(files))
    ]
    line_rows = [
        (file_id, line_no, text)
        for file_id, texts in enumerate(files)
        for line_no, text in enumerate([HEADER, *texts], 1)
    ]
    return table(spark, "landing_files", file_rows), table(
        spark, "landing_lines", line_rows
    )


def test_classifies_lines_with_nulls_blanks_and_duplicates(spark):
    stored = [
        flight(),
        flight(load_id=2),
        flight(icao24=None),
        flight(icao24=""),
        flight(icao24="timeless"),
    ]
    nullable_firstseen = F.expr("if(icao24 = 'timeless', NULL, firstseen)")
    flights_df = table(spark, "flights", stored).withColumn(
        "firstseen", nullable_firstseen
    )
    duplicates = [
        line(),
        line(),
        line(altitude_1="-0"),
        line(icao24="NULL"),
        line(icao24=""),
    ]
    changed = [line(icao24="A00001"), line(callsign="NULL"), line(callsign="")]
    missing_key = [line(icao24="NULL", number="other"), line(icao24="", number="other")]
    new = [
        *missing_key,
        line(icao24="timeless"),
        *[line(firstseen=NOON + timedelta(days=1))] * 2,
    ]
    # These lines are intentionally malformed.
    invalid = [None, "", line(firstseen="never")]
    landing_tables = uploads(spark, duplicates, changed, new, invalid, [])
    expected = [(0, 5, 0, 0), (1, 0, 3, 0), (2, 0, 0, 5), (3, 0, 0, 0), (4, 0, 0, 0)]
    assert (
        to_sorted_tuples(repeats.landing_overlap(*landing_tables, flights_df))
        == expected
    )
    expected_all_new = [(file_id, 0, 0, sum(counts)) for file_id, *counts in expected]
    assert (
        to_sorted_tuples(
            repeats.landing_overlap(*landing_tables, table(spark, "flights", []))
        )
        == expected_all_new
    )


def test_comparison_skips_other_aircraft_in_same_second_and_lines_with_new_dates(
    spark, monkeypatch
):
    materialized = []
    compared = []
    original_look_up = repeats.look_up
    monkeypatch.setattr(
        repeats,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    monkeypatch.setattr(
        repeats,
        "look_up",
        lambda df, *args: compared.append(df) or original_look_up(df, *args),
    )
    flights_df = table(
        spark, "flights", [flight(), *(flight(icao24=f"b{i}") for i in range(20))]
    )
    landing_tables = uploads(
        spark, [line(firstseen=NOON + timedelta(days=days)) for days in range(10)]
    )
    assert to_sorted_tuples(repeats.landing_overlap(*landing_tables, flights_df)) == [
        (0, 1, 0, 9)
    ]
    assert (materialized[-1].count(), compared[-1].count()) == (1, 1)

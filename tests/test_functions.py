"""Tests for the field parsing, time and geo column functions."""

import csv
import io
import math
from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from airledger.functions import fields, geo, times
from tests.making import make_dataframe


def apply(spark, func, values):
    """Apply a column function to the values and return the results in input order."""
    df = make_dataframe(spark, "value", [(value,) for value in values])
    return df.select(func(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, func, cases: dict):
    assert dict(zip(cases, apply(spark, func, cases))) == cases


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, records, lines = Random(0), [], []
    for _ in range(2000):
        record = [
            "".join(rng.choices('ab,"\\ é$', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        records.append(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert apply(spark, fields.split_fields, lines) == records


def test_split_fields_handles_long_fields_and_unclosed_quotes(spark):
    cases = {
        "": [""],
        '"a,b': ['"a', "b"],
        'a"b,c': ['a"b', "c"],
        '"' + 'x""' * 50_000 + '",y': ['x"' * 50_000, "y"],
    }
    assert_maps(spark, fields.split_fields, cases)


def test_strips_only_one_trailing_carriage_return(spark):
    assert_maps(
        spark,
        fields.without_line_end,
        {"a\r": "a", "a\r\r": "a\r", "a\rb": "a\rb", "\r": "", "": ""},
    )


def test_marker_to_null_converts_markers_and_preserves_empty_strings(spark):
    assert_maps(
        spark,
        fields.marker_to_null,
        {"": "", "\\N": None, "NULL": None, "null": "null", " NULL": " NULL"},
    )


def test_parse_timestamp_drops_offsets_and_rejects_invalid_input(spark):
    cases = {
        "2019-01-02 23:30:00+05:00": datetime(2019, 1, 2, 23, 30),
        "2019-01-01 23:30:00.999": datetime(2019, 1, 1, 23, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "",
        "2019-01-01",
        "2019-02-30 00:00:00",
        "2019-01-01T00:00:00",
        "0000-01-01 00:00:00",
        None,
    ]
    assert_maps(spark, fields.parse_timestamp, cases | dict.fromkeys(invalid))


def test_parse_day_reads_first_ten_characters(spark):
    cases = {
        "2024-02-29 00:00:00+00:00": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024": None,
    }
    assert_maps(spark, fields.parse_day, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_blank_to_double_accepts_only_finite_decimals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "12abc",
        "1f",
        "9" * 6000 + "x",
        None,
    ]
    assert_maps(
        spark,
        fields.blank_to_double,
        {"1e3": 1000.0, " -.5 ": -0.5, "+7.": 7.0} | dict.fromkeys(invalid),
    )


def test_time_arithmetic_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert_maps(spark, times.epoch_seconds, {dst_gap_time: 1710037800})
    assert_maps(
        spark,
        times.from_epoch_seconds,
        {1710037800: dst_gap_time, -1: datetime(1969, 12, 31, 23, 59, 59)},
    )
    assert_maps(
        spark,
        times.whole_second,
        {dst_gap_time + timedelta(seconds=0.999999): dst_gap_time},
    )
    assert_maps(spark, times.time_text, {dst_gap_time: "2024-03-10 02:30:00"})
    assert_maps(spark, times.week_of, {dst_gap_time: date(2024, 3, 4)})
    assert_maps(
        spark,
        lambda ts: times.add_seconds(ts, 3600),
        {dst_gap_time - timedelta(hours=1): dst_gap_time},
    )


def test_resolve_as_of_returns_utc_truncated_to_seconds():
    eastern = timezone(timedelta(hours=-5))
    assert times.resolve_as_of(datetime(2024, 1, 1, 7, 0, 0, 999, eastern)) == datetime(
        2024, 1, 1, 12
    )
    assert times.resolve_as_of().microsecond == 0


def test_great_circle_handles_antimeridian_and_antipodal_points(spark):
    df = make_dataframe(
        spark,
        "a b c d",
        [(0.0, 179.5, 0.0, -179.5), (30.0, 10.0, -30.0, -170.0), (5.0, 5.0, 5.0, 5.0)],
    )
    distances = [
        km for (km,) in df.select(geo.great_circle_km(("a", "b"), ("c", "d"))).collect()
    ]
    assert distances == pytest.approx(
        [math.radians(degrees) * geo.EARTH_RADIUS_KM for degrees in (1, 180, 0)]
    )

"""Tests for movement counts and shuffle behavior in the airport peak hour report."""

import re
from datetime import timedelta

from pyspark.sql import functions as F

from airledger.functions.times import DAY
from airledger.reports.traffic import airports
from tests.comparing import to_sorted_tuples
from tests.making import NOON, flight, table

ARRIVAL_TIME = flight()["lastseen"]


def test_counts_duplicate_and_simultaneous_movements_and_skips_incomplete_ones(spark):
    departure_times = [
        NOON + timedelta(seconds=seconds) for seconds in (0, 0, 3599, 3600, 3600, 9000)
    ]
    rows = [
        flight(origin="kjfk", destination=None, firstseen=time)
        for time in departure_times
    ]
    rows += [
        flight(origin=""),
        flight(origin=None, destination="klax"),
        flight(number="timeless", destination=""),
    ]
    nullable_firstseen = F.expr("if(number = 'timeless', NULL, firstseen)")
    flights = table(spark, "flights", rows).withColumn("firstseen", nullable_firstseen)
    assert to_sorted_tuples(airports.airport_peak_hour(flights)) == [
        ("KJFK", 6, 3, NOON),
        ("KLAX", 2, 2, ARRIVAL_TIME),
    ]
    assert airports.airport_peak_hour(table(spark, "flights", [])).isEmpty()


def test_movements_are_shuffled_once_without_sort_key(spark, capsys):
    airports.airport_peak_hour(table(spark, "flights", [flight(), flight()])).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert len(exchange_inputs) == 2
    assert re.findall(r"(\w+)#", exchange_inputs[0]) == ["airport", "time", "_slice"]


def test_movement_partitions_are_not_coalesced(spark, configure, capsys):
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 13)
    airports.airport_peak_hour(table(spark, "flights", [flight(), flight()])).explain()
    assert "13), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_heavily_duplicated_movements_are_pre_aggregated(spark, monkeypatch):
    captured_dfs, look_ahead = [], airports.look_ahead
    monkeypatch.setattr(
        airports,
        "look_ahead",
        lambda df, *args: captured_dfs.append(df) or look_ahead(df, *args),
    )
    midnight = NOON - timedelta(hours=12)
    before_midnight = midnight - timedelta(minutes=1)
    duplicates_df = table(
        spark, "flights", [flight(firstseen=midnight, destination="")]
    ).crossJoin(spark.range(2 * DAY))
    flights = duplicates_df.drop("id").union(
        table(spark, "flights", [flight(firstseen=before_midnight), flight()])
    )
    expected = [
        ("KJFK", 2 * DAY + 2, 2 * DAY + 1, before_midnight),
        ("KLAX", 2, 2, ARRIVAL_TIME),
    ]
    assert to_sorted_tuples(airports.airport_peak_hour(flights)) == expected
    assert captured_dfs[-1].count() == 5

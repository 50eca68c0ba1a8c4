"""Tests that the models outperform simple baselines on holdout flights without target leakage."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.crosscheck import render_duckdb_sql
from airledger.models import HOLDOUT_START_DATE
from airledger.models.anomalies import flight_anomaly_scores
from airledger.models.destination import destination_model
from airledger.models.duration import flight_duration_model
from airledger.models.forecast import arrivals_forecast
from airledger.models.usage import aircraft_usage_clusters
from airledger.sources.tables import read_table
from tests.comparing import run_sql, parallel_map, get_test_data_dir, to_sorted_tuples
from tests.making import NOON, flight, table

HOLDOUT_TIMESTAMP = datetime(2024, 3, 20)
MODELS = [
    flight_duration_model,
    destination_model,
    arrivals_forecast,
    aircraft_usage_clusters,
    flight_anomaly_scores,
]


@pytest.fixture(scope="module")
def flights(spark):
    return read_table(spark, get_test_data_dir("sf0.01"), "flights")


def select(query):
    """Run a DuckDB query against the sf0.01 flights, exposed as the ``compared`` CTE."""
    sql = f"WITH compared AS ({render_duckdb_sql('compared_flights')}) {query}"
    return to_sorted_tuples(run_sql(sql, get_test_data_dir("sf0.01")))


def modify_holdout_rows(flights, **overrides):
    is_holdout = F.col("firstseen") >= HOLDOUT_START_DATE
    columns = {
        name: F.when(is_holdout, F.expr(sql)).otherwise(F.col(name))
        for name, sql in overrides.items()
    }
    return flights.withColumns(columns)


def test_duration_model_outperforms_median_baseline(flights):
    from_clause = "FROM compared WHERE '' NOT IN (transponder, origin, destination) AND seconds BETWEEN 1 AND 86400"
    ((median,),) = select(
        f"SELECT median(seconds) {from_clause} AND firstseen < '{HOLDOUT_START_DATE}'"
    )
    keys = "transponder, firstseen, lastseen, origin, destination, seconds"
    predictions = to_sorted_tuples(flight_duration_model(flights))
    holdout_rows = select(
        f"SELECT DISTINCT {keys} {from_clause} AND firstseen >= '{HOLDOUT_START_DATE}'"
    )
    assert [row[:-1] for row in predictions] == holdout_rows
    actual, predicted = np.array([row[-2:] for row in predictions]).T
    assert np.abs(actual - predicted).mean() < 0.25 * np.abs(actual - median).mean()


def test_duration_model_does_not_leak_arrival_time(spark):
    training = [
        flight(),
        flight(latitude_2=38.0, longitude_2=-90.0, lastseen=NOON + timedelta(hours=2)),
    ]
    holdout = [
        flight(
            firstseen=HOLDOUT_TIMESTAMP,
            lastseen=HOLDOUT_TIMESTAMP + timedelta(hours=hours),
            load_id=hours,
        )
        for hours in (1, 20)
    ]
    first, second = (
        row[-1]
        for row in to_sorted_tuples(
            flight_duration_model(table(spark, "flights", training + holdout))
        )
    )
    assert first == second == pytest.approx(6 * 3600, rel=0.05)


def test_destination_model_outperforms_mode_baseline_without_leakage(flights):
    from_clause = "FROM compared WHERE transponder <> '' AND origin <> ''"
    training_clause = (
        f"{from_clause} AND destination <> '' AND firstseen < '{HOLDOUT_START_DATE}'"
    )
    modes = dict(
        select(
            f"SELECT origin, mode(destination) {training_clause} GROUP BY ROLLUP (origin)"
        )
    )
    labels_sql = f"SELECT transponder, firstseen, origin, min(nullif(destination, '')) {from_clause}"
    masked_df = modify_holdout_rows(
        flights, destination="'NONE'", lastseen="firstseen", latitude_2="NULL"
    )
    predictions, masked_predictions = parallel_map(
        lambda df: to_sorted_tuples(destination_model(df)), [flights, masked_df]
    )

    assert [row[:-1] for row in predictions] == select(
        f"{labels_sql} AND firstseen >= '{HOLDOUT_START_DATE}' GROUP BY ALL"
    )
    assert [row[-1] for row in predictions] == [row[-1] for row in masked_predictions]
    num_correct = sum(actual == predicted for *_, actual, predicted in predictions)
    assert num_correct > 1.2 * sum(
        actual == modes.get(origin, modes[None])
        for _, _, origin, actual, _ in predictions
    )


@pytest.mark.parametrize("trained", [True, False])
def test_unseen_flights_get_predictions_unless_training_set_is_empty(spark, trained):
    times = {
        "firstseen": HOLDOUT_TIMESTAMP,
        "lastseen": HOLDOUT_TIMESTAMP + timedelta(hours=1),
    }
    unseen = flight(
        icao24="new",
        callsign=None,
        typecode=None,
        origin="NEW",
        latitude_1=None,
        **times,
    )
    df = table(spark, "flights", [unseen, flight()] if trained else [unseen])
    predictions = parallel_map(
        lambda model: to_sorted_tuples(model(df))[0][-1],
        [flight_duration_model, destination_model],
    )
    assert predictions == (
        [pytest.approx(6 * 3600), "KLAX"] if trained else [None, None]
    )


def test_forecast_outperforms_seasonal_naive_baseline_without_leakage(flights):
    daily_counts = select(
        "SELECT destination, day, count(*) FROM compared WHERE destination <> '' GROUP BY ALL"
    )
    arrivals = Counter({(airport, day): n for airport, day, n in daily_counts})
    train_df = flights.filter(F.col("day") < HOLDOUT_START_DATE)
    forecast, train_only_forecast = parallel_map(
        lambda df: to_sorted_tuples(arrivals_forecast(df)), [flights, train_df]
    )

    airports = sorted(
        {airport for airport, day in arrivals if day < HOLDOUT_START_DATE}
    )
    days = [HOLDOUT_START_DATE + timedelta(days=offset) for offset in range(14)]
    assert [row[:3] for row in forecast] == [
        (airport, day, arrivals[airport, day]) for airport in airports for day in days
    ]
    assert [row[-1] for row in forecast] == [row[-1] for row in train_only_forecast]

    def get_baseline_date(day: date) -> date:
        return day - timedelta(weeks=1 + (day - HOLDOUT_START_DATE).days // 7)

    naive_error = sum(
        abs(actual - arrivals[airport, get_baseline_date(day)])
        for airport, day, actual, _ in forecast
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in forecast)
        < 0.85 * naive_error
    )


def test_forecast_preserves_weekly_seasonality_of_busy_airports(spark):
    days = spark.range(1, 36).select(
        F.date_sub(F.lit(HOLDOUT_START_DATE), F.col("id").cast("int")).alias("day")
    )
    volumes = "stack(2, 'CITY', 2000, 'ISLE', if(dayofweek(day) = 2, 3000, 1000)) AS (destination, n)"
    flights = days.selectExpr("day", volumes).select(
        "*", F.explode(F.sequence(F.lit(1), "n"))
    )
    monday_forecast = to_sorted_tuples(
        arrivals_forecast(flights, days=1).select("airport", "forecast")
    )
    assert monday_forecast == [
        ("CITY", pytest.approx(2000, rel=0.03)),
        ("ISLE", pytest.approx(3000, rel=0.03)),
    ]


def test_usage_clusters_converge_with_low_inertia(flights):
    rows = to_sorted_tuples(aircraft_usage_clusters(flights))
    expected_usage = select("""
        SELECT transponder, count(*), avg(seconds), count(*) / count(DISTINCT day)
        FROM compared WHERE transponder <> '' AND seconds BETWEEN 1 AND 86400 GROUP BY ALL
    """)
    assert [row[:-1] for row in rows] == [pytest.approx(row) for row in expected_usage]
    log_features = np.log([row[1:-1] for row in rows])
    clusters = np.array([row[-1] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    identical_usage = [flight(icao24="a"), flight(icao24="b")]
    fleets = [
        identical_usage,
        [*identical_usage, flight(icao24="c", lastseen=NOON + timedelta(hours=1))],
    ]
    results = parallel_map(
        lambda rows: to_sorted_tuples(
            aircraft_usage_clusters(table(spark, "flights", rows))
        ),
        fleets,
    )
    assert [[row[-1] for row in rows] for rows in results] == [[0, 0], [1, 1, 0]]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = Random(0)

    def make_flight(**overrides):
        return (
            flight(lastseen=NOON + timedelta(seconds=int(rng.gauss(21_600, 600))))
            | overrides
        )

    short_haul = {
        "destination": "KBOS",
        "lastseen": NOON + timedelta(minutes=30),
        "latitude_2": 42.36,
        "longitude_2": -71.0,
    }
    anomalies = {
        "duration_for_route": make_flight(
            callsign="SLOW", lastseen=NOON + timedelta(hours=10)
        ),
        "distance_for_route": make_flight(callsign="ASTRAY", longitude_2=-95.0),
        "duration_for_aircraft": make_flight(callsign="HOP", **short_haul),
    }
    rows = [
        *(make_flight() for _ in range(60)),
        *(make_flight(icao24="b", **short_haul) for _ in range(20)),
        *anomalies.values(),
    ]
    scores = flight_anomaly_scores(table(spark, "flights", rows))
    assert scores.count() == len(rows)
    assert dict(
        to_sorted_tuples(scores.filter("score > 3").select("reason", "callsign"))
    ) == {reason: row["callsign"] for reason, row in anomalies.items()}


def test_anomaly_scores_fall_back_to_global_statistics_without_peer_group(
    spark, flights
):
    unseen_keys = {
        "icao24": "new",
        "typecode": "NEW",
        "origin": "NEW1",
        "destination": "NEW2",
    }
    outlier_df = table(
        spark, "flights", [flight(lastseen=NOON + timedelta(days=9), **unseen_keys)]
    )
    scores = flight_anomaly_scores(flights.unionByName(outlier_df))
    rows = to_sorted_tuples(
        scores.select(
            "transponder",
            "score",
            "reason",
            "duration_for_route",
            "duration_for_aircraft",
        )
    )
    ((_, score, reason, *_),) = (row for row in rows if row[0] == "new")
    assert score > 3 and reason is not None
    assert all(None not in row[3:] for row in rows)


def test_forecast_accounts_for_days_with_zero_arrivals(spark):
    days = spark.range(1, 36).select(
        "id",
        F.date_sub(F.lit(HOLDOUT_START_DATE), F.col("id").cast("int")).alias("day"),
    )
    volumes = (
        "stack(2, 'CITY', 2000, 'FAIR', if(id = 35, 20000, 0)) AS (destination, n)"
    )
    flights = (
        days.selectExpr("day", volumes)
        .filter("n > 0")
        .select("*", F.explode(F.sequence(F.lit(1), "n")))
    )
    assert (
        dict(
            to_sorted_tuples(
                arrivals_forecast(flights, days=1).select("airport", "forecast")
            )
        )["FAIR"]
        < 200
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_return_finite_values_for_edge_cases_and_no_rows_for_empty_input(
    spark, awkward_tables, empty_tables, model
):
    folders = [awkward_tables, empty_tables]
    edge_case_result, empty_result = parallel_map(
        lambda folder: to_sorted_tuples(model(read_table(spark, folder, "flights"))),
        folders,
    )
    assert edge_case_result and not empty_result
    assert all(
        math.isfinite(value)
        for row in edge_case_result
        for value in row
        if isinstance(value, float)
    )

"""Daily arrivals forecast per airport.

The pooled estimate is the network's traffic for the weekday times the airport's share of it. Traffic is a median over
recent weeks, so it is robust to a missing day or a duplicate load. The share is weighted towards recent days. This is
blended with the airport's own weekday median, which gets more weight at busier airports, where it is less noisy.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import code, is_known
from airledger.models import HOLDOUT_START_DATE
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table

_SHARE_HALF_LIFE_DAYS = 21
_SHRINKAGE_DAILY_ARRIVALS = 120


def arrivals_forecast(
    flights: DataFrame,
    first_day: date = HOLDOUT_START_DATE,
    days: int = 14,
    recent_weeks: int = 5,
) -> DataFrame:
    """Return forecast and actual daily arrivals starting at ``first_day``, training on earlier days only.

    Medians are computed over the last ``recent_weeks`` of history, counting days without arrivals as 0.
    """
    arrivals = flights.filter(is_known("destination")).groupBy(
        code("destination").alias("airport"), "day"
    )
    arrivals = materialize(arrivals.agg(F.count("*").alias("actual")))
    forecast = _forecast(
        arrivals.filter(F.col("day") < first_day), first_day, days, recent_weeks
    )
    with_actuals = forecast.join(arrivals, ["airport", "day"], "left")
    return with_actuals.select(
        "airport", "day", F.zeroifnull("actual").alias("actual"), "forecast"
    )


def _forecast(
    history: DataFrame, first_day: date, days: int, recent_weeks: int
) -> DataFrame:
    min_day, max_day = (
        F.lit(day).cast("date")
        for day in history.select(F.min("day"), F.max("day")).first()
    )
    age_days = F.datediff(max_day, "day")
    weekday = F.dayofweek("day").alias("weekday")
    recent_days = F.sequence(
        F.greatest(min_day, F.date_sub(max_day, 7 * recent_weeks - 1)), max_day
    )
    date_spine = (
        history.select("airport")
        .distinct()
        .select("airport", F.explode(recent_days).alias("day"))
    )
    recent_arrivals = date_spine.join(history, ["airport", "day"], "left").fillna(
        {"actual": 0}
    )
    daily_totals = recent_arrivals.groupBy("day").agg(F.sum("actual").alias("total"))
    network_medians = daily_totals.groupBy(weekday).agg(
        F.median("total").alias("network")
    )
    airport_medians = recent_arrivals.groupBy("airport", weekday).agg(
        F.median("actual").alias("own")
    )

    weight = F.sum(
        F.col("actual") * F.pow(0.5, age_days / _SHARE_HALF_LIFE_DAYS)
    ).alias("weight")
    share = F.col("weight") / history.agg(weight).scalar()
    horizon = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days=days - 1)))
    pooled = F.col("share") * F.zeroifnull("network")
    blend_weight = pooled / (pooled + _SHRINKAGE_DAILY_ARRIVALS)
    return (
        history.groupBy("airport")
        .agg(weight)
        .select("airport", share.alias("share"), F.explode(horizon).alias("day"))
        .select("*", weekday)
        .join(network_medians, "weekday", "left")
        .join(airport_medians, ["airport", "weekday"], "left")
        .select(
            "airport",
            "day",
            _poisson_median(
                blend_weight * F.zeroifnull("own") + (1 - blend_weight) * pooled
            ).alias("forecast"),
        )
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which minimises expected absolute error. Low means give 0, not a fraction."""
    return (
        F.when(mean > 0.5, F.floor(mean + 1 / 3 - 0.02 / mean))
        .otherwise(0)
        .cast("double")
    )


def run_arrivals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of arrivals from the flights table in ``data_dir``."""
    return arrivals_forecast(read_table(spark, data_dir, "flights"))

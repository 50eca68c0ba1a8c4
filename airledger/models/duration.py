"""Flight duration regression model.

A linear regression predicts duration from distance. The prediction is then scaled by a per-aircraft-type factor for
speed and a per-route factor for residual effects such as winds and detours. Factors with few samples shrink towards 1.
"""

import math
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import (
    code,
    code_or_blank,
    duration,
    has_plausible_duration,
    has_route,
    is_known,
    transponder,
)
from airledger.functions.geo import track_km
from airledger.models import HOLDOUT_START_DATE
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table

_ROUTE_KEY = ["origin", "destination"]
_FACTOR_KEYS = (["typecode"], _ROUTE_KEY)
_SHRINKAGE_FLIGHT_COUNT = 3
_OUTLIER_RATIO = 2.0
_MIN_DURATION_SECONDS = 60.0
_BIN_RATIO = 1.05


@dataclass(frozen=True)
class _Line:
    base_seconds: float
    seconds_per_km: float
    typical_km: float

    @classmethod
    def fit(cls, bins: DataFrame) -> "_Line | None":
        """Fit by least squares. The slope is 0 if distances don't vary; return None if there are no flights."""
        moments = (
            "seconds",
            "km",
            "km * km",
            "km * seconds",
            "if(km IS NULL, NULL, seconds)",
            "log1p(km)",
        )
        overall_seconds, km, km_squared, km_seconds, seconds, log_km = bins.select(
            *map(_weighted_mean, moments)
        ).first()
        if km is None:
            return None if overall_seconds is None else cls(overall_seconds, 0.0, 0.0)
        variance = km_squared - km * km
        slope = (
            max((km_seconds - km * seconds) / variance, 0.0) if variance > 1 else 0.0
        )
        return cls(
            max(seconds - slope * km, _MIN_DURATION_SECONDS), slope, math.expm1(log_km)
        )

    def seconds_for(self, km: Column) -> Column:
        return self.base_seconds + self.seconds_per_km * km


@dataclass(frozen=True)
class DurationModel:
    """A fitted model: the regression line, the mean distance per route, and the log adjustment factors by key."""

    line: _Line | None
    route_km: DataFrame
    factors: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DurationModel":
        """Train on the output of :func:`features`. The regression is fitted once, then refitted without outliers."""
        bins = materialize(_aggregate_into_bins(train_df))
        bidirectional = bins.selectExpr(
            "stack(2, origin, destination, destination, origin)", "km", "n"
        )
        route_km = (
            bidirectional.toDF(*_ROUTE_KEY, "km", "n")
            .groupBy(_ROUTE_KEY)
            .agg(_weighted_mean("km").alias("route_km"))
        )
        model = cls(_Line.fit(bins), materialize(route_km))
        if model.line is None:
            return model
        is_inlier = (F.col("seconds") / model.line.seconds_for(F.col("km"))).between(
            1 / _OUTLIER_RATIO, _OUTLIER_RATIO
        )
        model = replace(model, line=_Line.fit(bins.filter(is_inlier)) or model.line)
        for key in _FACTOR_KEYS:
            ratio = F.col("seconds") / F.col("predicted_seconds")
            clipped_log_ratio = F.log(
                F.greatest(
                    F.least(ratio, F.lit(_OUTLIER_RATIO)), F.lit(1 / _OUTLIER_RATIO)
                )
            )
            log_factor = F.sum(F.col("n") * clipped_log_ratio) / (
                F.sum("n") + _SHRINKAGE_FLIGHT_COUNT
            )
            factor_df = (
                model.predict(bins).groupBy(key).agg(log_factor.alias("log_factor"))
            )
            model = replace(model, factors=(*model.factors, materialize(factor_df)))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``. Missing distances fall back to the route mean, then to a typical distance."""
        if self.line is None:
            return df.withColumn("predicted_seconds", F.lit(None).cast("double"))
        output_columns = [*df.columns, "predicted_seconds"]
        km = F.coalesce("km", "route_km", F.lit(self.line.typical_km))
        df = df.join(self.route_km, _ROUTE_KEY, "left").withColumn(
            "predicted_seconds", self.line.seconds_for(km)
        )
        for key, factor_df in zip(_FACTOR_KEYS, self.factors):
            adjusted = F.col("predicted_seconds") * F.exp(F.zeroifnull("log_factor"))
            df = (
                df.join(factor_df, key, "left")
                .withColumn("predicted_seconds", adjusted)
                .drop("log_factor")
            )
        return df.select(output_columns)


def _aggregate_into_bins(train_df: DataFrame) -> DataFrame:
    """Aggregate flights by type and route into 5% distance and duration bins, so the input is scanned only once."""
    bin_indices = (
        F.floor(F.log(_BIN_RATIO, F.col(name) + 1)) for name in ("km", "seconds")
    )
    bins = train_df.groupBy("typecode", *_ROUTE_KEY, *bin_indices).agg(
        F.count("*").alias("n"),
        F.avg("km").alias("km"),
        F.avg("seconds").alias("seconds"),
    )
    return bins.select("typecode", *_ROUTE_KEY, "n", "km", "seconds")


def _weighted_mean(value: str) -> Column:
    """Return the mean weighted by each bin's flight count, ignoring nulls."""
    return F.expr(f"sum(n * ({value})) / sum(if(({value}) IS NULL, NULL, n))")


def features(flights: DataFrame) -> DataFrame:
    """Extract model features for flights with a known aircraft, a known route and a plausible duration."""
    return flights.filter(
        is_known("icao24") & has_route() & has_plausible_duration()
    ).select(
        transponder(),
        "firstseen",
        "lastseen",
        *map(code, _ROUTE_KEY),
        code_or_blank("typecode"),
        track_km(),
        duration(),
    )


def flight_duration_model(
    flights: DataFrame, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on flights starting before ``held_out_from`` and return actual and predicted durations for the rest."""
    features_df = features(flights)
    model = DurationModel.fit(features_df.filter(F.col("firstseen") < held_out_from))
    return (
        model.predict(features_df.filter(F.col("firstseen") >= held_out_from))
        .groupBy(
            "transponder",
            "firstseen",
            "lastseen",
            *_ROUTE_KEY,
            F.col("seconds").alias("actual_seconds"),
        )
        .agg(F.avg("predicted_seconds").alias("predicted_seconds"))
    )


def run_flight_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply the model on the flights table in ``data_dir``."""
    return flight_duration_model(read_table(spark, data_dir, "flights"))

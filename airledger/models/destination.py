"""Predict the destination of a departing flight, for tracks that are lost before landing.

For each feature, such as a callsign and origin pair, the model stores the most frequent destination and its smoothed
probability. A prediction uses the flight's most reliable feature. Coarser features cover unseen aircraft and airports.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import callsign, code, is_known, operator, transponder
from airledger.models import HOLDOUT_START_DATE
from airledger.operators.joins import salted_join
from airledger.operators.summary import standing
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table

# Each feature's columns and its smoothing pseudocount, added as misses to avoid overfitting to small samples.
_FEATURE_GROUPS = {
    ("callsign", "origin"): 0.1,
    ("transponder", "origin"): 1.0,
    ("operator", "origin"): 3.0,
    ("origin",): 5.0,
    ("transponder",): 20.0,
}
_DEPARTURE_KEY = ["transponder", "firstseen", "origin"]


@dataclass(frozen=True)
class DestinationModel:
    """A lookup of ``guess``, ``reliability`` and ``uses`` per feature, with the most frequent destination as fallback."""

    clues: DataFrame
    commonest: str | None

    @classmethod
    def fit(cls, training: DataFrame) -> "DestinationModel":
        """Fit the model on rows from :func:`features` that have a destination."""
        feature_stats = (
            training.select(_explode_features(), "destination")
            .filter("clue IS NOT NULL")
            .groupBy("clue", "doubt", "destination")
            .agg(F.count("*").alias("n"))
            .groupBy("clue", "doubt")
            .agg(
                F.min(standing("n", "destination"))["code"].alias("guess"),
                (F.max("n") / (F.sum("n") + F.col("doubt"))).alias("reliability"),
                F.sum("n").alias("uses"),
            )
        )
        most_frequent = (
            training.groupBy("destination")
            .count()
            .orderBy(standing("count", "destination"))
            .first()
        )
        return cls(
            materialize(feature_stats.drop("doubt")),
            most_frequent["destination"] if most_frequent else None,
        )

    def predict(self, departures: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per departure, with the given aggregates and ``predicted_destination``."""
        # Ignore an aircraft's most frequent destination when it is departing from that airport.
        is_usable = F.col("guess").isNotNull() & (
            (F.col("guess") != F.col("origin")) | F.col("knows_origin")
        )
        best_prediction = F.max(F.when(is_usable, F.struct("reliability", "guess")))[
            "guess"
        ]
        exploded = departures.select("*", _explode_features()).filter(
            "clue IS NOT NULL"
        )
        return (
            salted_join(exploded, self.clues, ["clue"], "uses", "left")
            .groupBy(_DEPARTURE_KEY)
            .agg(
                *aggregates,
                F.coalesce(best_prediction, F.lit(self.commonest)).alias(
                    "predicted_destination"
                )
            )
        )


def _explode_features() -> Column:
    """Explode into one row per feature group. The join key, ``clue``, is null if the group's first column is blank."""

    def build_feature(
        index: int, columns: tuple[str, ...], pseudocount: float
    ) -> Column:
        feature_key = F.concat_ws("|", F.lit(index), F.length(columns[0]), *columns)
        return F.struct(
            F.when(is_known(columns[0]), feature_key).alias("clue"),
            F.lit(pseudocount).alias("doubt"),
            F.lit("origin" in columns).alias("knows_origin"),
        )

    return F.inline(
        F.array(
            *(
                build_feature(index, *entry)
                for index, entry in enumerate(_FEATURE_GROUPS.items())
            )
        )
    )


def features(flights: DataFrame) -> DataFrame:
    """Select the departure-time features and nullable destination of flights with a known aircraft and origin."""
    destination = F.when(is_known("destination"), code("destination")).alias(
        "destination"
    )
    departures = flights.filter(is_known("icao24") & is_known("origin"))
    return departures.select(
        transponder(), "firstseen", code("origin"), callsign(), operator(), destination
    )


def destination_model(
    flights: DataFrame, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on flights starting before ``held_out_from`` and predict the rest, including those with no destination."""
    departures = features(flights)
    model = DestinationModel.fit(
        departures.filter(F.col("firstseen") < held_out_from).filter(
            "destination IS NOT NULL"
        )
    )
    holdout = departures.filter(F.col("firstseen") >= held_out_from)
    return model.predict(holdout, F.min("destination").alias("actual_destination"))


def run_destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply the model on the flights table in ``data_dir``."""
    return destination_model(read_table(spark, data_dir, "flights"))

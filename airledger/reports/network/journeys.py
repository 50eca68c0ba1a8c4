"""Airport reachability via connecting flights."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import code, has_positive_duration, has_route
from airledger.functions.times import MINUTE, add_seconds
from airledger.sources.scratch import Scratch, materialize
from airledger.sources.tables import read_table

CONNECTION_SECONDS = 45 * MINUTE


def earliest_arrival(flights: DataFrame, source: str | None = None) -> DataFrame:
    """Compute the earliest arrival and minimum number of flights to each airport reachable from ``source``.

    ``source`` defaults to the busiest origin. Iteration k finds the earliest arrivals using at most k flights, and
    the loop stops when none improves. An airport's minimum flight count is therefore the iteration that first
    reaches it. A flight that lands after the best known arrival at its destination can never improve the result.
    Pruning those flights after iterations 2, 4, 8 and so on reduces the data that later iterations scan.
    """
    legs = (
        flights.filter(has_route() & has_positive_duration())
        .select(
            code("origin"),
            code("destination").alias("airport"),
            "firstseen",
            "lastseen",
        )
        .filter("origin != airport")
    )
    source = F.upper(F.lit(source or _find_busiest_origin(legs)).cast("string"))
    legs = legs.filter(F.col("airport") != source)
    candidates = legs.filter(F.col("origin") == source).selectExpr(
        "airport", "lastseen AS offer"
    )
    reached = candidates.selectExpr(
        "airport", "offer AS arrival", "0 AS fewest_flights"
    ).limit(0)

    with Scratch(flights.sparkSession) as scratch:
        for iteration in count(1):
            best_arrivals = reached.unionByName(
                candidates, allowMissingColumns=True
            ).groupBy("airport")
            best_arrivals, metrics = scratch.save_and_measure(
                best_arrivals.agg(
                    F.expr("least(min(arrival), min(offer)) AS arrival"),
                    F.expr(
                        f"coalesce(min(fewest_flights), {iteration}) AS fewest_flights"
                    ),
                    F.expr(
                        "min(arrival) IS NULL OR min(offer) < min(arrival) AS improved"
                    ),
                ),
                improved=F.count_if("improved"),
            )
            reached = best_arrivals.drop("improved")
            if not metrics["improved"]:
                break
            if iteration > 1 and iteration.bit_count() == 1:
                remaining_legs = legs.join(reached, "airport", "left").filter(
                    "arrival IS NULL OR lastseen < arrival"
                )
                legs = scratch.save(remaining_legs.select(legs.columns))
            candidates = (
                legs.join(
                    best_arrivals.filter("improved").selectExpr(
                        "airport AS origin", "arrival"
                    ),
                    "origin",
                )
                .filter(
                    F.col("firstseen") >= add_seconds("arrival", CONNECTION_SECONDS)
                )
                .selectExpr("airport", "lastseen AS offer")
            )
        arrival = F.col("arrival").alias("earliest_arrival")
        return materialize(
            reached.select("airport", source.alias("source"), arrival, "fewest_flights")
        )


def _find_busiest_origin(legs: DataFrame) -> str | None:
    busiest = legs.groupBy("origin").count().orderBy(F.desc("count"), "origin").first()
    return busiest["origin"] if busiest else None


def run_earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earliest arrivals from the busiest origin for the flights in ``data_dir``."""
    return earliest_arrival(read_table(spark, data_dir, "flights"))

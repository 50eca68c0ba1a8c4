"""Route network topology. Flights are scanned once; all iterations run on the much smaller edge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.flights import code, has_route
from airledger.operators.communities import detect_communities
from airledger.operators.components import connected_components, strong_components
from airledger.operators.joins import look_up
from airledger.operators.pagerank import pagerank
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_table


def build_route_edges(flights: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` edges between distinct known airports, with the flight count as ``weight``."""
    return materialize(
        flights.filter(has_route())
        .groupBy(code("origin").alias("source"), code("destination").alias("target"))
        .agg(F.count("*").alias("weight"))
        .filter("source != target")
    )


def airport_pagerank(flights: DataFrame) -> DataFrame:
    """Compute each airport's arrival count and PageRank, with edges weighted by flight count.

    An airport ranks high if busy airports send much of their traffic to it. Flights that return to their origin
    (self-loops) are excluded.
    """
    edges = build_route_edges(flights)
    arrivals = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    ranked = pagerank(edges).join(arrivals, "node", "left")
    return ranked.select(
        F.col("node").alias("airport"),
        F.zeroifnull("arrivals").alias("arrivals"),
        "score",
    )


def airport_components(flights: DataFrame) -> DataFrame:
    """Assign each airport to its weakly and strongly connected components.

    Components are labelled with their smallest airport code. A small ``component`` is disconnected from the main
    network, and an airport that is alone in its ``strong_component`` has no round trip to any other airport.
    """
    edges = build_route_edges(flights)
    airports = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    scc_labels = strong_components(airports, edges).selectExpr(
        "node AS airport", "component AS strong_component"
    )
    # Strong components are already connected, so contract each to one node and traverse only the edges between them.
    for endpoint in ("source", "target"):
        edges = (
            edges.join(scc_labels.toDF(endpoint, "merged"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("merged", endpoint)
        )
    components = connected_components(
        scc_labels.withColumn("node", F.col("strong_component")), edges
    )
    components = _label_components(
        _label_components(components, "component", "component_size"),
        "strong_component",
        "strong_size",
    )
    return components.select(
        "airport", "component", "component_size", "strong_component", "strong_size"
    )


def airport_communities(flights: DataFrame) -> DataFrame:
    """Detect airport communities (regional markets with mostly internal flights) and report the overall modularity.

    Communities are labelled with their smallest airport code. Modularity is the fraction of flights within
    communities minus the fraction expected by chance.
    """
    communities = detect_communities(build_route_edges(flights)).withColumnRenamed(
        "node", "airport"
    )
    labelled = _label_components(communities, "community", "community_size")
    return labelled.select("airport", "community", "community_size", "modularity")


def _label_components(airports: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Label each group with its smallest airport code and add its size as ``size_col``."""
    labels = airports.groupBy(group_col).agg(
        F.min("airport").alias("name"), F.count("*").alias(size_col)
    )
    return (
        look_up(airports, labels, [group_col])
        .drop(group_col)
        .withColumnRenamed("name", group_col)
    )


def run_airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airport PageRank for the flights in ``data_dir``."""
    return airport_pagerank(read_table(spark, data_dir, "flights"))


def run_airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route network's connected components for the flights in ``data_dir``."""
    return airport_components(read_table(spark, data_dir, "flights"))


def run_airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airport communities for the flights in ``data_dir``."""
    return airport_communities(read_table(spark, data_dir, "flights"))

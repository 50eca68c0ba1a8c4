"""Label each connected component with its minimum row id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.components import connected_components
from airledger.operators.joins import look_up


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``.

    Edges are (``source``, ``target``) pairs and are treated as undirected.
    """
    labelled = connected_components(nodes, edges)
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return look_up(labelled, component_ids, ["component"]).drop("component")

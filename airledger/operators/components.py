"""Connected components using iterative joins. The algorithms run to convergence, so path length is unlimited.

Graphs are edge lists with ``source`` and ``target`` columns. Each iteration is checkpointed to shared storage, which
truncates the query plan and gives Spark accurate table sizes for choosing a join strategy.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.sources.scratch import Scratch, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` its weakly connected ``component``, identified by an arbitrary member.

    Each iteration contracts every node into the minimum node, under a random ordering, within two hops (Łącki,
    Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). The graph shrinks by a
    constant factor each time, so even a long chain needs few iterations, and later iterations are cheap.
    """
    with Scratch(edges.sparkSession) as scratch:
        levels = []
        while True:
            endpoints = F.least("source", "target").alias("source"), F.greatest(
                "source", "target"
            ).alias("target")
            edges = edges.filter("source != target").select(*endpoints).distinct()
            edges, metrics = scratch.save_and_measure(edges, edges=F.count("*"))
            if not metrics["edges"]:
                break
            min_label = _min_label_by_hash(salt=len(levels))
            bidirectional = edges.union(_reverse_edges(edges))
            one_hop = bidirectional.selectExpr(
                "target AS node", "explode(array(source, target)) AS label"
            )
            one_hop = scratch.save(one_hop.groupBy("node").agg(min_label))
            levels.append(
                scratch.save(
                    one_hop.union(_send_labels_to_targets(one_hop, bidirectional))
                    .groupBy("node")
                    .agg(min_label)
                )
            )
            edges = _with_labels(edges, levels[-1]).selectExpr(
                "source_label AS source", "target_label AS target"
            )

        # Resolving the last level first keeps all joins but the final ones small.
        labels = (
            reduce(lambda acc, level: _relabel(level, "label", acc), reversed(levels))
            if levels
            else None
        )
        return materialize(_as_components(nodes, labels))


def strong_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` its strongly connected ``component``, identified by an arbitrary member.

    Each node is labelled with its minimum ancestor and minimum descendant under a random ordering. If they match,
    that node identifies the component. Nodes that differ on either label can't share a component, so the edges
    between them are removed, and the next iteration processes all remaining subgraphs at once.
    """
    with Scratch(edges.sparkSession) as scratch:
        resolved = []
        while True:
            edges, metrics = scratch.save_and_measure(
                edges.select("source", "target"), edges=F.count("*")
            )
            if not metrics["edges"]:
                break
            labels = _propagate_min_labels(edges, scratch, salt=len(resolved))
            resolved.append(
                labels.filter("label.ancestor = label.heir").selectExpr(
                    "node", "label.heir AS label"
                )
            )
            unresolved = labels.filter("label.ancestor != label.heir")
            edges = _with_labels(edges, unresolved).filter(
                "source_label = target_label"
            )
        return materialize(
            _as_components(
                nodes, reduce(DataFrame.union, resolved) if resolved else None
            )
        )


def _propagate_min_labels(edges: DataFrame, scratch: Scratch, salt: int) -> DataFrame:
    """Find each node's minimum ``ancestor`` and descendant (``heir``) by propagating labels in both directions.

    Each label implies a path, which is added as a shortcut edge. The shortcuts span more hops with every iteration,
    so labels traverse a long chain in few iterations.
    """
    labels = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    labels = labels.selectExpr(
        "explode(array(true, false)) AS forward", "node", "node AS label"
    )
    min_label = _min_label_by_hash(salt)
    previous_label = F.max("previous").alias("previous")
    while True:
        paths = edges.union(
            labels.selectExpr("if(forward, label, node)", "if(forward, node, label)")
        )
        bidirectional = paths.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (forward, source, target)"
        )
        messages = _send_labels_to_targets(labels, bidirectional, "forward")
        messages = labels.withColumn("previous", F.col("label")).unionByName(
            messages, allowMissingColumns=True
        )
        labels, metrics = scratch.save_and_measure(
            messages.groupBy("forward", "node").agg(min_label, previous_label),
            changes=F.expr("count_if(label != previous)"),
        )
        if not metrics["changes"]:
            label_pair_expr = "struct(max(if(forward, label, NULL)) AS ancestor, max(if(forward, NULL, label)) AS heir) AS label"
            return scratch.save(labels.groupBy("node").agg(F.expr(label_pair_expr)))


def _min_label_by_hash(salt: int) -> Column:
    """Return the group's label with the lowest salted hash: pseudo-random, but deterministic across task retries."""
    return F.min(F.struct(F.xxhash64(F.lit(salt), "label"), "label"))["label"].alias(
        "label"
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("target AS source", "source AS target")


def _send_labels_to_targets(
    labels: DataFrame, edges: DataFrame, *group_cols: str
) -> DataFrame:
    """Return each edge's target as ``node``, with the ``label`` of its source."""
    source_labels = labels.selectExpr(*group_cols, "node AS source", "label")
    return edges.join(source_labels, [*group_cols, "source"]).selectExpr(
        *group_cols, "target AS node", "label"
    )


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return edges


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(
        labels.selectExpr(f"node AS {node_col}", "label AS found"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("found", node_col)).select(df.columns)


def _as_components(nodes: DataFrame, labels: DataFrame | None) -> DataFrame:
    singletons = nodes.withColumn("component", F.col("node"))
    return singletons if labels is None else _relabel(singletons, "component", labels)

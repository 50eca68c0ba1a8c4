"""Community detection on a weighted graph using iterative joins, with the same algorithm at every graph size.

Iterations alternate between two phases. One merges whole communities into the neighbour with the highest modularity
gain. The other moves individual nodes by the same criterion, which undoes poor merges. Only a random half may move
per iteration, since simultaneous moves can cancel out. A single search can end in a poor local optimum, so several
(12 by default) run in parallel in the same joins, and the best assignment from any search and iteration is returned.

Designed for graphs with far more edges than nodes, such as the airport network: edges are distributed across the
cluster, but all nodes of a community are processed in a single task.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.sources.scratch import Scratch, materialize

DEFAULT_NUM_SEARCHES = 12

# Early stopping: stop once this many iterations have improved the best modularity by at most this fraction.
_PATIENCE, _WORTH_GOING_ON = 4, 0.02
_ROUNDING_TOLERANCE = 1e-12


class _CommunityAssignment(NamedTuple):
    modularity: float
    members: DataFrame


def detect_communities(
    edges: DataFrame, num_searches: int = DEFAULT_NUM_SEARCHES
) -> DataFrame:
    """Assign a ``community`` to each ``node``, treating edges (``source``, ``target``, ``weight``) as undirected.

    Every row also includes the overall ``modularity``. Weights must be positive.
    """
    bidirectional = edges.unionByName(
        edges.selectExpr("target AS source", "source AS target", "weight")
    )
    with Scratch(edges.sparkSession) as scratch:
        edges = bidirectional.groupBy("source", "target").agg(
            F.sum("weight").alias("weight")
        )
        edges, metrics = scratch.save_and_measure(edges, ends=F.sum("weight"))
        degrees = edges.groupBy("source").agg(F.sum("weight").alias("degree"))
        search_id_expr = f"explode(sequence(1, {num_searches:d})) AS search"
        members = degrees.selectExpr(
            search_id_expr, "source AS node", "degree", "source AS community"
        )

        best_history: list[_CommunityAssignment] = []
        for iteration in count():
            scored = scratch.save(
                _sweep(edges, members, metrics["ends"] or 1, iteration)
            )
            best = max(
                [*best_history[-1:], _select_best_search(scored)],
                key=lambda assignment: assignment.modularity,
            )
            best_history.append(best)
            if _has_converged([assignment.modularity for assignment in best_history]):
                return materialize(
                    best.members.withColumn("modularity", F.lit(best.modularity))
                )
            members = scored.selectExpr(
                "search", "node", "degree", "moved AS community"
            )


def _has_converged(best_scores: list[float]) -> bool:
    """Check whether modularity has plateaued. A negative score can always improve, as merging all nodes scores 0."""
    if len(best_scores) <= _PATIENCE or best_scores[-1] < -_ROUNDING_TOLERANCE:
        return False
    return (
        best_scores[-1] - best_scores[-1 - _PATIENCE]
        <= _WORTH_GOING_ON * best_scores[-1] + _ROUNDING_TOLERANCE
    )


def _select_best_search(scored: DataFrame) -> _CommunityAssignment:
    search_scores = scored.groupBy("search").agg(F.sum("merit").alias("modularity"))
    search_id, modularity = search_scores.orderBy(
        F.round("modularity", 12).desc(), "search"
    ).first() or (0, 0.0)
    return _CommunityAssignment(
        round(modularity, 13) + 0.0,
        scored.filter(F.col("search") == search_id).select("node", "community"),
    )


def _sweep(
    edges: DataFrame, members: DataFrame, total_degree: float, iteration: int
) -> DataFrame:
    """Compute each node's contribution to the current modularity (``merit``) and its next community (``moved``).

    The ``unit`` of reassignment is a whole community in even iterations and a single node in odd ones.
    """
    is_merge_phase = iteration % 2 == 0
    members = members.withColumn(
        "volume", F.sum("degree").over(Window.partitionBy("search", "community"))
    )
    unit_col, size_col = (
        ("community", "volume") if is_merge_phase else ("node", "degree")
    )
    members = members.withColumns({"unit": F.col(unit_col), "size": F.col(size_col)})
    neighbours = members.selectExpr(
        "search", "node AS target", "community AS other", "volume AS other_volume"
    )
    gain_expr = f"tie - size / {total_degree} * other_volume"
    unit_stats = (
        edges.join(neighbours, "target")
        .join(members.withColumnRenamed("node", "source"), ["search", "source"])
        .groupBy("search", "unit", "size", "community", "other", "other_volume")
        .agg(
            F.sum("weight").alias("tie"),
            F.expr("sum(if(source = target, weight, 0)) AS loops"),
        )
        .groupBy("search", "unit")
        .agg(
            F.expr("sum(if(other = community, tie, 0)) AS inside"),
            F.sum("loops").alias("loops"),
            F.expr(
                f"max(if(other != community, struct({gain_expr} AS pull, other), NULL)) AS offer"
            ),
        )
    )

    def is_sampled(col_name: str) -> Column:
        return F.xxhash64(F.lit(iteration), "search", col_name) > 0

    removal_cost = (
        F.lit(0)
        if is_merge_phase
        else F.expr(f"inside - loops - size / {total_degree} * (volume - size)")
    )
    should_move = is_sampled("unit") & (
        (F.col("offer.pull") - removal_cost) / total_degree > _ROUNDING_TOLERANCE
    )
    if is_merge_phase:
        should_move &= ~is_sampled("offer.other")
    return members.join(unit_stats, ["search", "unit"]).select(
        "search",
        "node",
        "degree",
        "community",
        F.expr(
            f"(inside / size - volume / {total_degree}) * degree / {total_degree}"
        ).alias("merit"),
        F.when(should_move, F.col("offer.other"))
        .otherwise(F.col("community"))
        .alias("moved"),
    )

"""Weighted PageRank, implemented with iterative joins.

When dangling nodes distribute their score uniformly, PageRank is proportional to the solution of
``score = 1 + damping * (incoming contributions)``, which needs no global sum per iteration. Each iteration
propagates the ``residual``, the part of the score not yet accounted for, one hop along the edges.

Plain iteration converges slowly when some nodes only link to one another. So every few iterations the job takes the
linear combination of iterates that minimizes the residual (reduced rank extrapolation; Sidi, "Vector extrapolation
methods with applications to solution of large systems of equations and to PageRank computations", 2008). This needs
about a third as many iterations. Only the small Gram matrix is collected to the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import look_up
from airledger.sources.scratch import Scratch, materialize

_ITERATIONS_PER_PASS = 8
_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(_ITERATIONS_PER_PASS + 1)]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``score`` of every ``node`` in an edge list (``source``, ``target``, ``weight``). Scores sum to 1.

    Iterates until the largest residual, which bounds the relative error of every score, is within ``tolerance``.
    """
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = damping * F.col("weight") / F.col("outgoing")
    transitions = look_up(edges, out_weights, ["source"]).select(
        F.col("source").alias("node"), "target", share.alias("share")
    )
    # Add a self-loop with a null share to each node to preserve its columns across iterations.
    transitions = transitions.union(
        nodes.selectExpr("node", "node AS target", "NULL AS share")
    )

    dot_products_sql = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(_RESIDUAL_COLUMNS, 2)
    )
    with Scratch(edges.sparkSession) as scratch:
        transitions = scratch.save(transitions)
        state = nodes.selectExpr("node", "0D AS score", f"1D AS {_RESIDUAL_COLUMNS[0]}")
        use_extrapolation, error = True, np.inf
        while error > tolerance:
            state, metrics = scratch.save_and_measure(
                _run_iterations(state, transitions),
                products=F.expr(f"array({dot_products_sql})"),
            )
            gram = _symmetrize([product or 0.0 for product in metrics["products"]])
            weights = (
                _solve_extrapolation_weights(gram)
                if use_extrapolation
                else np.eye(len(gram))[-1]
            )
            state = _extrapolate(state, weights)
            previous_error, error = (
                error,
                state.select(F.max(F.abs(_RESIDUAL_COLUMNS[0]))).first()[0] or 0.0,
            )
            # Fall back to plain iteration, which always converges, if extrapolation stalls.
            use_extrapolation = use_extrapolation and error < damping * previous_error
        total = state.agg(F.sum("score")).scalar()
        return materialize(
            state.select("node", (F.col("score") / total).alias("score"))
        )


def _run_iterations(state: DataFrame, transitions: DataFrame) -> DataFrame:
    for current_column, next_column in zip(_RESIDUAL_COLUMNS, _RESIDUAL_COLUMNS[1:]):
        passthrough_columns = [
            F.expr(f"max(if(share IS NULL, {name}, NULL)) AS {name}")
            for name in state.columns[1:]
        ]
        next_residual = F.expr(
            f"coalesce(sum(share * {current_column}), 0) AS {next_column}"
        )
        state = (
            state.join(transitions, "node")
            .groupBy(F.expr("target AS node"))
            .agg(*passthrough_columns, next_residual)
        )
    return state


def _symmetrize(upper_triangle: list[float]) -> np.ndarray:
    matrix = np.zeros((len(_RESIDUAL_COLUMNS), len(_RESIDUAL_COLUMNS)))
    matrix[np.triu_indices_from(matrix)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Find weights that sum to 1 and minimize the combined residual's norm. A small ridge term limits their size."""
    identity = np.eye(len(gram))
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return identity[-1]
    weights = (
        np.linalg.solve(gram / np.outer(norms, norms) + 1e-13 * identity, 1 / norms)
        / norms
    )
    return weights / weights.sum()


def _extrapolate(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Combine the iterates into a new score and residual using ``weights``.

    Iterate k includes all residuals before k, so the score weights each residual by the total weight of later iterates.
    """

    def build_weighted_sum(coefficients: np.ndarray) -> str:
        return " + ".join(
            f"{coefficient:.17e} * {name}"
            for coefficient, name in zip(coefficients, _RESIDUAL_COLUMNS)
        )

    score = f"score + {build_weighted_sum(1 - weights.cumsum())}"
    residual = build_weighted_sum(weights)
    return state.selectExpr(
        "node", f"{score} AS score", f"{residual} AS {_RESIDUAL_COLUMNS[0]}"
    )

"""A flat proximity graph over the unit vectors of one shard, with robust pruning (Subramanya et al., 2019).

A graph is stored as a matrix with one adjacency list per point, padded with ``NO_NEIGHBOUR``. All searches in a
batch run in lockstep, and cosine similarities are computed only for the points that a search visits.
"""

import numpy as np

from airledger.llm.arrays import counts_to_offsets, run_starts
from airledger.llm.clustering import k_means

NO_NEIGHBOUR = -1
_ALPHA = 1.2
_NUM_MEDOIDS = 8
_SEARCH_BATCH_SIZE = 512
_MAX_VALUES_PER_BATCH = 1 << 19


def cosine_similarities(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given pairs. For a large share of all pairs, one matrix product is cheaper."""
    if len(rows) * 8 > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    chunk_size = max(_MAX_VALUES_PER_BATCH // left.shape[1], 1)
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, max(len(rows), 1), chunk_size)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[rows[chunk]], right[columns[chunk]])
            for chunk in chunks
        ]
    )


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Find the points nearest to a few k-means centroids. A single entry point could get stuck among duplicates."""
    return np.unique(
        (points @ k_means(points, points[:_NUM_MEDOIDS], passes=2).T).argmax(0)
    )


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_rows: int, max_degree: int | None = None
) -> np.ndarray:
    """Convert edges to padded adjacency lists, keeping only the first ``max_degree`` edges per source if it is set."""
    order = np.argsort(sources, kind="stable")
    sources, targets = sources[order], targets[order]
    slots = (
        np.arange(len(sources))
        - counts_to_offsets(np.bincount(sources, minlength=n_rows))[sources]
    )
    graph = np.full((n_rows, max_degree or slots.max(initial=0) + 1), NO_NEIGHBOUR)
    in_bounds = slots < graph.shape[1]
    graph[sources[in_bounds], slots[in_bounds]] = targets[in_bounds]
    return graph


def build_pruned_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Insert the points in batches of doubling size, then relink each in a second pass over the full graph."""
    entry_points = find_medoids(points)
    graph = np.full((len(points), degree), NO_NEIGHBOUR)
    order = np.concatenate(
        [entry_points, np.setdiff1d(np.arange(len(points)), entry_points)]
    )
    doubling_splits = [
        size
        for bits in range(3, 31)
        if (size := 1 << bits) < min(len(points), _SEARCH_BATCH_SIZE)
    ]
    fixed_splits = range(_SEARCH_BATCH_SIZE, len(points), _SEARCH_BATCH_SIZE)
    for batch in [
        *np.split(order, [*doubling_splits, *fixed_splits]),
        *np.split(order, fixed_splits),
    ]:
        seeds = np.hstack([np.tile(entry_points, (len(batch), 1)), graph[batch]])
        _, path = _greedy_search(points, graph, points[batch], seeds, beam)
        graph[batch] = _robust_prune(
            points, batch, np.hstack([path, graph[batch]]), degree
        )
        _add_reverse_edges(points, graph, batch)
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    least: float,
    beam: int,
) -> np.ndarray:
    """Return a boolean matrix of the points found with a cosine similarity of ``least`` or more to each query.

    A greedy search moves towards the query from the medoids and the query's ``seeds``. An unbounded breadth-first
    search then expands every point in range, treating edges as undirected.
    """
    adjacency = np.zeros((len(points), len(points) + 1), np.float32)
    adjacency[np.arange(len(points))[:, None], graph] = 1
    adjacency = adjacency[:, :-1] + adjacency[:, :-1].T
    seeds = np.hstack([np.tile(find_medoids(points), (len(queries), 1)), seeds])
    matches = []
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        batch = queries[start : start + _SEARCH_BATCH_SIZE]
        similarities, _ = _greedy_search(
            points, graph, batch, seeds[start : start + _SEARCH_BATCH_SIZE], beam
        )
        frontier = similarities >= least
        while frontier.any():
            active = np.flatnonzero(frontier.any(1))
            frontier_nodes = np.flatnonzero(frontier.any(0))
            is_adjacent = (
                frontier[np.ix_(active, frontier_nodes)].astype(np.float32)
                @ adjacency[frontier_nodes]
                > 0
            )
            rows, columns = np.nonzero(is_adjacent & np.isneginf(similarities[active]))
            rows = active[rows]
            frontier = np.zeros_like(frontier)
            similarities[rows, columns] = cosine_similarities(
                batch, points, rows, columns
            )
            frontier[rows, columns] = similarities[rows, columns] >= least
        matches.append(similarities >= least)
    return np.concatenate(matches)


def _deduplicate_candidates(candidates: np.ndarray) -> np.ndarray:
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NEIGHBOUR
    return candidates


def _greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search: keep the top ``beam`` points per query and expand the best unexpanded one until none remain.

    Returns the cosine similarities (``-inf`` for unvisited points) and the expanded points.
    """
    similarities = np.full((len(queries), len(points)), -np.inf, np.float32)
    best = np.full((len(queries), beam), NO_NEIGHBOUR)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    active = np.arange(len(queries))
    candidates = _deduplicate_candidates(seeds)
    path = []
    while len(active):
        rows, slots = np.nonzero(
            (candidates != NO_NEIGHBOUR)
            & (similarities[active[:, None], candidates] == -np.inf)
        )
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        pairs = (active[rows], candidates[rows, slots])
        new_scores[rows, slots] = similarities[pairs] = cosine_similarities(
            queries, points, *pairs
        )

        best = np.hstack([best, candidates])
        scores = np.hstack([scores, new_scores])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        best = np.take_along_axis(best, order, 1)
        scores = np.take_along_axis(scores, order, 1)

        # An expanded point keeps its score in the beam, but its index is replaced with NO_NEIGHBOUR.
        is_unexpanded = (best != NO_NEIGHBOUR) & (scores > -np.inf)
        is_active = is_unexpanded.any(1)
        active = active[is_active]
        best = best[is_active]
        scores = scores[is_active]
        to_expand = np.arange(len(active)), is_unexpanded[is_active].argmax(1)
        path.append(np.full(len(queries), NO_NEIGHBOUR))
        path[-1][active], candidates = best[to_expand], graph[best[to_expand]]
        best[to_expand] = NO_NEIGHBOUR
    return similarities, np.stack(path, axis=1)


def _robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select neighbours nearest first, skipping candidates that are closer to a selected neighbour than to the node.

    A second pass fills the remaining slots the same way, with the pruning rule relaxed by a factor of ``_ALPHA``.
    """
    candidates = _deduplicate_candidates(candidates)
    vectors = points[candidates]
    rows = np.arange(len(nodes))
    distance = _cosine_to_distance(vectors @ points[nodes, :, None])[..., 0]
    distance[(candidates == NO_NEIGHBOUR) | (candidates == nodes[:, None])] = np.inf
    pairwise_distance = _cosine_to_distance(vectors @ vectors.transpose(0, 2, 1))
    neighbours = np.full((len(nodes), degree), NO_NEIGHBOUR)
    count = np.zeros(len(nodes), np.int64)
    distance_to_selected = np.full(candidates.shape, np.inf, np.float32)
    for alpha in (1, _ALPHA):
        while True:
            eligible_distance = np.where(
                alpha * distance_to_selected > distance, distance, np.inf
            )
            nearest = eligible_distance.argmin(1)
            active = np.flatnonzero(
                (eligible_distance[rows, nearest] < np.inf) & (count < degree)
            )
            if not len(active):
                break
            selected = active, nearest[active]
            neighbours[active, count[active]], distance[selected] = (
                candidates[selected],
                np.inf,
            )
            distance_to_selected[active] = np.minimum(
                distance_to_selected[active], pairwise_distance[selected]
            )
            count[active] += 1
    return neighbours


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances, clamping those within rounding error of zero."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 1e-5))


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, batch: np.ndarray
) -> None:
    """Add each point in the batch to its neighbours' adjacency lists, and prune lists that exceed the degree limit."""
    degree, (rows, slots) = graph.shape[1], np.nonzero(graph[batch] != NO_NEIGHBOUR)
    sources = batch[rows]
    targets = graph[batch[rows], slots]
    order = np.lexsort(
        (-cosine_similarities(points, points, sources, targets), targets)
    )
    is_run_start = run_starts(targets[order])
    nodes = targets[order][is_run_start]
    reverse_edges = build_adjacency(
        np.cumsum(is_run_start) - 1, sources[order], len(nodes), degree
    )
    merged = -np.sort(
        -_deduplicate_candidates(np.hstack([graph[nodes], reverse_edges])), axis=1
    )
    graph[nodes] = merged[:, :degree]
    overflow_rows = np.flatnonzero(merged[:, degree] != NO_NEIGHBOUR)
    for chunk in np.split(
        overflow_rows, range(_SEARCH_BATCH_SIZE, len(overflow_rows), _SEARCH_BATCH_SIZE)
    ):
        graph[nodes[chunk]] = _robust_prune(points, nodes[chunk], merged[chunk], degree)

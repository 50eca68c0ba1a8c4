"""Per-task operations of the embedding search, each applied to one bounded group of vectors.

Rows have a ``node`` id, a deterministic sort key ``draw``, a ``vector``, and its duplicate count ``copies``. All
vectors in a group have the same dimension.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm import pruned_graph
from airledger.llm.arrays import to_list_array, parent_indices, lookup_indices
from airledger.llm.pruned_graph import NO_NEIGHBOUR

# Searches run in single precision, so they keep candidates that miss the threshold by less than this.
_ROUNDING_TOLERANCE = 1e-4
# Keeps two nodes on opposite sides of a core linked despite double-precision rounding error.
_CORE_MARGIN = 1e-9
_ROW_BATCH_SIZE = 256


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with L2-normalised rows."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def build_graph(piece: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build the proximity graph for one piece of a shard, returning each ``node`` with its ``neighbours``."""
    piece = piece.sort_by("draw")
    nodes = piece["node"].to_numpy()
    graph = pruned_graph.build_pruned_graph(
        unit_vectors(piece["vector"]).astype(np.float32), degree, beam
    )
    is_edge = graph != NO_NEIGHBOUR
    return pa.table(
        {
            "node": nodes,
            "neighbours": to_list_array(is_edge.sum(1), nodes[graph[is_edge]]),
        }
    )


def search_graph(tile: pa.Table, least: float, beam: int) -> pa.Table:
    """Query the graph of one piece with the vectors of the same or another piece, and verify the candidate pairs.

    Links are aggregated because a cluster of near-duplicates has too many to emit individually. Each linked ``node``
    is returned with ``n_links``, the total copies it is linked to in this tile, and the ``root`` of its connected
    component. A pair that shares several ``shards`` is counted only in the first of them, and a pair that shares a
    ``core`` is counted with that core instead.
    """
    tile = tile.sort_by([("piece", "ascending"), ("draw", "ascending")])
    nodes = tile["node"].to_numpy()
    pieces = tile["piece"].to_numpy()
    vectors = unit_vectors(tile["vector"])
    indexed, queries = (
        np.flatnonzero(pieces == tile[side][0].as_py()) for side in ("host", "guest")
    )
    left = right = np.zeros(0, np.int64)
    if len(indexed) and len(queries):
        neighbours = _build_local_graph(
            tile["neighbours"].combine_chunks(), nodes[indexed]
        )
        points = vectors.astype(np.float32)
        candidates = pruned_graph.range_search(
            points[indexed],
            neighbours[indexed],
            points[queries],
            neighbours[queries],
            least - _ROUNDING_TOLERANCE,
            beam,
        )
        if indexed[0] == queries[0]:
            candidates = np.triu(candidates | candidates.T, 1)
        cores = tile["core"].fill_null(NO_NEIGHBOUR).to_numpy()
        candidates &= (cores[queries, None] != cores[indexed]) | (
            cores[indexed] == NO_NEIGHBOUR
        )
        earlier_shards = _earlier_shard_mask(
            tile["shards"].combine_chunks(), tile["shard"][0].as_py()
        )
        rows, columns = np.nonzero(
            candidates & (earlier_shards[queries] @ earlier_shards[indexed].T == 0)
        )
        is_link = (
            pruned_graph.cosine_similarities(
                vectors[queries], vectors[indexed], rows, columns
            )
            >= least
        )
        left = queries[rows[is_link]]
        right = indexed[columns[is_link]]

    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = nodes[_find_component_roots(left, right, len(nodes))]
    return pa.table(
        {"node": nodes, "n_links": n_links.astype(np.int64), "root": roots}
    ).filter(n_links > 0)


def find_largest_cluster_centre(piece: pa.Table, least: float) -> pa.Table:
    """Return one row with the ``centre`` of a shard piece's largest cluster. The choice doesn't affect correctness."""
    points = unit_vectors(piece.sort_by("draw")["vector"])
    is_similar = points[:_ROW_BATCH_SIZE] @ points.T >= least
    centre = points[is_similar[is_similar.sum(1).argmax()]].sum(0)
    return (
        piece.select(["shard", "length"])
        .slice(0, 1)
        .append_column("centre", pa.array([centre]))
    )


def core_members(
    batches: Iterable[pa.RecordBatch], least: float
) -> Iterator[pa.RecordBatch]:
    """Yield the rows close enough to their ``centre`` that any two have a cosine similarity of ``least`` or more.

    Vectors may have different dimensions.
    """
    half_angle_cosine = np.sqrt((1 + least) / 2) + _CORE_MARGIN
    for batch in batches:
        for rows, vectors in _group_by_dimension(batch["vector"]).values():
            similarities = np.einsum(
                "ij,ij->i", vectors, unit_vectors(batch["centre"].take(rows))
            )
            yield batch.select(["shard", "length", "node", "copies"]).take(
                rows[similarities >= half_angle_cosine]
            )


def count_exactly(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, least: float
) -> Iterator[pa.RecordBatch]:
    """Count each query ``node``'s ground-truth links to other rows by brute force, weighted by their ``copies``.

    Vectors may have different dimensions.
    """
    query_nodes = queries["node"].to_numpy()
    true_links = np.zeros(len(queries), np.int64)
    query_groups = _group_by_dimension(queries["vector"])
    for batch in batches:
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        groups = _group_by_dimension(batch["vector"])
        for dim in query_groups.keys() & groups.keys():
            (query_rows, query_vectors), (rows, vectors) = (
                query_groups[dim],
                groups[dim],
            )
            for start in range(0, len(rows), _ROW_BATCH_SIZE):
                row, query = np.nonzero(
                    vectors[start : start + _ROW_BATCH_SIZE] @ query_vectors.T >= least
                )
                row, query = rows[start + row], query_rows[query]
                np.add.at(
                    true_links, query, copies[row] * (nodes[row] != query_nodes[query])
                )
    yield pa.record_batch({"node": query_nodes, "true_links": true_links}).filter(
        true_links > 0
    )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each distinct vector dimension to its row indices and their matrix of unit vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    rows_by_dim = {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims).tolist()}
    return {
        dim: (rows, unit_vectors(vectors.take(rows)))
        for dim, rows in rows_by_dim.items()
    }


def _build_local_graph(
    neighbours: pa.ListArray, indexed_nodes: np.ndarray
) -> np.ndarray:
    """Map each row's neighbours to their positions in ``indexed_nodes``, dropping those that aren't present."""
    targets = lookup_indices(neighbours.flatten().to_numpy(), indexed_nodes)
    sources = parent_indices(neighbours.value_lengths().fill_null(0).to_numpy())
    return pruned_graph.build_adjacency(
        sources[targets >= 0], targets[targets >= 0], len(neighbours)
    )


def _earlier_shard_mask(shards: pa.ListArray, shard: int) -> np.ndarray:
    """Return an indicator matrix of each row's membership in the shards before ``shard``."""
    shard_ids = shards.flatten().to_numpy()
    rows = parent_indices(shards.value_lengths().to_numpy())
    earlier_shards, columns = np.unique(
        shard_ids[shard_ids < shard], return_inverse=True
    )
    mask = np.zeros((len(shards), len(earlier_shards)), np.float32)
    mask[rows[shard_ids < shard], columns] = 1
    return mask


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the lowest row index in each row's connected component."""
    roots = np.arange(n_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots

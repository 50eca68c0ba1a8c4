"""Overlapping clustering of unit vectors, using residual quantisation to scale the cluster count with the corpus."""

import math

import numpy as np

_MAX_CODEBOOK_SIZE = 1024
_ROW_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 512


def k_means(
    points: np.ndarray, initial_centroids: np.ndarray, passes: int
) -> np.ndarray:
    """Run Lloyd's algorithm from the given centroids. The centroid of an empty cluster is left unchanged."""
    centroids = initial_centroids.copy()
    for _ in range(passes):
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids))
        for start in range(0, len(points), _ROW_BATCH_SIZE):
            batch = points[start : start + _ROW_BATCH_SIZE]
            membership = (
                _squared_distances(batch, centroids).argmin(1)
                == np.arange(len(centroids))[:, None]
            )
            sums += membership.astype(points.dtype) @ batch
            counts += membership.sum(1)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)
    )


class OverlappingClusters:
    """Fits about ``count`` clusters on a ``sample`` to co-locate vectors with cosine similarity >= ``least``.

    Each centroid is the sum of one codeword per codebook, and each codebook is fitted to the residuals of the previous
    ones. Three codebooks therefore yield a billion clusters while nearest-centroid search stays cheap.
    """

    def __init__(self, sample: np.ndarray, count: int, least: float):
        self.least = least
        self.radius = math.sqrt(2 - 2 * least)
        self.codebooks = []
        levels = max(1, math.ceil(math.log(count, _MAX_CODEBOOK_SIZE)))
        codebook_size = math.ceil(count ** (1 / levels))
        # Deduplicate the seeds, since multiple seeds in one group of near-duplicates would split it.
        candidates = sample[: 2 * codebook_size * levels]
        seeds = np.flatnonzero(~np.tril(candidates @ candidates.T >= least, -1).any(1))
        residuals = sample.copy()
        for level in range(levels):
            self.codebooks.append(
                k_means(
                    residuals,
                    residuals[np.roll(seeds, -level * codebook_size)[:codebook_size]],
                    passes=6,
                )
            )
            for batch in np.split(
                residuals, range(_ROW_BATCH_SIZE, len(residuals), _ROW_BATCH_SIZE)
            ):
                batch -= self.codebooks[-1][
                    _squared_distances(batch, self.codebooks[-1]).argmin(1)
                ]

    def nearest(
        self, points: np.ndarray, overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of up to ``overlap`` clusters per point, and the cluster count per point.

        A cluster is dropped if its distance exceeds the nearest cluster's by more than the link radius: of two linked
        points, one is always within that margin of the other's nearest cluster.
        """
        rows = np.arange(len(points))[:, None]
        clusters = np.zeros((len(points), 1), np.int64)
        residuals = points[:, None, :]
        for codebook in self.codebooks:
            sq_distances = _squared_distances(
                residuals.reshape(-1, points.shape[1]), codebook
            ).reshape(len(points), -1)
            top_k = np.argpartition(
                sq_distances, min(overlap, sq_distances.shape[1]) - 1, axis=1
            )[:, :overlap]
            parent, code = np.divmod(top_k, len(codebook))
            residuals = residuals[rows, parent] - codebook[code]
            clusters = clusters[rows, parent] * len(codebook) + code
        distances = np.linalg.norm(residuals, axis=2)
        within_margin = distances <= distances.min(1, keepdims=True) + self.radius
        return clusters[within_margin], within_margin.sum(1)

    def share_kept_together(self, points: np.ndarray, overlap: int) -> float:
        """Estimate the fraction of points that share a cluster with a random synthetic neighbour at the link radius.

        Near-duplicates are removed from each batch first so that a large group doesn't dominate the estimate.
        """
        rng, colocated = np.random.default_rng(0), []
        for batch in np.split(
            points, range(_PAIR_BATCH_SIZE, len(points), _PAIR_BATCH_SIZE)
        ):
            batch = batch[~np.tril(batch @ batch.T >= self.least, -1).any(1)]
            orthogonal = rng.normal(size=batch.shape)
            orthogonal -= (orthogonal * batch).sum(1, keepdims=True) * batch
            orthogonal /= np.maximum(
                np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
            )
            neighbours = (
                self.least * batch + math.sqrt(1 - self.least**2) * orthogonal
            ).astype(batch.dtype)
            assignments = (
                self.nearest(vectors, overlap) for vectors in (batch, neighbours)
            )
            pairs = zip(
                *(
                    np.split(clusters, counts.cumsum()[:-1])
                    for clusters, counts in assignments
                )
            )
            colocated += (not set(left).isdisjoint(right) for left, right in pairs)
        return float(np.mean(colocated))

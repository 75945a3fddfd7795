"""An inverted multi-index of unit vectors (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

Each half of a vector is quantised with its own codebook, and a cell is a pair of codewords. Two small
codebooks thus give a fine grid, which the multi-sequence algorithm probes in order of increasing distance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_KMEANS_ITERATIONS = 12
_CALIBRATION_VECTORS = 2000
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class MultiIndex:
    """Two equally sized codebooks and the number of cells to probe per query."""

    first: np.ndarray
    second: np.ndarray
    probes: int = 1

    def nearest_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ``probes`` nearest cells for each vector, nearest first.

        With both codebooks sorted by distance, the frontier holds the next unvisited cell of each
        grid row. Each step takes the nearest frontier cell and replaces it with the next one in its row.
        """
        split = self.first.shape[1]
        n_codewords = len(self.first)
        first_codes, first_distances = _rank_codewords(
            unit_vectors[:, :split], self.first, self.probes
        )
        second_codes, second_distances = _rank_codewords(
            unit_vectors[:, split:], self.second, self.probes
        )
        second_distances = np.pad(
            second_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = first_distances + second_distances[:, :1]
        next_column = np.zeros(frontier.shape, np.intp)
        vector_idx = np.arange(len(unit_vectors))
        cells = np.empty((len(unit_vectors), self.probes), np.int32)
        for step in range(self.probes):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, step] = (
                first_codes[vector_idx, row] * n_codewords
                + second_codes[vector_idx, column]
            )
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                first_distances[vector_idx, row]
                + second_distances[vector_idx, column + 1]
            )
        return cells


def fit_multi_index(
    sample: np.ndarray, n_codewords: int, threshold: float, recall: float, seed: int
) -> MultiIndex:
    """Train the codebooks on unit vectors and calibrate the probe count to reach the target ``recall``.

    The target must be met on two calibration sets: sampled vectors paired with their farthest match in the
    sample, found by brute force, and with a synthetic neighbour at a cosine similarity of exactly ``threshold``.
    Both vectors of every pair are held out of training: training vectors lie closer to their codewords
    than the rest of the table does, so using them would underestimate the probe count.
    """
    rng = np.random.default_rng(seed)
    # At most one match is held out per query, which leaves at least a third of the sample for training.
    queries = sample[: min(_CALIBRATION_VECTORS, len(sample) // 3)]
    query_idx, match_idx = _find_farthest_matches(queries, sample, threshold)
    training = np.delete(sample, np.append(np.arange(len(queries)), match_idx), axis=0)
    n_codewords = min(n_codewords, len(training))
    index = MultiIndex(
        *(
            _kmeans(half, n_codewords, rng)
            for half in np.array_split(training, 2, axis=1)
        )
    )
    calibration_sets = (
        (sample[query_idx], sample[match_idx]),
        (queries, _rotate_randomly(queries, threshold, rng)),
    )
    return replace(
        index,
        probes=max(
            _estimate_probe_count(index, *pairs, recall) for pairs in calibration_sets
        ),
    )


def _estimate_probe_count(
    index: MultiIndex, queries: np.ndarray, neighbours: np.ndarray, recall: float
) -> int:
    target_cells = index.nearest_cells(neighbours)
    probes = 1
    while True:
        cumulative_hits = np.cumsum(
            (replace(index, probes=probes).nearest_cells(queries) == target_cells).sum(
                axis=0
            )
        )
        if cumulative_hits[-1] >= recall * len(queries):
            return int(np.searchsorted(cumulative_hits, recall * len(queries))) + 1
        probes = min(4 * probes, len(index.first) ** 2)


def _find_farthest_matches(
    queries: np.ndarray, sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matched queries and their farthest matches in ``sample``, which must start with ``queries``."""
    pairs = []
    for start in range(0, len(queries), _ROWS_PER_BATCH):
        for i, cosines in enumerate(
            queries[start : start + _ROWS_PER_BATCH] @ sample.T, start
        ):
            cosines[i] = -np.inf
            if len(matches := np.flatnonzero(cosines >= threshold)):
                pairs.append((i, matches[cosines[matches].argmin()]))
    query_idx, match_idx = np.array(pairs, np.intp).reshape(-1, 2).T
    return query_idx, match_idx


def _rotate_randomly(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector in a random direction by the angle with the given cosine."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    batches = np.array_split(points, -(-len(points) // _ROWS_PER_BATCH))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _partial_squared_distances(batch, centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _rank_codewords(
    subvectors: np.ndarray, codebook: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _partial_squared_distances(subvectors, codebook)
    order = np.argsort(distances, axis=1, kind="stable")[:, :top_k]
    return order, np.take_along_axis(distances, order, axis=1)


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T

"""Overlapping clustering of unit vectors, fitted on a sample.

Cells are k-means clusters. When more cells are needed than a sample can support, product
quantization keeps the model small: dimensions are split round-robin across several codebooks, and
a cell is a combination of one centroid from each.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from shiftledger.llm.vectors import highest, gather_columns

NO_CORE = -1
MAX_CENTROIDS = 256
_KMEANS_ITERATIONS = 8
_CHUNK_ROWS = 512


@dataclass(frozen=True)
class Clustering:
    """A fitted model of cell centroids and core centres.

    A core is a ball around a very large group of near-duplicates, with a radius of half the angular
    threshold. By the triangle inequality all its members match each other, so no candidate pairs
    need to be generated for them.
    """

    codebooks: tuple[np.ndarray, ...]
    centres: np.ndarray
    min_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, min_cosine: float, core_share: float
    ) -> Clustering:
        """Fit roughly `n_cells` cells, plus a core for each group above `core_share` of the sample.

        Each near-duplicate group counts as one vector. Otherwise it would attract multiple
        centroids and be split across cells.
        """
        points = sample.astype(np.float32)
        group_labels = _first_neighbor_indices(points, min_cosine)
        group_ids, group_sizes = np.unique(group_labels, return_counts=True)
        large_group_ids = group_ids[group_sizes > max(1, core_share * len(points))]
        group_sums = [
            sample[group_labels == group_id].sum(axis=0) for group_id in large_group_ids
        ]
        centres = np.reshape(
            [total / np.linalg.norm(total) for total in group_sums],
            (-1, sample.shape[1]),
        )
        n_codebooks = min(
            max(1, math.ceil(math.log(n_cells, MAX_CENTROIDS))), points.shape[1]
        )
        n_centroids = min(math.ceil(n_cells ** (1 / n_codebooks)), len(group_ids))
        codebooks = (
            _fit_kmeans(points[group_ids, i::n_codebooks], n_centroids)
            for i in range(n_codebooks)
        )
        return cls(tuple(codebooks), centres, min_cosine)

    def cells(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the IDs of up to `n_probes` nearest cells for each vector."""
        points = unit_vectors.astype(np.float32)
        cell_ids = np.zeros((len(points), 1), np.int64)
        cell_scores = np.zeros((len(points), 1), np.float32)
        for i, centroids in enumerate(self.codebooks):
            centroid_scores = _centroid_scores(
                points[:, i :: len(self.codebooks)], centroids
            )
            top_centroids = highest(centroid_scores, n_probes)
            cell_ids = _pairwise_sums(cell_ids * len(centroids), top_centroids)
            cell_scores = _pairwise_sums(
                cell_scores, gather_columns(centroid_scores, top_centroids)
            )
            top_indices = highest(cell_scores, n_probes)
            cell_ids = gather_columns(cell_ids, top_indices)
            cell_scores = gather_columns(cell_scores, top_indices)
        return cell_ids

    def cores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the first core containing each vector, or `NO_CORE` if there is none."""
        # The epsilon prevents rounding errors from including a vector just outside the ball.
        half_angle_cosine = math.sqrt((1 + self.min_cosine) / 2) + 1e-9
        core_ids = np.full(len(unit_vectors), NO_CORE)
        for core_id, centre in enumerate(self.centres):
            core_ids[
                (core_ids == NO_CORE) & (unit_vectors @ centre >= half_angle_cosine)
            ] = core_id
        return core_ids


def _first_neighbor_indices(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the index of each point's first neighbor within `min_cosine`, which may be itself."""
    neighbor_indices = []
    for start in range(0, len(points), _CHUNK_ROWS):
        end = start + _CHUNK_ROWS
        is_neighbor = points[start:end] @ points[:end].T >= min_cosine
        np.fill_diagonal(is_neighbor[:, start:], True)
        neighbor_indices.append(is_neighbor.argmax(axis=1))
    return np.concatenate(neighbor_indices)


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _centroid_scores(points, centroids).argmax(axis=1)
        nonempty_clusters, counts = np.unique(labels, return_counts=True)
        is_member = (labels == nonempty_clusters[:, None]).astype(np.float32)
        centroids[nonempty_clusters] = is_member @ points / counts[:, None]
    return centroids


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a point-by-centroid score matrix. Higher scores mean smaller squared distances."""
    return np.ascontiguousarray(points) @ centroids.T - (centroids**2).sum(axis=1) / 2


def _pairwise_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.repeat(left, right.shape[1], axis=1) + np.tile(right, left.shape[1])

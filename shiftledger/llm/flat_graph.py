"""Build and range-search a flat proximity graph over the unit vectors of one shard.

Edges are selected by robust pruning (Subramanya et al., "DiskANN", 2019): a candidate is dropped once a
selected neighbour is much closer to it than the node is. Pruning is vectorized across nodes, and
search across queries. An adjacency matrix has one row of neighbours per node, padded with `NO_EDGE`.
"""

from __future__ import annotations

import numpy as np

from shiftledger.llm.batches import lengths_to_offsets, concat_ranges
from shiftledger.llm.vectors import highest, gather_columns

NO_EDGE = -1
# A candidate is pruned if it is this many times closer to a selected neighbour than to the node.
ALPHA = 1.2
N_MEDOIDS = 16
# Search expands nodes up to this multiple of the radius, since they may lead back into range.
DETOUR_FACTOR = 1.2
# Allows for rounding error, since the graph is searched in single precision.
_ROUNDING_TOLERANCE = 1e-4
# Limits the number of vector components gathered per batch.
_COMPONENTS_PER_BATCH = 1 << 20
_QUERY_BATCH_SIZE = 32


def build_adjacency(unit_vectors: np.ndarray, degree: int) -> np.ndarray:
    """Select up to `degree` neighbours per node from its `2 * degree` nearest and a few random nodes."""
    points = unit_vectors.astype(np.float32)
    n_nodes = len(unit_vectors)
    random_candidates = np.random.default_rng(0).integers(
        n_nodes, size=(n_nodes, degree // 4)
    )
    batch_size = max(1, _COMPONENTS_PER_BATCH // (2 * degree * points.shape[1]))
    rows = []
    for start in range(0, n_nodes, batch_size):
        nodes = np.arange(start, min(start + batch_size, n_nodes))
        cosines = points[nodes] @ points.T
        cosines[nodes - start, nodes] = -np.inf
        candidates = np.hstack([highest(cosines, 2 * degree), random_candidates[nodes]])
        rows.append(
            _robust_prune(
                points, candidates, 1 - gather_columns(cosines, candidates), degree
            )
        )
    return np.vstack(rows)


class FlatGraph:
    """A proximity graph whose search entry points are the medoids of well-separated regions."""

    def __init__(
        self, unit_vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Build the graph from edges, which must be distinct and sorted by source."""
        n_nodes = len(unit_vectors)
        self._points = unit_vectors.astype(np.float32)
        self._medoids = _medoids(self._points)
        degrees = np.bincount(sources, minlength=n_nodes)
        self._adjacency = np.full((n_nodes, degrees.max(initial=1)), NO_EDGE)
        self._adjacency[sources, concat_ranges(0, degrees)] = targets
        # Range expansion treats edges as undirected, since some nodes have no incoming edges.
        endpoints = np.concatenate([sources, targets])
        self._around = np.concatenate([targets, sources])[np.argsort(endpoints)]
        self._bounds = lengths_to_offsets(np.bincount(endpoints, minlength=n_nodes))

    def search(
        self,
        unit_vectors: np.ndarray,
        min_cosine: float,
        beam_width: int,
        are_nodes: bool = False,
    ) -> np.ndarray:
        """Return a query-by-node mask of the nodes found at `min_cosine` or above, within tolerance.

        Runs a greedy beam search from the medoids, then expands every visited node in range until
        none remain. If `are_nodes` is set, the queries are the graph's nodes and always match themselves.
        """
        queries = unit_vectors.astype(np.float32)
        # Cosine from each query to each node it has visited. The last column is a sentinel for NO_EDGE.
        visited = np.full((len(queries), len(self._points) + 1), np.nan, np.float32)
        visited[:, NO_EDGE] = -np.inf
        self._descend(queries, visited, beam_width)
        if are_nodes:
            np.fill_diagonal(visited, 1)
        expand_threshold = 1 - DETOUR_FACTOR**2 * (1 - min_cosine) - _ROUNDING_TOLERANCE
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            self._expand(queries[batch], visited[batch], expand_threshold)
        return visited[:, :NO_EDGE] >= min_cosine - _ROUNDING_TOLERANCE

    def _descend(
        self, queries: np.ndarray, visited: np.ndarray, beam_width: int
    ) -> None:
        """Run beam search, expanding each query's best unexpanded node until its beam has none left."""
        visited[:, self._medoids] = cosines = queries @ self._points[self._medoids].T
        beam = np.broadcast_to(self._medoids, cosines.shape)
        active = np.arange(len(queries))
        priorities = cosines.copy()
        while len(active):
            best = priorities.argmax(axis=1)[:, None]
            np.put_along_axis(priorities, best, -np.inf, axis=1)
            neighbours = self._adjacency[gather_columns(beam, best)[:, 0]]
            row, col = np.nonzero(np.isnan(visited[active[:, None], neighbours]))
            new_cosines = np.full(neighbours.shape, -np.inf, np.float32)
            new_cosines[row, col] = self._visit(
                queries, visited, active[row], neighbours[row, col]
            )
            merged = (
                np.hstack([beam, neighbours]),
                np.hstack([cosines, new_cosines]),
                np.hstack([priorities, new_cosines]),
            )
            top_k = np.argsort(-merged[1], axis=1)[:, :beam_width]
            is_active = gather_columns(merged[2], top_k).max(axis=1) > -np.inf
            active = active[is_active]
            beam, cosines, priorities = (
                gather_columns(matrix[is_active], top_k[is_active]) for matrix in merged
            )

    def _expand(
        self, queries: np.ndarray, visited: np.ndarray, threshold: float
    ) -> None:
        """Expand breadth-first from all visited nodes whose cosine is at least `threshold`."""
        query_idx, node_idx = np.nonzero(visited >= threshold)
        while len(query_idx):
            degrees = self._bounds[node_idx + 1] - self._bounds[node_idx]
            is_neighbour = np.zeros(visited.shape, bool)
            is_neighbour[
                query_idx.repeat(degrees),
                self._around[concat_ranges(self._bounds[node_idx], degrees)],
            ] = True
            query_idx, node_idx = np.divmod(
                np.flatnonzero(is_neighbour & np.isnan(visited)), visited.shape[1]
            )
            in_range = self._visit(queries, visited, query_idx, node_idx) >= threshold
            query_idx = query_idx[in_range]
            node_idx = node_idx[in_range]

    def _visit(
        self,
        queries: np.ndarray,
        visited: np.ndarray,
        query_idx: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        visited[query_idx, node_idx] = cosines = paired_cosines(
            queries, query_idx, self._points, node_idx
        )
        return cosines


def paired_cosines(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the inner product of `left[left_idx[i]]` and `right[right_idx[i]]` for each i."""
    cosines = np.empty(len(left_idx), left.dtype)
    batch_size = max(1, _COMPONENTS_PER_BATCH // (16 * left.shape[1]))
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i", left.take(left_idx[batch], 0), right.take(right_idx[batch], 0)
        )
    return cosines


def _robust_prune(
    points: np.ndarray, candidates: np.ndarray, distances: np.ndarray, degree: int
) -> np.ndarray:
    """Select each node's nearest unpruned candidate, `degree` times. Distances are 1 - cosine."""
    candidate_vectors = points[candidates]
    nodes = np.arange(len(candidates))
    prune_mask = (
        ALPHA**2 * (1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1))
        <= distances[:, None, :]
    )
    adjacency = np.full((len(candidates), degree), NO_EDGE)
    for col in range(degree):
        nearest = distances.argmin(axis=1)
        selected = candidates[nodes, nearest]
        adjacency[:, col] = np.where(
            np.isfinite(distances[nodes, nearest]), selected, NO_EDGE
        )
        distances[prune_mask[nodes, nearest] | (candidates == selected[:, None])] = (
            np.inf
        )
    return adjacency


def _medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoid of each region, with regions seeded by farthest-first traversal."""
    max_cosines = np.full(len(points), -np.inf)
    regions = np.zeros(len(points), int)
    for region_id in range(min(N_MEDOIDS, len(points))):
        cosines = points @ points[max_cosines.argmin()]
        regions[cosines > max_cosines] = region_id
        max_cosines = np.maximum(max_cosines, cosines)
    is_member = regions == np.unique(regions)[:, None]
    centrality = is_member.astype(np.float32) @ points @ points.T
    return np.where(is_member, centrality, -np.inf).argmax(axis=1)

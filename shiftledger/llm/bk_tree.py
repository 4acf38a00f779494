"""Array-backed BK-trees of 64-bit fingerprints, vectorized to build and search many at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shiftledger.llm.batches import concat_ranges, run_start_mask

MAX_FRONTIER = 1 << 16
_NUM_DISTANCES = 65


class BKForest(NamedTuple):
    """One BK-tree per bucket, with nodes stored in breadth-first order so the roots come first.

    Each non-root node has an edge, encoded as its parent's index times 65 plus its Hamming distance
    to that parent. A parent has at most one child per distance, and edges are sorted ascending.
    """

    buckets: np.ndarray
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build the trees level by level. The first fingerprint in each slot becomes its node."""
        order = np.lexsort([fingerprints, buckets])
        slots = buckets[order]
        remaining = fingerprints[order]
        filled_slots, nodes, n_nodes = [], [], 0
        while len(remaining):
            is_node = run_start_mask(slots)
            filled_slots.append(slots[is_node])
            nodes.append(remaining[is_node])
            parents = (np.cumsum(is_node) - 1)[~is_node]
            remaining = remaining[~is_node]
            slots = (n_nodes + parents) * _NUM_DISTANCES + _hamming_distances(
                remaining, nodes[-1][parents]
            )
            order = np.argsort(slots, kind="stable")
            slots, remaining = slots[order], remaining[order]
            n_nodes += len(nodes[-1])
        return cls(
            filled_slots[0],
            np.concatenate(nodes),
            np.concatenate(filled_slots)[len(filled_slots[0]) :],
        )

    def search(
        self, buckets: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe indices, node indices) for all matches within `radius` in each probe's tree.

        By the triangle inequality, only edges whose distance is within `radius` of the probe's
        distance to the parent need to be followed.
        """
        roots = np.searchsorted(self.buckets, buckets, "right") - 1
        probes_with_tree = np.flatnonzero(self.buckets[roots] == buckets)
        stack = [(probes_with_tree, roots[probes_with_tree])]
        while stack:
            probe_idx, node_idx = stack.pop()
            if len(node_idx) > MAX_FRONTIER:
                stack.append((probe_idx[MAX_FRONTIER:], node_idx[MAX_FRONTIER:]))
                probe_idx = probe_idx[:MAX_FRONTIER]
                node_idx = node_idx[:MAX_FRONTIER]
            distances = _hamming_distances(probes[probe_idx], self.nodes[node_idx])
            yield probe_idx[distances <= radius], node_idx[distances <= radius]
            min_edges = node_idx * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_edges = node_idx * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            edge_starts = np.searchsorted(self.edges, min_edges)
            counts = np.searchsorted(self.edges, max_edges, "right") - edge_starts
            if counts.any():
                children = concat_ranges(edge_starts, counts) + len(self.buckets)
                stack.append((np.repeat(probe_idx, counts), children))


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)

"""Batched BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored as flat arrays.

A node's children are keyed by their Hamming distance to it, and a child's whole subtree shares that
distance. By the triangle inequality, a probe at distance ``d`` from a node only needs to follow the
edges from ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from firmroll.llm.words import lengths_to_offsets, concat_ranges

# Edge key = parent index * EDGE_STRIDE + distance. A search radius cannot reach another node's keys.
EDGE_STRIDE = 256
# Probes are searched in batches whose trees total about this many nodes, to bound the frontier.
MAX_FRONTIER = 2_000_000


@dataclass(frozen=True)
class Forest:
    """BK-trees of the given ``sizes``, stored contiguously with each tree's root first.

    ``parents`` holds each node's parent index relative to its tree, or -1 for a root.
    """

    values: np.ndarray
    parents: np.ndarray
    sizes: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray, sizes: np.ndarray) -> "Forest":
        """Build the trees level by level. The first value on each edge becomes the child node."""
        roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        parents = np.full(len(values), -1)
        pending = np.flatnonzero(roots != np.arange(len(values)))
        nodes = roots[pending]
        while len(pending):
            edges = nodes * EDGE_STRIDE + hamming(values[pending], values[nodes])
            _, first_idx, inverse_idx = np.unique(
                edges, return_index=True, return_inverse=True
            )
            children = pending[first_idx]
            parents[children] = nodes[first_idx] - roots[children]
            still_pending = pending != children[inverse_idx]
            pending = pending[still_pending]
            nodes = children[inverse_idx][still_pending]
        return cls(values, parents, sizes)

    def search(
        self, probes: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each probe's tree, yielding probe and node indices of matches within ``radius``."""
        roots = lengths_to_offsets(self.sizes)[:-1]
        children = np.flatnonzero(self.parents >= 0)
        parents = (self.parents + np.repeat(roots, self.sizes))[children]
        edges = parents * EDGE_STRIDE + hamming(
            self.values[children], self.values[parents]
        )
        order = np.argsort(edges)
        edges, children = edges[order], children[order]
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(self.sizes[tree_ids]) // MAX_FRONTIER)) + 1
        )
        for probe_idx in np.split(np.arange(len(probes)), boundaries):
            nodes = roots[tree_ids[probe_idx]]
            while len(probe_idx):
                distance = hamming(probes[probe_idx], self.values[nodes])
                yield probe_idx[distance <= radius], nodes[distance <= radius]
                low = np.searchsorted(edges, nodes * EDGE_STRIDE + distance - radius)
                high = np.searchsorted(
                    edges, nodes * EDGE_STRIDE + distance + radius, "right"
                )
                probe_idx = np.repeat(probe_idx, high - low)
                nodes = children[concat_ranges(low, high - low)]


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance (number of differing bits)."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)

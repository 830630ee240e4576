"""Array-backed BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched breadth-first."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from plumbline.llm.ranges import concatenated_ranges

# An edge ID is parent * _FANOUT + distance, where distance ranges from 0 to 64.
_FANOUT = 65
# Number of probes searched per batch, which bounds the (probe, node) pairs held in memory.
_PROBE_BATCH_SIZE = 256


class BKForest(NamedTuple):
    """One BK-tree per key. All nodes in a child's subtree share a Hamming distance to the parent, which labels the edge.

    Nodes are indexed in level order: first the roots in the order of ``keys``, then one node per entry in ``edges``.
    """

    keys: np.ndarray
    edges: np.ndarray
    prints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        """Build a forest from one or more fingerprints, inserting each into the tree for its key."""
        order = np.argsort(fingerprints)
        pending, slots = fingerprints[order], keys[order]
        level_slots = []
        level_fingerprints = []
        num_nodes = 0
        while len(pending):
            # The first fingerprint in each free slot becomes a node; the rest move down into its subtree.
            unique_slots, first_indices, parents = np.unique(
                slots, return_index=True, return_inverse=True
            )
            level_slots.append(unique_slots)
            level_fingerprints.append(pending[first_indices])
            slots = (num_nodes + parents) * _FANOUT + hamming_distance(
                pending, pending[first_indices][parents]
            )
            pending = np.delete(pending, first_indices)
            slots = np.delete(slots, first_indices)
            num_nodes = num_nodes + len(unique_slots)
        return cls(
            *np.split(np.concatenate(level_slots), [len(level_slots[0])]),
            np.concatenate(level_fingerprints),
        )

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe, node) index arrays pairing each probe with all nodes within ``radius`` in its key's tree."""
        roots = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        probes_with_tree = np.flatnonzero(self.keys[roots] == keys)
        for batch_start in range(0, len(probes_with_tree), _PROBE_BATCH_SIZE):
            probes = probes_with_tree[batch_start : batch_start + _PROBE_BATCH_SIZE]
            nodes = roots[probes]
            while len(probes):
                distances = hamming_distance(fingerprints[probes], self.prints[nodes])
                yield probes[distances <= radius], nodes[distances <= radius]
                # By the triangle inequality, only edges labelled within the radius of this distance can lead to a match.
                starts = np.searchsorted(
                    self.edges, nodes * _FANOUT + np.maximum(distances - radius, 0)
                )
                ends = np.searchsorted(
                    self.edges,
                    nodes * _FANOUT + np.minimum(distances + radius, 64),
                    "right",
                )
                probes = np.repeat(probes, ends - starts)
                nodes = len(self.keys) + concatenated_ranges(starts, ends - starts)

    def spanning_links(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return edges with the same connected components as the ``search`` matches, at most one per fingerprint."""
        unique_fingerprints, vertex_ids = np.unique(
            np.concatenate([fingerprints, self.prints]), return_inverse=True
        )
        roots = np.arange(len(unique_fingerprints))
        for probes, nodes in self.search(keys, fingerprints, radius):
            left = roots[vertex_ids[probes]]
            right = roots[vertex_ids[len(fingerprints) + nodes]]
            while (needs_union := left != right).any():
                left = left[needs_union]
                right = right[needs_union]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
                left, right = roots[left], roots[right]
        is_non_root = roots != np.arange(len(unique_fingerprints))
        return unique_fingerprints[is_non_root], unique_fingerprints[roots[is_non_root]]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between two arrays of 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)

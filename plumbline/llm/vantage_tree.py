"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbor search over one shard of vectors."""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
# Relative slack on distance bounds. It far exceeds floating-point error, so rounding never prunes a true neighbor.
DISTANCE_TOLERANCE = 1e-9


class VantageTree(NamedTuple):
    """An array-backed complete binary tree. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    Each node covers a contiguous slice of ``points``. Its left child holds the half closer to its vantage point.
    """

    ids: np.ndarray
    points: np.ndarray
    vantages: np.ndarray  # vantage point of each internal node
    shells: (
        np.ndarray
    )  # per node, the min and max distance from its points to the parent's vantage point

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "VantageTree":
        """Build a tree from at least one point. The result depends on the input order."""
        n_leaves = 1 << ((len(ids) - 1) // LEAF_SIZE).bit_length()
        tree = cls(
            ids.copy(),
            points.copy(),
            np.zeros((n_leaves, points.shape[1])),
            np.zeros((2 * n_leaves, 2)),
        )
        for node in range(1, n_leaves):
            span = tree._span(node)
            node_points = tree.points[span]
            tree.vantages[node] = select_vantage_point(node_points)
            dists = distances(node_points, tree.vantages[node])
            order = dists.argsort(kind="stable")
            tree.ids[span], tree.points[span] = (
                tree.ids[span][order],
                node_points[order],
            )
            inner, outer = np.split(
                dists[order], [tree._span(2 * node).stop - span.start]
            )
            tree.shells[2 * node], tree.shells[2 * node + 1] = (
                inner[[0, -1]],
                outer[[0, -1]],
            )
        return tree

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        approx_factor: float,
        radii: np.ndarray | float = np.inf,
    ) -> "Nearest":
        """Find each query's ``k`` nearest neighbors within its radius, excluding points with the query's own ID.

        By the triangle inequality, the distance from a query to a node's shell is a lower bound for all of the node's
        points. The node is pruned if ``approx_factor`` times that bound exceeds the radius or the current ``k``-th
        distance. A factor of 1 gives exact results.
        """
        n_leaves = len(self.vantages)
        neighbors = Nearest(query_ids, queries, k, radii)
        query_leaves = np.ones(len(queries), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            query_leaves = 2 * query_leaves + (
                distances(queries, self.vantages[query_leaves])
                > self.shells[2 * query_leaves, 1]
            )
        for leaf in np.unique(query_leaves).tolist():
            neighbors.meet(
                np.flatnonzero(query_leaves == leaf),
                self.ids[self._span(leaf)],
                self.points[self._span(leaf)],
            )

        def visit(node: int, query_idx: np.ndarray) -> None:
            if node >= n_leaves:
                neighbors.meet(
                    query_idx[query_leaves[query_idx] != node],
                    self.ids[self._span(node)],
                    self.points[self._span(node)],
                )
                return
            dists = distances(queries[query_idx], self.vantages[node])
            for child in (2 * node, 2 * node + 1):
                min_dist, max_dist = self.shells[child]
                lower_bound = np.maximum(
                    min_dist - dists, dists - max_dist
                ) - DISTANCE_TOLERANCE * (dists + max_dist)
                active_idx = query_idx[
                    approx_factor * lower_bound <= neighbors.radii[query_idx]
                ]
                if len(active_idx):
                    visit(child, active_idx)

        visit(1, np.arange(len(queries)))
        return neighbors

    def _span(self, node: int) -> slice:
        depth = node.bit_length() - 1
        offset = node - (1 << depth)
        return slice(
            offset * len(self.ids) >> depth, (offset + 1) * len(self.ids) >> depth
        )


class Nearest:
    """The running top-k neighbors of each query, ordered by distance and then ID. Empty slots have infinite distance."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        radii: np.ndarray | float,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._squares = np.einsum("ij,ij->i", queries, queries)
        self.radii = np.full(len(queries), radii)
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0

    def meet(self, query_idx: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Update the selected queries' neighbors from a leaf. A matrix product prefilters pairs for exact comparison."""
        self.comparisons += len(query_idx) * len(ids)
        queries = self._queries[query_idx]
        sq_norm_sums = self._squares[query_idx, None] + np.einsum(
            "ij,ij->i", points, points
        )
        is_candidate = (
            sq_norm_sums * (1 - DISTANCE_TOLERANCE) - 2 * (queries @ points.T)
            <= self.radii[query_idx, None] ** 2
        )
        is_candidate &= self._query_ids[query_idx, None] != ids
        has_candidates = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidates]
        queries = queries[has_candidates]
        is_candidate = is_candidate[has_candidates]
        rows, columns = np.nonzero(is_candidate)
        exact_distances = np.full(is_candidate.shape, np.inf)
        exact_distances[rows, columns] = distances(queries[rows], points[columns])
        all_distances = np.hstack([self.distances[query_idx], exact_distances])
        all_ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, is_candidate.shape)]
        )
        top_k_idx = np.lexsort((all_ids, all_distances))[:, : self.ids.shape[1]]
        self.distances[query_idx] = np.take_along_axis(all_distances, top_k_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(all_ids, top_k_idx, axis=1)
        self.radii[query_idx] = np.minimum(
            self.radii[query_idx], self.distances[query_idx, -1]
        )


def select_vantage_point(points: np.ndarray) -> np.ndarray:
    """Return the point farthest from the centroid, a heuristic for maximizing the spread of distances."""
    return points[distances(points, points.mean(axis=0)).argmax()]


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances."""
    differences = left - right
    return np.sqrt(np.square(differences, out=differences).sum(axis=-1))

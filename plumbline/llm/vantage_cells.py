"""The top levels of a vantage-point tree, which partition the space into cells whose vectors are stored as shards."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from plumbline.llm.vantage_tree import (
    DISTANCE_TOLERANCE,
    distances,
    select_vantage_point,
)


class Cells(NamedTuple):
    """A complete binary tree, indexed like a ``VantageTree``. Its leaves are the cells, numbered from 0.

    A point belongs to a node's left child if its distance to the vantage point is at most the node's split radius
    (``cuts``). This holds for any point, so an unrepresentative sample skews cell sizes but never affects correctness.
    """

    vantages: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Partition the sample into ``2 ** depth`` cells of roughly equal size, as far as duplicate points allow."""
        cells = cls(np.zeros((1 << depth, sample.shape[1])), np.zeros(1 << depth))
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            if len(points := points_by_node.pop(node, ())):
                cells.vantages[node] = select_vantage_point(points)
                dists = distances(points, cells.vantages[node])
                cells.cuts[node] = split_radius = np.median(dists)
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[dists <= split_radius],
                    points[dists > split_radius],
                )
        return cells

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.cuts).bit_length() - 1):
            nodes = 2 * nodes + (
                distances(points, self.vantages[nodes]) > self.cuts[nodes]
            )
        return nodes - len(self.cuts)

    def in_reach(
        self, queries: np.ndarray, radii: np.ndarray, node: int = 1
    ) -> Iterator[int]:
        """Yield the cells that may contain a point within any query's search radius, pruning all other subtrees."""
        if node >= len(self.cuts):
            yield node - len(self.cuts)
            return
        for child in (2 * node, 2 * node + 1):
            if (in_range := self._gaps(child, queries) <= radii).any():
                yield from self.in_reach(queries[in_range], radii[in_range], child)

    def is_in_reach(
        self, cell: int, queries: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the queries for which the cell may contain a point within the search radius."""
        node = cell + len(self.cuts)
        in_range = np.ones(len(queries), bool)
        while node > 1:
            in_range &= self._gaps(node, queries) <= radii
            node //= 2
        return in_range

    def _gaps(self, node: int, queries: np.ndarray) -> np.ndarray:
        """Return a triangle-inequality lower bound on each query's distance to the node's side of its parent's split."""
        dists = distances(queries, self.vantages[node // 2])
        split_radius = self.cuts[node // 2]
        return (
            split_radius - dists if node % 2 else dists - split_radius
        ) - DISTANCE_TOLERANCE * (dists + split_radius)


# One cell covering the whole space, for vectors of any dimension.
SINGLE_CELL = Cells(np.zeros((1, 0)), np.zeros(1))

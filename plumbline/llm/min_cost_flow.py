"""Allocate words from overlapping pools to source quotas with a minimum-cost flow that minimises repetition."""

import math
from collections import deque
from collections.abc import Hashable, Mapping

# Number of per-word cost increments in one pass over a pool. More steps balance the load across pools more evenly.
STEPS_PER_PASS = 4

_ORIGIN, _SINK = 0, 1


class FlowNetwork:
    """A residual graph. Arc ``n ^ 1`` is the reverse of arc ``n``."""

    def __init__(self, n_nodes: int):
        self._leaving: list[list[int]] = [[] for _ in range(n_nodes)]
        self._head: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def add_arc(self, tail: int, head: int, capacity: int, cost: int = 0) -> int:
        """Add an arc and return its index."""
        arc = len(self._head)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc + 1)
        self._head += [head, tail]
        self._room += [capacity, 0]
        self._cost += [cost, -cost]
        return arc

    def flow(self, arc: int) -> int:
        return self._room[arc ^ 1]

    def saturate(self, origin: int, sink: int) -> None:
        """Compute a minimum-cost maximum flow, augmenting all paths of equal cost in one phase (Dinitz, 1970)."""
        while (distances := self._distances(origin, self._leaving, self._cost))[
            sink
        ] < math.inf:
            admissible_arcs = self._arcs_along(distances, self._leaving, self._cost)
            unit_lengths = [1] * len(self._head)
            while (levels := self._distances(origin, admissible_arcs, unit_lengths))[
                sink
            ] < math.inf:
                self._block(
                    origin,
                    sink,
                    self._arcs_along(levels, admissible_arcs, unit_lengths),
                )

    def _distances(
        self, origin: int, adjacency: list[list[int]], lengths: list[int]
    ) -> list[float]:
        """Return shortest-path distances over arcs with residual capacity.

        Uses queue-based Bellman-Ford because reverse arcs have negative costs.
        """
        distances = [math.inf] * len(adjacency)
        queue = deque([origin])
        distances[origin] = 0
        while queue:
            node = queue.popleft()
            for arc in adjacency[node]:
                if (
                    self._room[arc]
                    and (new_distance := distances[node] + lengths[arc])
                    < distances[self._head[arc]]
                ):
                    distances[self._head[arc]] = new_distance
                    queue.append(self._head[arc])
        return distances

    def _arcs_along(
        self, distances: list[float], adjacency: list[list[int]], lengths: list[int]
    ) -> list[list[int]]:
        return [
            [
                arc
                for arc in arcs
                if distance + lengths[arc] == distances[self._head[arc]]
            ]
            for distance, arcs in zip(distances, adjacency)
        ]

    def _block(self, origin: int, sink: int, remaining_arcs: list[list[int]]) -> None:
        """Push a blocking flow through the acyclic ``remaining_arcs``, pruning dead ends so they are not retried."""
        path: list[int] = []
        while remaining_arcs[origin]:
            node = self._head[path[-1]] if path else origin
            if node == sink:
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                path.clear()
            elif not remaining_arcs[node]:
                remaining_arcs[self._head[path.pop() ^ 1]].pop()
            elif self._room[remaining_arcs[node][-1]]:
                path.append(remaining_arcs[node][-1])
            else:
                remaining_arcs[node].pop()


def route(
    pool_sizes: Mapping[tuple, int], quotas: Mapping[Hashable, int], max_passes: int
) -> dict[tuple[tuple, Hashable], int]:
    """Return the words allocated per (pool, source). ``pool_sizes`` maps each pool's sources to its word count.

    Quotas are filled as far as ``max_passes`` over each pool allows. A pool's cost is convex in the number of passes,
    so no pool is repeated while a less-used pool could be sampled instead.
    """
    network = FlowNetwork(2 + len(quotas) + len(pool_sizes))
    source_nodes = {source: node for node, source in enumerate(quotas, 2)}
    for source, node in source_nodes.items():
        network.add_arc(node, _SINK, quotas[source])
    arcs = {}
    for node, (pool, n_words) in enumerate(pool_sizes.items(), 2 + len(quotas)):
        for step in range(max_passes * STEPS_PER_PASS):
            capacity = (
                step + 1
            ) * n_words // STEPS_PER_PASS - step * n_words // STEPS_PER_PASS
            network.add_arc(_ORIGIN, node, capacity, cost=2 * step + 1)
        for source in pool:
            arcs[pool, source] = network.add_arc(
                node, source_nodes[source], max_passes * n_words
            )
    network.saturate(_ORIGIN, _SINK)
    return {pair: network.flow(arc) for pair, arc in arcs.items()}

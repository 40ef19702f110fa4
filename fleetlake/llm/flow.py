"""Data mix planning: per-source targets and a min-cost flow that allocates words to meet them.

The plan has one entry per membership pattern (the set of sources containing a document), so its
size does not depend on the number of documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of times a pattern's marginal cost per word increases during one pass over it.
COST_STEPS_PER_PASS = 16


def allocate_capped_targets(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate `total` by weight, redistributing any excess over a cap to the other sources."""
    targets = dict.fromkeys(caps, 0.0)
    active_sources = sorted(
        (s for s in caps if weights[s] > 0), key=lambda s: caps[s] / weights[s]
    )
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        targets[source] = min(
            float(caps[source]), total * weights[source] / remaining_weight
        )
        if targets[source] == caps[source]:
            total -= caps[source]
            remaining_weight -= weights[source]
    return targets


def solve_word_allocation(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Allocate each pattern's words to its sources by solving a min-cost max-flow problem.

    Words flow from a supply node through patterns and their sources into the quotas. Each pattern
    is supplied by parallel arcs of increasing cost, each with capacity for a fraction of a pass,
    which makes its cost convex: about size * passes ** 2. All other arcs have zero cost, so any
    augmenting path through the cheapest usable supply arc is a shortest one. The successive
    shortest path algorithm therefore fills the supply arcs in cost order.
    """
    network = _ResidualNetwork(quotas)
    for step in range(max_repeats * COST_STEPS_PER_PASS):
        for pattern, size in sizes.items():
            capacity = (
                size * (step + 1) // COST_STEPS_PER_PASS
                - size * step // COST_STEPS_PER_PASS
            )
            while capacity and (flow := network.augment(pattern, capacity)):
                capacity -= flow
    return {
        pattern: {
            source: network.received[source].get(pattern, 0) for source in pattern
        }
        for pattern in sizes
    }


class _ResidualNetwork:
    """Current flow state. A saturated source can accept flow if its existing inflow is rerouted."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.received: dict[Source, dict[SourcePattern, int]] = defaultdict(dict)
        self._unmet = dict(quotas)
        self._dead_ends: set[Source] = set()

    def augment(self, start: SourcePattern, capacity: int) -> int:
        """Push up to `capacity` words from `start` along one path and return the amount pushed."""
        path = self._find_path(start)
        if not path:
            return 0
        end = path[-1][1]
        reverse_arcs = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        flow = min(
            capacity,
            self._unmet[end],
            *(self.received[s][pattern] for pattern, s in reverse_arcs),
        )
        for pattern, source in path:
            self.received[source][pattern] = (
                self.received[source].get(pattern, 0) + flow
            )
        for pattern, source in reverse_arcs:
            self.received[source][pattern] -= flow
        self._unmet[end] -= flow
        return flow

    def _find_path(self, start: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find a path of (pattern, source) arcs to an unmet quota using breadth-first search."""
        queue = deque(
            [(start, source)] for source in start if source not in self._dead_ends
        )
        visited = set(start)
        while queue:
            path = queue.popleft()
            current = path[-1][1]
            if self._unmet[current]:
                return path
            for pattern, flow in self.received[current].items():
                for source in pattern if flow else ():
                    if source not in visited and source not in self._dead_ends:
                        visited.add(source)
                        queue.append([*path, (pattern, source)])
        self._dead_ends |= visited
        return []

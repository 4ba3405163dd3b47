"""Data mixture optimization: compute each source's quota and allocate words to meet it.

A *pattern* is the tuple of sources that a set of documents belongs to. This module works on totals
per pattern or source, never on individual documents.
"""

from collections import deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# The cost per word increases this many times per epoch, which spreads repetition evenly.
COST_STEPS_PER_EPOCH = 8


def allocate_capped_shares(
    budget: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Split `budget` by weight, redistributing any excess over a cap to the others by weight."""
    weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    shares = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(weights.values())
    for source in sorted(weights, key=lambda source: caps[source] / weights[source]):
        shares[source] = min(
            Fraction(caps[source]), budget * weights[source] / remaining_weight
        )
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Return how many words each source takes from each pattern, using min-cost max-flow.

    A pattern can supply its words up to `max_epochs` times to any of its sources, in steps of
    increasing cost. Only the steps have costs, so the shortest augmenting path always starts with
    the cheapest step that can still reach an unfilled quota.
    """
    network = _FlowNetwork(quotas)
    active_patterns = list(sizes)
    for step in range(max_epochs * COST_STEPS_PER_EPOCH):
        fully_routed = []
        for pattern in active_patterns:
            start, end = (
                sizes[pattern] * n // COST_STEPS_PER_EPOCH for n in (step, step + 1)
            )
            if network.push(pattern, end - start):
                fully_routed.append(pattern)
        active_patterns = fully_routed
    return {
        source: {pattern: words for pattern, words in inflow.items() if words}
        for source, inflow in network.flows.items()
    }


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]):
        self.room = dict(quotas)
        self.flows: dict[Source, dict[Pattern, int]] = {source: {} for source in quotas}
        self._dead_ends: set[Source] = set()

    def push(self, pattern: Pattern, supply: int) -> bool:
        """Route up to `supply` words from `pattern` to quotas. Return whether all were routed."""
        while supply and (path := self._path_from(pattern)):
            back_edges = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            target = path[-1][1]
            amount = min(
                supply, self.room[target], *(self.flows[s][p] for p, s in back_edges)
            )
            for supplier, source in path:
                self.flows[source][supplier] = (
                    self.flows[source].get(supplier, 0) + amount
                )
            for supplier, source in back_edges:
                self.flows[source][supplier] -= amount
            self.room[target] -= amount
            supply -= amount
        return not supply

    def _path_from(self, pattern: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to a source with remaining capacity, by breadth-first search.

        Each edge after the first reroutes its pattern's flow away from the previous edge's source.
        """
        paths = deque(
            [(pattern, source)] for source in pattern if source not in self._dead_ends
        )
        visited = set(pattern)
        for path in paths:
            if self.room[path[-1][1]]:
                return path
        while paths:
            path = paths.popleft()
            for supplier in (
                p for p, words in self.flows[path[-1][1]].items() if words
            ):
                for source in supplier:
                    if source not in visited and source not in self._dead_ends:
                        if self.room[source]:
                            return [*path, (supplier, source)]
                        visited.add(source)
                        paths.append([*path, (supplier, source)])
        self._dead_ends |= visited
        return []

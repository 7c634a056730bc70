"""Minimum-cost paths through a small automaton, with ties broken by the lexicographically smallest symbol sequence.

Paths are persistent data structures: an extended path links to its prefix instead of copying it. Both taking a step
and breaking a tie therefore cost time and memory logarithmic in the path length.
"""

from collections.abc import Iterable
from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1


class Transition(NamedTuple):
    """A weighted transition between two states. If ``symbol`` is None, nothing is appended to the path."""

    source: int
    target: int
    cost: int
    symbol: int | None


class Trail:
    """The last node of a path, with a rolling hash of all its symbols.

    ``ancestors`` is a binary lifting table: ``ancestors[k]`` is ``2**k`` nodes back.
    """

    __slots__ = ("ancestors", "hash", "length", "state", "symbol")

    def __init__(self, state: int, symbol: int = 0, parent: "Trail | None" = None):
        self.state = state
        self.symbol = symbol
        self.ancestors = []
        self.length = parent.length + 1 if parent else 0
        self.hash = (
            (parent.hash * HASH_BASE + symbol + 1) % HASH_MODULUS if parent else 0
        )
        while parent:
            level = len(self.ancestors)
            self.ancestors.append(parent)
            parent = parent.ancestors[level] if level < len(parent.ancestors) else None

    def nodes(self) -> list["Trail"]:
        """Return one node per symbol, in path order."""
        path_nodes, node = [], self
        while node.length:
            path_nodes.append(node)
            node = node.ancestors[0]
        return path_nodes[::-1]

    def prefix(self, length: int) -> "Trail":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: "Trail") -> bool:
        """Compare paths lexicographically, using binary search over hashes to find the longest common prefix.

        Different hashes guarantee a mismatch, but equal hashes may be a collision. The prefix is therefore verified
        symbol by symbol back to the common ancestor, which is the very next node unless hashes collided.
        """
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        difference = self.length - other.length
        while left is not right and left.length:
            difference = left.symbol - right.symbol or difference
            left = left.ancestors[0]
            right = right.ancestors[0]
        return difference < 0


def find_min_cost_paths(
    steps: Iterable[Iterable[Transition]], start: int
) -> dict[int, tuple[int, Trail]]:
    """Return the minimum cost and its path from ``start`` to each reachable state, taking one transition per step."""
    best = {start: (0, Trail(start))}
    for transitions in steps:
        next_best = {}
        for source, target, cost, symbol in transitions:
            if source not in best:
                continue
            (path_cost, path), current = best[source], next_best.get(target)
            if current is None or path_cost + cost <= current[0]:
                candidate = path_cost + cost, (
                    path if symbol is None else Trail(target, symbol, path)
                )
                next_best[target] = (
                    candidate if current is None else min(current, candidate)
                )
        best = next_best
    return best


def compose_steps(steps: list[list[Transition]]) -> list[Transition]:
    """Collapse ``steps`` into a single step with the minimum-cost transition for each connected pair of states.

    Each transition's symbol is the lexicographic rank of its path among those from the same source.
    """
    transitions = []
    for source in sorted({transition.source for transition in steps[0]}):
        paths = sorted(
            find_min_cost_paths(steps, source).items(), key=lambda item: item[1][1]
        )
        transitions += [
            Transition(source, target, cost, rank)
            for rank, (target, (cost, _)) in enumerate(paths)
        ]
    return transitions

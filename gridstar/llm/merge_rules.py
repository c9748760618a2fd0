"""Byte-pair merge rules and the test that two tokens may stand side by side.

A sequence of tokens is the byte-pair encoding of its text exactly when each
adjacent pair encodes to itself.  That turns encoding into a search over
positions: whether a token may follow another depends on that pair alone, so
prefixes share their work.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

# Pairs remembered per process; cleared when full, so memory stays bounded.
PAIR_CACHE_SIZE = 1_000_000


class MergeRules:
    """``rank(a, b)`` gives the priority of joining two symbols, lowest first, or None."""

    def __init__(self, rank: Callable[[str, str], float | None], remembered: int = PAIR_CACHE_SIZE):
        self._rank, self._remembered = rank, remembered
        self._pairs: dict[tuple[str, str], bool] = {}

    def merge(self, symbols: Sequence[str]) -> list[str]:
        """Join the best-ranked adjacent pair, leftmost first, until none is left."""
        parts = list(symbols)
        while len(parts) > 1:
            ranked = [(r, i) for i in range(len(parts) - 1) if (r := self._rank(parts[i], parts[i + 1])) is not None]
            if not ranked:
                break
            _, at = min(ranked)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str, symbols: Callable[[str], Sequence[str]] = list) -> bool:
        """True when ``left`` followed by ``right`` is how their joint text is encoded."""
        key = (left, right)
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) >= self._remembered:
                self._pairs.clear()
            known = self._pairs[key] = self.merge([*symbols(left), *symbols(right)]) == [left, right]
        return known

"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


class Aligner:
    """Aligns sequences against an indexed ``base``, in time that scales with their length rather than the base's."""

    def __init__(self, base: Sequence[Hashable]):
        self._base = base
        self._places: dict[Hashable, list[int]] = {}
        for position, item in enumerate(base):
            self._places.setdefault(item, []).append(position)

    def common_blocks(self, other: Sequence[Hashable]) -> list[tuple[int, int, int]]:
        """Return the matching blocks as tuples of (start in ``other``, start in the base, length)."""
        indexed_matches = enumerate(sorted(self._matches(other)))
        runs = (
            list(run)
            for _, run in groupby(
                indexed_matches, lambda x: (x[1][0] - x[0], x[1][1] - x[0])
            )
        )
        return [(*run[0][1], len(run)) for run in runs]

    def _matches(self, other: Sequence[Hashable]) -> list[Match]:
        base, matches = self._base, []
        gaps = [(0, len(other), 0, len(base))]
        while gaps:
            start, stop, base_start, base_stop = gaps.pop()
            while (
                start < stop
                and base_start < base_stop
                and other[start] == base[base_start]
            ):
                matches.append((start, base_start))
                start, base_start = start + 1, base_start + 1
            while (
                start < stop
                and base_start < base_stop
                and other[stop - 1] == base[base_stop - 1]
            ):
                stop, base_stop = stop - 1, base_stop - 1
                matches.append((stop, base_stop))
            if anchors := _longest_increasing_subsequence(
                self._unique_matches(other, start, stop, base_start, base_stop)
            ):
                matches += anchors
                bounds = pairwise(
                    [(start - 1, base_start - 1), *anchors, (stop, base_stop)]
                )
                gaps += [
                    (a + 1, b, base_a + 1, base_b)
                    for (a, base_a), (b, base_b) in bounds
                    if b - a > 1
                ]
        return matches

    def _unique_matches(
        self,
        other: Sequence[Hashable],
        start: int,
        stop: int,
        base_start: int,
        base_stop: int,
    ) -> list[Match]:
        counts = Counter(other[start:stop])
        matches = []
        for i in range(start, stop):
            if counts[other[i]] == 1 and (positions := self._places.get(other[i])):
                first = bisect_left(positions, base_start)
                if bisect_left(positions, base_stop) - first == 1:
                    matches.append((i, positions[first]))
        return matches


def _longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence of matches with increasing base positions, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, base_position) in enumerate(matches):
        pile = bisect_left(pile_tops, base_position, key=lambda top: matches[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(matches[index])
        index = predecessors[index]
    return subsequence[::-1]

"""Per-segment polyline simplification: select a few vertices that approximate a curve within a tolerance.

The module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_START_BATCH_SIZE = 1024
_SHORT_LINE_SPAN = 32
_BEAM_WIDTHS = (8, 32, 128)


def vertices(
    times: np.ndarray, values: np.ndarray, tolerance: float
) -> tuple[np.ndarray]:
    """Flag the vertices of a polyline that fits all points within ``tolerance``, using at most twice the minimum."""
    return (
        _CurveSimplifier(times, values, tolerance).simplify(
            np.ones(len(times), bool), width=1
        ),
    )


def outline(
    times: np.ndarray, values: np.ndarray, eligible: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Flag vertices among the ``eligible`` points, and the points that constrain any further simplification.

    A line within tolerance of the convex hull of some points is within tolerance of them all. The second mask (the
    vertices and the hulls between them) can therefore represent the whole segment when segments are merged.
    """
    eligible_span = slice(eligible.argmax(), len(eligible) - eligible[::-1].argmax())
    chosen = eligible.copy()
    if eligible.any():
        chosen[eligible_span] = _CurveSimplifier(
            times[eligible_span], values[eligible_span], tolerance
        ).simplify(eligible[eligible_span], width=16)
    return chosen, _mark_upper_hulls(times, values, chosen) | _mark_upper_hulls(
        times, -values, chosen
    )


def least_vertices(
    times: np.ndarray,
    values: np.ndarray,
    is_end: np.ndarray,
    chosen: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray]:
    """Return, on every row, a lower bound on this segment's vertex count in any simplification of the whole curve.

    ``is_end`` flags the endpoints of the whole curve. Elsewhere a line may enter or leave the segment between points.
    The bound is recomputed with wider beams while it is below half the number of ``chosen`` points.
    """
    simplifier = _CurveSimplifier(times, values, tolerance)
    target_bound = chosen.sum() / 2
    for width in _BEAM_WIDTHS:
        if (
            bound := simplifier.lower_bound(width, is_end[0], is_end[-1])
        ) >= target_bound:
            break
    return (np.full(len(times), bound),)


class _CurveSimplifier:
    def __init__(self, times: np.ndarray, values: np.ndarray, tolerance: float):
        self._last = len(times) - 1
        self._lines = _FeasibleLines(times, values, tolerance)

    def simplify(self, eligible: np.ndarray, width: int) -> np.ndarray:
        """Return a vertex mask, widening the beam search until it is exhaustive or within twice the lower bound."""
        is_eligible = eligible.tolist()
        path, is_exhaustive = self._short_path(is_eligible, width)
        while not is_exhaustive and not 0 < len(path) <= 2 * self.lower_bound(
            max(width, _BEAM_WIDTHS[0])
        ):
            width *= 4
            path, is_exhaustive = self._short_path(is_eligible, width)
        is_vertex = np.zeros(len(eligible), bool)
        is_vertex[path or eligible] = True
        return is_vertex

    def lower_bound(
        self, width: int, fixed_start: bool = True, fixed_end: bool = True
    ) -> int:
        """Return a lower bound on the vertex count, letting each vertex be any point up to the farthest reachable.

        Reach is computed exactly for the last ``width`` candidates. For earlier candidates it is overestimated,
        using the fact that their lines must fit the point just before those ``width``.
        """
        count = 1
        first = 0
        farthest = 0 if fixed_start else self._lines.straight_until(0)
        if farthest == self._last and not fixed_start and not fixed_end:
            return 0
        while farthest < self._last:
            starts = range(max(first, farthest - width + 1), farthest + 1)
            earlier_reach = (
                self._lines.straight_until(starts[0] - 1) if starts[0] > first else 0
            )
            if not fixed_end and self._last in (
                earlier_reach,
                *map(self._lines.horizon, starts),
            ):
                break
            max_reach = max(
                earlier_reach, *(self._lines.ends(start)[-1] for start in starts)
            )
            count = count + 1
            first = farthest + 1
            farthest = int(max_reach)
        return count

    def _short_path(
        self, is_eligible: list[bool], width: int
    ) -> tuple[list[int], bool]:
        """Run a beam search that expands up to ``width`` points per level, always including the farthest.

        Return the path and whether the search was exhaustive.
        """
        predecessors, frontier, is_exhaustive = {0: 0}, [0], True
        while frontier and frontier[0] < self._last:
            is_exhaustive &= len(frontier) <= width
            discovered: dict[int, int] = {}
            for start in frontier[:: math.ceil(len(frontier) / width)]:
                ends = self._lines.ends(start).tolist()
                discovered |= {
                    end: start
                    for end in ends
                    if is_eligible[end] and end not in predecessors
                }
            predecessors |= discovered
            frontier = sorted(discovered, reverse=True)
        path = frontier[:1]
        while path and path[-1]:
            path.append(predecessors[path[-1]])
        return path, is_exhaustive


@dataclass
class _FeasibleLines:
    """The lines from each point that stay within ``tolerance``. Short lines are computed in batches and cached."""

    times: np.ndarray
    values: np.ndarray
    tolerance: float
    _blocks: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def ends(self, start: int) -> np.ndarray:
        """Return the indices at which a feasible line from ``start`` can end."""
        return start + 1 + self._from(start)[0].nonzero()[0]

    def horizon(self, start: int) -> int:
        """Return the last index up to which a line from ``start`` can stay within tolerance."""
        return start + int(self._from(start)[1])

    def straight_until(self, start: int) -> int:
        """Return the last index of the longest run from ``start`` that a single line fits within tolerance.

        The line need not pass through any point. Its slope is found by bisection: when a trial slope fails, the two
        conflicting points show whether to search higher or lower.
        """
        min_slope = -math.inf
        max_slope = math.inf
        slope = 0.0
        max_offset = 0
        lookahead = _SHORT_LINE_SPAN
        while min_slope < slope < max_slope:
            time_deltas = self.times[start : start + lookahead] - self.times[start]
            residuals = (
                self.values[start : start + lookahead]
                - self.values[start]
                - slope * time_deltas
            )
            violation_index = int(
                (
                    np.maximum.accumulate(residuals) - np.minimum.accumulate(residuals)
                    > 2 * self.tolerance
                ).argmax()
            )
            if not violation_index and len(time_deltas) < lookahead:
                return len(self.times) - 1
            if not violation_index:
                lookahead *= 4
                continue
            conflict_index = np.abs(
                residuals[:violation_index] - residuals[violation_index]
            ).argmax()
            residual_gap = residuals[violation_index] - residuals[conflict_index]
            time_span = time_deltas[violation_index] - time_deltas[conflict_index]
            min_slope = max(
                min_slope, slope + (residual_gap - 2 * self.tolerance) / time_span
            )
            max_slope = min(
                max_slope, slope + (residual_gap + 2 * self.tolerance) / time_span
            )
            slope = (min_slope + max_slope) / 2
            max_offset = max(max_offset, violation_index - 1)
        return start + max_offset

    def _from(self, start: int) -> tuple[np.ndarray, int]:
        block, row = divmod(start, _START_BATCH_SIZE)
        if block not in self._blocks:
            starts = np.arange(
                start - row, min(start - row + _START_BATCH_SIZE, len(self.times))
            )
            self._blocks[block] = self._scan(starts, _SHORT_LINE_SPAN)
        is_feasible_end, fit_counts, lookahead = *self._blocks[block], _SHORT_LINE_SPAN
        while fit_counts[row] == lookahead:
            lookahead, row = 4 * lookahead, 0
            is_feasible_end, fit_counts = self._scan(
                np.array([start]), min(lookahead, len(self.times) - start)
            )
        return is_feasible_end[row], fit_counts[row]

    def _scan(
        self, starts: np.ndarray, lookahead: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each start, flag feasible endpoints among the next ``lookahead`` points and count those a line can fit."""
        indices = starts[:, None] + np.arange(1, lookahead + 1)
        in_bounds = indices < len(self.times)
        time_deltas = np.where(
            in_bounds,
            self.times.take(indices, mode="clip") - self.times[starts, None],
            1,
        )
        value_deltas = (
            self.values.take(indices, mode="clip") - self.values[starts, None]
        )
        min_slope = np.maximum.accumulate(
            (value_deltas - self.tolerance) / time_deltas, axis=1
        )
        max_slope = np.minimum.accumulate(
            (value_deltas + self.tolerance) / time_deltas, axis=1
        )
        slope = value_deltas / time_deltas
        return in_bounds & (min_slope <= slope) & (slope <= max_slope), (
            in_bounds & (min_slope <= max_slope)
        ).sum(axis=1)


def _mark_upper_hulls(
    times: np.ndarray, values: np.ndarray, is_vertex: np.ndarray
) -> np.ndarray:
    """Flag the vertices and the upper convex hulls between them. The mask may include a few extra points."""
    candidates = np.arange(len(times))
    while True:
        slopes = np.diff(values[candidates]) / np.diff(times[candidates])
        non_hull_indices = 1 + np.flatnonzero(
            (slopes[:-1] <= slopes[1:]) & ~is_vertex[candidates[1:-1]]
        )
        candidates = np.delete(candidates, non_hull_indices)
        if 32 * len(non_hull_indices) <= len(candidates):
            return np.isin(np.arange(len(times)), candidates)

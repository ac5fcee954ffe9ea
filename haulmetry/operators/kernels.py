"""NumPy kernels for per-segment sequential calculations that window functions cannot express.

Spark partitions, shuffles and sorts the rows; these functions receive ordered NumPy arrays inside a
task. The module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_START_COLUMN = "_opens_segment"

Kernel = Callable[..., Sequence[np.ndarray]]
Batches = Iterable[pa.RecordBatch]


def per_segment(
    kernel: Kernel, input_cols: Sequence[str], output_cols: Sequence[str]
) -> Callable[[Batches], Batches]:
    """Adapt ``kernel`` to ``mapInArrow`` over sorted rows, appending its results as columns.

    Most trucks have only a few dozen rows, so each Arrow batch holds many segments. The overhead of
    one batch per group, as in ``applyInPandas``, would exceed the cost of the calculation.
    """

    def apply_kernel(batches: Batches) -> Batches:
        for table in _align_batches_to_segments(batches):
            offsets = [
                *np.flatnonzero(table[SEGMENT_START_COLUMN].to_numpy()),
                table.num_rows,
            ]
            arrays = [table[name].to_numpy() for name in input_cols]
            results = [
                kernel(*(array[start:end] for array in arrays))
                for start, end in pairwise(offsets)
            ]
            new_columns = [pa.array(np.concatenate(chunks)) for chunks in zip(*results)]
            yield from pa.table(
                table.drop_columns(SEGMENT_START_COLUMN).columns + new_columns,
                list(output_cols),
            ).to_batches()

    return apply_kernel


def _align_batches_to_segments(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches into tables that contain only complete segments."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        segment_starts = np.flatnonzero(
            batch[SEGMENT_START_COLUMN].to_numpy(zero_copy_only=False)
        )
        if len(segment_starts) and (pending or segment_starts[-1] > 0):
            yield pa.Table.from_batches([*pending, batch.slice(0, segment_starts[-1])])
            pending = [batch.slice(segment_starts[-1])]
        elif batch.num_rows:
            pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def linear_recurrence(
    decay: np.ndarray, gain: np.ndarray, initial: np.ndarray
) -> tuple[np.ndarray]:
    """Solve ``value = decay * value + gain``, starting from ``initial[0]``, with a recursive-doubling prefix scan."""
    decay = decay.astype(float)
    value = gain.astype(float)
    value[0] += decay[0] * initial[0]
    stride = 1
    while decay[stride:].any():
        value[stride:] += decay[stride:] * value[:-stride]
        decay[stride:] *= decay[:-stride]
        stride *= 2
    return (value,)


def dry_steps(
    tanks: np.ndarray, rest: np.ndarray, known_dry: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the steps that empty the tank, starting at the first ``known_dry``, and count refuels before each step.

    Cumulative fuel use is given as whole ``tanks`` plus the remainder ``rest``. Every flagged step triggers a refuel.
    """
    is_empty = np.zeros(len(tanks), dtype=bool)
    next_refuel = _find_next_refuel_indices(tanks, rest)
    step = known_dry.argmax() if known_dry.any() else len(is_empty)
    while step < len(is_empty):
        is_empty[step] = True
        step = next_refuel[step]
    return is_empty, is_empty.cumsum() - is_empty


def next_due(tanks: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each step, assume it empties the tank and return the first cumulative refuel threshold after the segment."""
    next_refuel = _find_next_refuel_indices(tanks, rest)
    last_refuel = np.where(next_refuel < len(tanks), next_refuel, np.arange(len(tanks)))
    while not np.array_equal(later_refuel := last_refuel[last_refuel], last_refuel):
        last_refuel = later_refuel
    return tanks[last_refuel] + 1, rest[last_refuel]


def _find_next_refuel_indices(tanks: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """For each step, return the index of the first step whose cumulative fuel use is at least a full tank higher.

    Totals are encoded as complex numbers, which sort lexicographically with no loss of precision.
    """
    totals = tanks + 1j * rest
    return totals.searchsorted(totals + 1)

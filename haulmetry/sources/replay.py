"""Replay stored tables through a streaming job in their original order.

Watermarked or stateful jobs expect rows in approximate arrival order, but a table's files are
unordered. A replay splits the table into consecutive slices and restarts the job to process each
one, which also limits its state to the size of one slice. As with any micro-batch boundaries,
slice boundaries do not affect the job's result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.types import StructType

from haulmetry.operators.ranges import with_bucket_index
from haulmetry.sources.files import ManagedFolder, SharedPath
from haulmetry.sources.scratch import create_scratch_folder

ROWS_PER_SLICE = 1_000_000_000
MIN_SLICES = 2


class ReplayQueue:
    """A file-backed queue of slices, each released atomically to consumers of ``stream``.

    A slice ID is a tuple of the index of its ``enqueue`` call and its slice index within that call.
    """

    def __init__(self, folder: SharedPath, schema: StructType):
        self._folder = folder
        self._waiting = folder / "waiting"
        self._arrived = folder / "arrived"
        self._waiting.make_folder()
        self._arrived.make_folder()
        self.stream = folder.spark.readStream.schema(schema).parquet(
            f"{self._arrived}/*"
        )

    def enqueue(self, df: DataFrame) -> None:
        """Atomically enqueue ``df``, partitioned by its ``slice`` column."""
        staging_folder = ManagedFolder(self._folder, "draft")
        df.write.partitionBy("slice").parquet(f"{staging_folder}/rows")
        (staging_folder / "rows").rename_to(
            self._waiting / str(len(self._waiting.names()))
        )
        staging_folder.remove()

    def waiting(self) -> list[tuple[int, int]]:
        """Return the IDs of the pending slices, in order."""
        folders = (
            (index, name)
            for index in self._waiting.names()
            for name in (self._waiting / index).names()
        )
        return sorted(
            (int(index), int(name.removeprefix("slice=")))
            for index, name in folders
            if "=" in name
        )

    def released(self) -> int:
        """Return the number of released slices."""
        return len(self._arrived.names())

    def release(self, slice_id: tuple[int, int]) -> None:
        """Make a slice visible to the stream. This is a no-op for empty slices, which have no folder."""
        source = self._waiting / f"{slice_id[0]}/slice={slice_id[1]}"
        if source.exists():
            source.rename_to(self._arrived / f"{slice_id[0]}-{slice_id[1]}")


def replay(
    job: Callable[..., object],
    *tables: DataFrame,
    order: str | Sequence[str] = "broker_ts",
    slices: int | None = None,
) -> None:
    """Call ``job`` once per slice, passing one stream per table.

    ``job`` must process all available data and return. ``order`` is the name of a numeric or timestamp
    column, or one name per table. Slice boundaries are computed from the first table's quantiles.
    """
    spark = tables[0].sparkSession
    sort_keys = [
        col(name).cast("long")
        for name in ([order] * len(tables) if isinstance(order, str) else order)
    ]
    bounds = _compute_slice_bounds(tables[0], sort_keys[0], slices)

    queues = [
        ReplayQueue(
            SharedPath(spark, create_scratch_folder(spark, "replay")), table.schema
        )
        for table in tables
    ]
    for queue, table, sort_key in zip(queues, tables, sort_keys, strict=True):
        queue.enqueue(with_bucket_index(table, "slice", sort_key, bounds))
    for slice_index in range(len(bounds) + 1):
        for queue in queues:
            queue.release((0, slice_index))
        job(*(queue.stream for queue in queues))


def _compute_slice_bounds(
    table: DataFrame, sort_key: Column, slices: int | None
) -> list[str]:
    slices = slices or max(MIN_SLICES, math.ceil(table.count() / ROWS_PER_SLICE))
    if slices == 1:
        return []
    quantiles = percentile_approx(
        sort_key, [i / slices for i in range(1, slices)], accuracy=20 * slices
    )
    return [str(bound) for bound in sorted(set(table.agg(quantiles).first()[0] or []))]

"""Skew-aware ordered calculations per key that split hot keys across tasks.

``Window.partitionBy(key)`` sends all rows of a key to a single task. A ``Series`` instead range-partitions
each hot key into consecutive segments at sampled boundaries and runs the window per segment.
A small summary table with one row per segment then supplies the carryover from preceding
segments. Other keys are not split, so without hot keys the plan is just a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    last,
    lit,
    max_by,
    product,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from haulmetry.functions.columns import ColumnOrName
from haulmetry.operators import kernels
from haulmetry.operators.ranges import BOUND_JSON_OPTIONS, with_bucket_index
from haulmetry.operators.skew import (
    matches_key_fingerprints,
    key_hash,
    key_fingerprint,
    sample_for_skew,
)
from haulmetry.sources.scratch import materialize

SEGMENT_COLUMN = "_segment"
_UNSPLIT_SEGMENT = -1


@dataclass(frozen=True, eq=False)
class Series:
    """Rows grouped by ``keys`` and ordered by ``order``, which must be unique within a key.

    Every ``with_*`` method returns a series with more columns. Chained windows share one shuffle.
    ``split`` is a predicate matching the rows of split keys, or ``None`` if no key was split.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    split: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        like: DataFrame | None = None,
        drop_copies: bool = False,
    ) -> Series:
        """Split ``df`` into segments. With no ``keys``, the whole table is treated as one sequence.

        Segment boundaries are sampled from ``like`` if given. Pass the stored table that ``df`` was
        filtered or decoded from, so that sampling does not repeat that work. ``drop_copies``
        deduplicates rows on the key and order columns without an extra shuffle.
        """
        bounds = _sample_segment_bounds(df if like is None else like, keys, order_cols)
        if not keys:
            segmented_df = with_bucket_index(
                df, SEGMENT_COLUMN, _global_sort_key(keys, order_cols), list(bounds)
            )
        elif not bounds:
            segmented_df = df.withColumn(SEGMENT_COLUMN, lit(_UNSPLIT_SEGMENT))
        else:
            # Carryover is computed from the hot-key rows alone, so materialize them once.
            is_hot = matches_key_fingerprints(keys, bounds.values())
            hot_df = df.filter(is_hot).distinct() if drop_copies else df.filter(is_hot)
            materialized_df = materialize(
                with_bucket_index(
                    hot_df,
                    SEGMENT_COLUMN,
                    _global_sort_key(keys, order_cols),
                    list(bounds),
                )
            )
            segmented_df = (
                df.filter(~is_hot)
                .withColumn(SEGMENT_COLUMN, lit(_UNSPLIT_SEGMENT))
                .unionByName(materialized_df)
            )
        series = cls(
            segmented_df,
            tuple(keys),
            tuple(order_cols),
            col(SEGMENT_COLUMN) != _UNSPLIT_SEGMENT if bounds else None,
        )
        return series._without_copies() if drop_copies else series

    def to_frame(self) -> DataFrame:
        """Return the underlying DataFrame without the segment column."""
        return self.rows.drop(SEGMENT_COLUMN)

    def with_rows(self, df: DataFrame) -> Series:
        """Return a series with the same segments over ``df``, which must retain the key, order and segment columns."""
        return replace(self, rows=df)

    def with_columns(self, **columns: Column) -> Series:
        """Add ordinary per-row columns."""
        return self.with_rows(self.rows.withColumns(columns))

    def with_previous(self, *columns: str) -> Series:
        """Add the struct ``previous`` holding the previous row's ``columns``; null on a key's first row."""
        current = struct(*columns)
        return self._continued(
            self.rows.withColumn("previous", lag(current).over(self._window)),
            summaries={"previous": self._last(current)},
            inherited=lambda name: last(name).over(self._earlier_segments()),
            merge=lambda inherited, own: coalesce(own, inherited),
        )

    def with_running_sum(self, **values: ColumnOrName) -> Series:
        """Add the per-key running sum of each non-null value, including the current row."""
        df = self.rows.withColumns(
            {name: F.sum(value).over(self._so_far) for name, value in values.items()}
        )
        # Take floating-point totals from the ordered sum, so rounding cannot decrease a running sum at a boundary.
        summaries = {
            name: (
                F.sum(value)
                if isinstance(df.schema[name].dataType, IntegralType)
                else self._last(name)
            )
            for name, value in values.items()
        }
        return self._continued(
            df,
            summaries,
            lambda name: F.sum(name).over(self._earlier_segments()),
            _add_carryover,
        )

    def with_tally(self, count_col: str, cumulative_col: str, total_col: str) -> Series:
        """Add the running sum and the per-key total of ``count_col`` in one pass over the segments."""
        windows = {
            cumulative_col: self._so_far,
            total_col: Window.partitionBy(*self._group),
        }
        carryover = {
            cumulative_col: F.sum(cumulative_col).over(self._earlier_segments()),
            total_col: F.sum(total_col).over(Window.partitionBy(*self.keys))
            - col(total_col),
        }
        df = self.rows.withColumns(
            {name: F.sum(count_col).over(window) for name, window in windows.items()}
        )
        return self._continued(
            df, dict.fromkeys(windows, F.sum(count_col)), carryover.get, _add_carryover
        )

    def with_running_max(self, **values: ColumnOrName) -> Series:
        """Add the per-key running maximum of each value, including the current row and ignoring nulls."""
        df = self.rows.withColumns(
            {name: F.max(value).over(self._so_far) for name, value in values.items()}
        )
        summaries = {name: F.max(value) for name, value in values.items()}
        return self._continued(
            df,
            summaries,
            lambda name: F.max(name).over(self._earlier_segments()),
            greatest,
        )

    def with_overall(
        self, output_col: str, aggregate: Callable[[WindowSpec | None], Column]
    ) -> Series:
        """Add a per-key aggregate to every row of the key.

        ``aggregate`` builds the expression over the given window, or as a group aggregate when passed ``None``.
        """
        df = self.rows.withColumn(
            output_col, aggregate(Window.partitionBy(*self._group))
        )
        if self.split is None:
            return self.with_rows(df)
        key_aggregates = (
            self.rows.filter(self.split)
            .groupBy(*self.keys)
            .agg(
                aggregate(None).alias("_inherited"),
                collect_set(SEGMENT_COLUMN).alias(SEGMENT_COLUMN),
            )
            .withColumn(SEGMENT_COLUMN, explode(SEGMENT_COLUMN))
        )
        value = when(self.split, col("_inherited")).otherwise(col(output_col))
        return self.with_rows(
            self._inherit(df, key_aggregates)
            .withColumn(output_col, value)
            .drop("_inherited")
        )

    def with_trailing(self, length: int, **aggregates: Column) -> Series:
        """Add rolling aggregates over the preceding ``length`` rows, excluding the current row."""
        df = self.rows.withColumn("_own", lit(True))
        if self.split is not None:
            df = df.unionByName(
                self._rows_before_segments(length).withColumn("_own", lit(False))
            )
        window = self._window.rowsBetween(-length, -1)
        windowed_df = df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        return self.with_rows(windowed_df.filter("_own").drop("_own"))

    def with_recurrence(self, output_col: str, decay: Column, gain: Column) -> Series:
        """Add ``output_col`` as the recurrence ``y[i] = decay * y[i - 1] + gain``, starting from zero for each key."""
        terms = self.with_columns(_decay=decay, _gain=gain, _inherited=lit(0.0))
        if self.split is not None:
            # Each segment reduces to a single recurrence step: it scales the incoming value and adds its own gain.
            segment_coefficients = (
                terms.with_rows(terms.rows.filter(self.split))
                ._solved(output_col)
                .rows.groupBy(*self.keys, col(SEGMENT_COLUMN).alias("_place"))
                .agg(
                    product("_decay").alias("_decay"),
                    self._last(output_col).alias("_gain"),
                )
                .withColumns({SEGMENT_COLUMN: lit(0), "_inherited": lit(0.0)})
            )
            final_values = (
                Series(segment_coefficients, self.keys, ("_place",), None)
                ._solved(output_col)
                .with_previous(output_col)
                .rows
            )
            initial_values = final_values.withColumns(
                {
                    SEGMENT_COLUMN: col("_place"),
                    "_inherited": col("previous")[output_col],
                }
            )
            terms = terms.with_rows(
                self._inherit(terms.rows.drop("_inherited"), initial_values).fillna(
                    {"_inherited": 0.0}
                )
            )
        return self.with_rows(
            terms._solved(output_col).rows.drop("_decay", "_gain", "_inherited")
        )

    def with_computed(
        self, output_ddl: str, kernel: kernels.Kernel, *input_cols: str
    ) -> Series:
        """Add the columns declared in ``output_ddl``, computed in Python one segment at a time.

        ``kernel`` takes the segment's non-null ``input_cols`` as ordered NumPy arrays and returns one
        array per new column. It has no access to the key's other segments.
        """
        schema = StructType(
            self.rows.schema.fields + StructType.fromDDL(output_ddl).fields
        )
        flagged_df = self.rows.withColumn(
            kernels.SEGMENT_START_COLUMN, row_number().over(self._window) == 1
        )
        sorted_df = flagged_df.sortWithinPartitions(*self._group, *self.order)
        return self.with_rows(
            sorted_df.mapInArrow(
                kernels.per_segment(kernel, input_cols, schema.names), schema
            )
        )

    @property
    def _group(self) -> tuple[str, ...]:
        return (*self.keys, SEGMENT_COLUMN)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._group).orderBy(*self.order)

    @property
    def _so_far(self) -> WindowSpec:
        return self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _earlier_segments(
        self, frame_start: int = Window.unboundedPreceding
    ) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(SEGMENT_COLUMN)
            .rowsBetween(frame_start, -1)
        )

    def _last(self, value: ColumnOrName) -> Column:
        return max_by(value, struct(*self.order))

    def _without_copies(self) -> Series:
        sort_key = struct(*self.order)
        flagged_df = self.rows.withColumn(
            "_is_copy", lag(sort_key).over(self._window).eqNullSafe(sort_key)
        )
        return self.with_rows(flagged_df.filter("NOT _is_copy").drop("_is_copy"))

    def _solved(self, output_col: str) -> Series:
        return self.with_computed(
            f"{output_col} double",
            kernels.linear_recurrence,
            "_decay",
            "_gain",
            "_inherited",
        )

    def _continued(
        self,
        df: DataFrame,
        summaries: Mapping[str, Column],
        inherited: Callable[[str], Column],
        merge: Callable[[Column, Column], Column],
    ) -> Series:
        """Apply cross-segment carryover to columns of ``df`` that were computed independently per segment.

        ``summaries`` aggregates each segment to one value per column, ``inherited`` builds a window expression over
        those values that gives the segment's carryover, and ``merge`` combines it with each row's own value.
        """
        if self.split is None:
            return self.with_rows(df)
        carryover_df = (
            df.filter(self.split)
            .groupBy(*self._group)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .withColumn(
                "_inherited",
                struct(*(inherited(name).alias(name) for name in summaries)),
            )
        )
        merged_columns = {
            name: merge(col("_inherited")[name], col(name)) for name in summaries
        }
        return self.with_rows(
            self._inherit(df, carryover_df)
            .withColumns(merged_columns)
            .drop("_inherited")
        )

    def _inherit(self, df: DataFrame, carryover_df: DataFrame) -> DataFrame:
        """Broadcast-join ``_inherited`` from a table with one row per segment, bounded in size by ``MAX_SEGMENTS``."""
        join_key = struct(*self._group)
        broadcast_df = broadcast(
            carryover_df.select(join_key.alias("_group"), "_inherited")
        )
        return (
            df.withColumn("_group", join_key)
            .join(broadcast_df, "_group", "left")
            .drop("_group")
        )

    def _rows_before_segments(self, length: int) -> DataFrame:
        """For each segment of a split key, return copies of the preceding ``length`` rows assigned to that segment."""
        value_cols = [
            name
            for name in self.rows.columns
            if name not in (*self._group, *self.order)
        ]
        descending_window = Window.partitionBy(*self._group).orderBy(
            *map(desc, self.order)
        )
        preceding_tails = flatten(
            collect_list("_tail").over(self._earlier_segments(-length))
        )
        return (
            self.rows.filter(self.split)
            .withColumn("_from_end", row_number().over(descending_window))
            .filter(col("_from_end") <= length)
            .groupBy(*self._group)
            .agg(collect_list(struct(*self.order, *value_cols)).alias("_tail"))
            .withColumn(
                "_before", F.slice(sort_array(preceding_tails, asc=False), 1, length)
            )
            .select(*self._group, inline("_before"))
        )


def _add_carryover(inherited: Column, own: Column) -> Column:
    return coalesce(inherited + own, own)


def _global_sort_key(keys: Sequence[str], order_cols: Sequence[str]) -> Column:
    """Build a global sort key that keeps each key's rows contiguous, so a boundary splits only its own key."""
    return struct(key_hash(keys).alias("_key"), *order_cols)


def _sample_segment_bounds(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> dict[str, Row]:
    """Return the ascending, JSON-encoded segment boundaries of hot keys, each mapped to its key's fingerprint."""
    sample = sample_for_skew(df, [*keys, *order_cols])
    if sample is None:
        return {}
    bounds_df = (
        sample.rows.withColumn(
            "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
        )
        .filter(f"_place % {sample.per_segment} = 0")
        .select(
            key_fingerprint(df, keys),
            "_place",
            to_json(_global_sort_key(keys, order_cols), BOUND_JSON_OPTIONS),
        )
    )
    sorted_bounds = sorted(
        bounds_df.collect(), key=lambda row: (row[0]["_hash"], row["_place"])
    )
    return {bound: fingerprint for fingerprint, _, bound in sorted_bounds}

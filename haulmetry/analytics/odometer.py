"""Odometer analytics: counter reset correction, anomaly detection, resampling and polyline simplification."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    unix_seconds,
    when,
)

from haulmetry.functions.columns import over, all_not_null
from haulmetry.functions.times import HOUR, MINUTE, seconds_between
from haulmetry.operators import polyline
from haulmetry.operators.history import READING_KEY, is_same_trip, build_reading_series
from haulmetry.operators.series import SEGMENT_COLUMN, Series
from haulmetry.sources.scratch import materialize

# Counter error allowed before a change is classified as a reset, drop or jump.
ODOMETER_TOLERANCE_KM = 1.0
_EPSILON = 1e-9

_POINT_COLUMNS = ("reading_id", *READING_KEY, "distance_covered")
_AXIS_COLUMNS = ("second", "distance_covered")
_REDUCTION_RATIO_THRESHOLD = 0.75
_SEGMENTS_PER_MERGE = 4


def correct_counter_resets(history: DataFrame) -> DataFrame:
    """Add ``restarts`` and ``lifetime_km``, which accumulates across resets (drops to below half the previous value)."""
    series = build_reading_series(history, "distance_covered").with_previous(
        "distance_covered"
    )
    current_km = col("distance_covered")
    previous_km = col("previous.distance_covered")
    is_reset = coalesce(
        (current_km < previous_km / 2)
        & (previous_km - current_km > ODOMETER_TOLERANCE_KM),
        lit(False),
    )
    totals = series.with_running_sum(
        restarts=is_reset.cast("long"),
        lost_km=when(is_reset, previous_km).otherwise(0.0),
    )
    return totals.rows.selectExpr(
        "reading_id",
        *READING_KEY,
        "distance_covered",
        "restarts",
        "distance_covered + lost_km AS lifetime_km",
    )


def detect_odometer_anomalies(
    history: DataFrame, max_speed_kmh: float = 200.0
) -> DataFrame:
    """Return readings whose counter decreased (``drop``) or increased faster than ``max_speed_kmh`` allows (``jump``)."""
    lagged_df = (
        build_reading_series(history, "distance_covered")
        .with_previous("reading_id", "reading_ts", "distance_covered")
        .rows
    )
    deltas_df = lagged_df.select(
        "reading_id",
        col("previous.reading_id").alias("previous_id"),
        "truck_id",
        seconds_between("previous.reading_ts", "reading_ts")
        .cast("long")
        .alias("gap_seconds"),
        expr("distance_covered - previous.distance_covered AS delta_km"),
    )
    delta = col("delta_km")
    max_delta = col("gap_seconds") * max_speed_kmh / HOUR
    anomaly_type = when(delta < -ODOMETER_TOLERANCE_KM - _EPSILON, "drop").when(
        delta > max_delta + ODOMETER_TOLERANCE_KM + _EPSILON, "jump"
    )
    return deltas_df.withColumn("kind", anomaly_type).filter(all_not_null("kind"))


def resample(history: DataFrame, interval_seconds: int = MINUTE) -> DataFrame:
    """Resample each truck's distance at multiples of ``interval_seconds``, interpolating linearly within trips."""
    lagged_df = (
        _build_distance_series(history)
        .with_previous("reading_ts", "distance_covered")
        .rows
    )
    spans_df = lagged_df.withColumn("bridged", is_same_trip()).selectExpr(
        "truck_id",
        "unix_seconds(reading_ts) AS t1",
        "distance_covered AS km1",
        "if(bridged, unix_seconds(previous.reading_ts), unix_seconds(reading_ts) - 1) AS t0",
        "previous.distance_covered AS km0",
    )
    # Each point emits the grid timestamps in (t0, t1]. The first point of a trip can only emit its own timestamp.
    return (
        spans_df.withColumn(
            "first_tick",
            expr(f"t0 - pmod(t0, {interval_seconds}) + {interval_seconds}"),
        )
        .filter("first_tick <= t1")
        .withColumn("t", expr(f"explode(sequence(first_tick, t1, {interval_seconds}))"))
        .selectExpr(
            "truck_id",
            "timestamp_seconds(t) AS grid_ts",
            "if(t = t1, km1, km0 + (km1 - km0) * (t - t0) / (t1 - t0)) AS distance_covered",
            "t <> t1 AS interpolated",
        )
    )


def compress(history: DataFrame, tolerance_km: float = 0.1) -> DataFrame:
    """Simplify each truck's distance curve to a polyline that stays within ``tolerance_km`` of every dropped point.

    The total vertex count across trucks is at most twice the optimum, regardless of how skewed trucks are segmented.
    """
    tolerance = tolerance_km + _EPSILON / 2
    series = _build_distance_series(history).with_columns(
        second=unix_seconds("reading_ts")
    )
    if series.split is None:
        return _select_vertices(series, tolerance)
    unsplit, skewed = (
        series.with_rows(series.rows.filter(predicate))
        for predicate in (~series.split, series.split)
    )
    return _select_vertices(unsplit, tolerance).unionByName(
        _select_vertices_within_bound(skewed, unsplit, tolerance)
    )


def _select_vertices(series: Series, tolerance: float) -> DataFrame:
    flagged = series.with_computed(
        "kept boolean", partial(polyline.vertices, tolerance=tolerance), *_AXIS_COLUMNS
    )
    return flagged.rows.filter("kept").select(*_POINT_COLUMNS)


def _select_vertices_within_bound(
    skewed: Series, unsplit: Series, tolerance: float
) -> DataFrame:
    """Select vertices for skewed trucks such that lower bounds prove the 2-approximation across all trucks.

    Each segment boundary loosens a lower bound. Until the guarantee holds, over-budget trucks are recomputed with
    adjacent segments merged, so a curve becomes a single segment only after failing at every smaller segment size.
    """
    vertices_df, excess_by_truck = _simplify_across_segments(skewed, tolerance)
    spare_vertices = (
        _count_spare_vertices(unsplit, tolerance)
        if sum(excess_by_truck.values()) > 0
        else 0
    )
    while sum(excess_by_truck.values()) > spare_vertices:
        is_over_budget = col("truck_id").isin(
            [truck_id for truck_id, excess in excess_by_truck.items() if excess > 0]
        )
        merged_df = skewed.rows.filter(is_over_budget).withColumn(
            SEGMENT_COLUMN, (col(SEGMENT_COLUMN) / _SEGMENTS_PER_MERGE).cast("int")
        )
        skewed = skewed.with_rows(merged_df)
        recomputed_df, new_excess = _simplify_across_segments(skewed, tolerance)
        vertices_df, excess_by_truck = (
            vertices_df.filter(~is_over_budget).unionByName(recomputed_df),
            excess_by_truck | new_excess,
        )
    return vertices_df


def _count_spare_vertices(unsplit: Series, tolerance: float) -> int:
    """Count the additional vertices the unsplit curves could keep without exceeding twice the optimum."""
    flagged = unsplit.with_computed(
        "kept boolean", partial(polyline.vertices, tolerance=tolerance), *_AXIS_COLUMNS
    )
    lower_bound_fn = partial(polyline.least_vertices, tolerance=tolerance)
    with_bounds = flagged.with_columns(is_end=lit(True)).with_computed(
        "needed bigint", lower_bound_fn, *_AXIS_COLUMNS, "is_end", "kept"
    )
    per_truck_df = with_bounds.rows.groupBy("truck_id").agg(
        expr("greatest(0, 2 * max(needed) - count_if(kept)) AS spare")
    )
    return per_truck_df.agg(F.sum("spare")).first()[0] or 0


def _simplify_across_segments(
    skewed: Series, tolerance: float
) -> tuple[DataFrame, dict[int, int]]:
    """Simplify each segment to its outline, then merge and re-simplify the outlines while that removes enough rows.

    Also returns each truck's vertex count in excess of twice the sum of its segments' lower bounds.
    """
    with_endpoints = skewed.with_overall("ends", _time_bounds)
    flagged = with_endpoints.with_columns(
        is_end=array_contains("ends", col("second")), vertex=lit(True)
    )
    lower_bound_fn = partial(polyline.least_vertices, tolerance=tolerance)
    outlines_df = _filter_retained_points(
        _mark_outline_points(flagged, tolerance).with_computed(
            "needed bigint", lower_bound_fn, *_AXIS_COLUMNS, "is_end", "chosen"
        )
    )
    lower_bounds_df = outlines_df.select(
        "truck_id", SEGMENT_COLUMN, "needed"
    ).distinct()

    while True:
        merged = Series.of(outlines_df.drop(SEGMENT_COLUMN), skewed.keys, skewed.order)
        previous_count = outlines_df.count()
        outlines_df = _filter_retained_points(_mark_outline_points(merged, tolerance))
        if (
            merged.split is None
            or outlines_df.count() > _REDUCTION_RATIO_THRESHOLD * previous_count
        ):
            break

    vertices_df = outlines_df.filter("vertex").select(*_POINT_COLUMNS)
    grouped = vertices_df.unionByName(
        lower_bounds_df, allowMissingColumns=True
    ).groupBy("truck_id")
    per_truck_df = grouped.agg(
        expr("count(reading_id) - 2 * sum(needed) AS excess"),
        count("needed").alias("segments"),
    )
    # The search already guarantees the 2x bound for a single segment. The split truck count is capped, so collect is safe.
    return vertices_df, dict(
        per_truck_df.selectExpr(
            "truck_id", "if(segments = 1, least(excess, 0), excess)"
        ).collect()
    )


def _mark_outline_points(series: Series, tolerance: float) -> Series:
    outline_fn = partial(polyline.outline, tolerance=tolerance)
    return series.with_computed(
        "chosen boolean, retained boolean", outline_fn, *_AXIS_COLUMNS, "vertex"
    )


def _filter_retained_points(flagged: Series) -> DataFrame:
    retained_df = flagged.rows.filter("retained").drop("vertex", "retained")
    return materialize(retained_df.withColumnRenamed("chosen", "vertex"))


def _time_bounds(window: WindowSpec | None) -> Column:
    return array(over(F.min("second"), window), over(F.max("second"), window))


def _build_distance_series(history: DataFrame) -> Series:
    """Build a distance series deduplicated by truck and timestamp, keeping the most recently stored reading."""
    deduplicated_df = (
        history.filter(all_not_null(*READING_KEY, "distance_covered"))
        .groupBy(*READING_KEY)
        .agg(
            F.max("reading_id").alias("reading_id"),
            max_by("distance_covered", "reading_id").alias("distance_covered"),
        )
    )
    return Series.of(deduplicated_df, ["truck_id"], ["reading_ts"], like=history)

"""Tests that curve compression stays within tolerance and keeps at most twice the optimal number of points."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulmetry.analytics.odometer import compress
from haulmetry.operators import polyline
from haulmetry.operators.series import SEGMENT_COLUMN, Series
from haulmetry.operators.skew import MIN_ROWS_SETTING
from haulmetry.plans.sql import load_statement
from haulmetry.schemas import TRUCK_HISTORY_SCHEMA
from haulmetry.session import default_settings
from haulmetry.sources.dataset import load
from tests.builders import timestamp_at, make_df, collect_tuples
from tests.compare import run_sql

TOLERANCE = 0.1 + 1e-9
KERNEL_TOLERANCE = 0.1 + 5e-10


def fits(
    times: np.ndarray, values: np.ndarray, vertices: np.ndarray | list[int]
) -> bool:
    return bool(
        np.all(
            np.abs(np.interp(times, times[vertices], values[vertices]) - values)
            <= TOLERANCE
        )
    )


def brute_force_min_points(times: np.ndarray, values: np.ndarray) -> int:
    """Return the minimum number of points needed to stay within tolerance by checking every line segment."""
    min_points = [1]
    for end in range(1, len(times)):
        starts = sorted(range(end), key=min_points.__getitem__)
        min_points.append(
            1
            + next(
                min_points[s]
                for s in starts
                if fits(times[s : end + 1], values[s : end + 1], [0, -1])
            )
        )
    return min_points[-1]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 50), st.integers(-15, 15)), min_size=1, max_size=25
    ),
    st.booleans(),
    st.lists(st.integers(0, 25), max_size=3),
)
def test_bounds_hold_for_small_curves_with_and_without_segmentation(
    points, is_monotonic, split_indices
):
    time_deltas, hundredths = np.array(points).T
    times = time_deltas.cumsum()
    values = (np.abs(hundredths).cumsum() if is_monotonic else hundredths) / 100
    (is_vertex,) = polyline.vertices(times, values, KERNEL_TOLERANCE)
    min_points = brute_force_min_points(times, values)
    assert is_vertex[0] and is_vertex[-1]
    assert fits(times, values, is_vertex)
    assert is_vertex.sum() <= 2 * min_points

    segments = [
        segment
        for segment in np.split(np.arange(len(times)), sorted(split_indices))
        if len(segment)
    ]
    is_endpoint = np.isin(times, times[[0, -1]])
    lower_bounds = (
        polyline.least_vertices(
            times[s], values[s], is_endpoint[s], is_vertex[s], KERNEL_TOLERANCE
        )
        for s in segments
    )
    assert sum(bound[0] for (bound,) in lower_bounds) <= min_points

    outlines = [
        polyline.outline(
            times[segment], values[segment], segment >= 0, KERNEL_TOLERANCE
        )
        for segment in segments
    ]
    is_selected, is_retained = map(np.concatenate, zip(*outlines))
    is_merged_vertex, _ = polyline.outline(
        times[is_retained],
        values[is_retained],
        is_selected[is_retained],
        KERNEL_TOLERANCE,
    )
    assert fits(times, values, np.flatnonzero(is_retained)[is_merged_vertex])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 9), st.integers(-6, 6)), min_size=1, max_size=45)
)
def test_longest_linear_prefix_is_exact_and_lower_bound_holds_at_min_width(deltas):
    times, hundredths = np.array(deltas).cumsum(axis=0).T
    values = hundredths / 100

    def is_linear_prefix(end: int) -> bool:
        a, b = np.triu_indices(end + 1, 1)
        min_slopes, max_slopes = (
            (values[b] - values[a] + sign * 2 * TOLERANCE) / (times[b] - times[a])
            for sign in (-1, 1)
        )
        return min_slopes.max(initial=-np.inf) <= max_slopes.min(initial=np.inf)

    expected_end = max(filter(is_linear_prefix, range(len(times))))
    assert (
        polyline._FeasibleLines(times, values, KERNEL_TOLERANCE).straight_until(0)
        == expected_end
    )
    assert polyline._CurveSimplifier(times, values, KERNEL_TOLERANCE).lower_bound(
        width=1
    ) <= brute_force_min_points(times, values)


def generate_noisy_line(num_points: int, seed: int) -> np.ndarray:
    return (
        np.arange(num_points) / 45
        + np.random.default_rng(seed).uniform(-0.08, 0.08, num_points)
    ).round(2)


def test_scan_cost_scales_linearly_on_noisy_lines(monkeypatch):
    original_scan = polyline._FeasibleLines._scan
    scanned_cells = Counter()

    def scan_and_count(lines, starts, scan_length):
        scanned_cells[len(lines.times)] += len(starts) * scan_length
        return original_scan(lines, starts, scan_length)

    monkeypatch.setattr(polyline._FeasibleLines, "_scan", scan_and_count)
    for num_points, seed in product((60_000, 120_000), range(10)):
        times = np.arange(num_points)
        values = generate_noisy_line(num_points, seed)
        (is_vertex,) = polyline.vertices(times, values, KERNEL_TOLERANCE)
        assert fits(times, values, is_vertex) and is_vertex.sum() <= 16
    assert all(
        num_cells / 10 <= 100 * num_points
        for num_points, num_cells in scanned_cells.items()
    )


@pytest.mark.parametrize("segment_rows", [300, 1000, 2500, 25_000])
def test_noisy_line_compresses_to_at_most_four_points_for_any_segment_size(
    spark, segment_rows
):
    values = [0.0, *generate_noisy_line(6000, seed=1)[1:-1], round(5999 / 45, 2)]
    history_df = make_df(
        spark,
        TRUCK_HISTORY_SCHEMA,
        [(n, 1, timestamp_at(n), km, None, None) for n, km in enumerate(values)],
    )
    with default_settings(spark, {MIN_ROWS_SETTING: str(segment_rows)}):
        vertex_ids = sorted(
            n for (n,) in collect_tuples(compress(history_df), "reading_id")
        )
    assert (vertex_ids[0], vertex_ids[-1]) == (0, 5999) and len(vertex_ids) <= 4
    assert fits(np.arange(6000), np.array(values), vertex_ids)


def test_low_curvature_series_is_processed_in_bounded_segments(spark, monkeypatch):
    original_with_computed = Series.with_computed
    segment_sizes = []

    def record_segment_sizes(series, *args):
        segment_sizes.extend(
            size
            for (size,) in collect_tuples(
                series.rows.groupBy(SEGMENT_COLUMN).count(), "count"
            )
        )
        return original_with_computed(series, *args)

    monkeypatch.setattr(Series, "with_computed", record_segment_sizes)
    times = np.arange(1601)
    values = times**2 / 4000
    history_df = make_df(
        spark,
        TRUCK_HISTORY_SCHEMA,
        [
            (n, 1, timestamp_at(n), km, None, None)
            for n, km in enumerate(values.tolist())
        ],
    )
    with default_settings(spark, {MIN_ROWS_SETTING: "50"}):
        vertex_ids = sorted(
            n for (n,) in collect_tuples(compress(history_df), "reading_id")
        )
    # One line segment can span at most 40 seconds of this parabola, so the optimum is 41 points.
    assert fits(times, values, vertex_ids) and len(vertex_ids) <= 2 * 41
    assert max(segment_sizes) <= 400


def test_splitting_skewed_constant_speed_truck_adds_no_boundary_points(spark):
    rows = [
        (n, 1, timestamp_at(n), round(n / 45, 2), 80.0, None) for n in range(120_000)
    ]
    assert sorted(
        collect_tuples(
            compress(make_df(spark, TRUCK_HISTORY_SCHEMA, rows)), "reading_id"
        )
    ) == [(0,), (119_999,)]


def test_bounds_hold_for_sample_dataset(spark, data_root, any_segments):
    data_dir = f"{data_root}/sf0.001"
    curves = defaultdict(list)
    for point in (
        run_sql(load_statement("distance_points"), data_dir)
        .sort_by("reading_ts")
        .to_pylist()
    ):
        curves[point["truck_id"]].append(tuple(point.values()))
    vertices = set(collect_tuples(compress(load(spark, data_dir, "truck_history"))))

    assert vertices <= {point for curve in curves.values() for point in curve}
    min_points = 0
    for curve in curves.values():
        times, values = np.array(
            [(point[2].timestamp(), point[3]) for point in curve]
        ).T
        assert curve[0] in vertices and curve[-1] in vertices
        assert fits(times, values, np.array([point in vertices for point in curve]))
        min_points += brute_force_min_points(times, values)
    assert len(vertices) <= 2 * min_points

"""Tests that compare the skew-aware operators with brute-force results, with and without hot key splitting."""

from __future__ import annotations

import random
import statistics
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, when

from haulmetry.operators.asof import asof_join
from haulmetry.operators.ranges import with_bucket_index
from haulmetry.operators.ranks import (
    compute_distribution,
    median,
    nearest_rank,
    with_sequential_ids,
)
from haulmetry.operators.series import SEGMENT_COLUMN, Series
from haulmetry.operators.skew import (
    MAX_SEGMENTS,
    detect_hot_keys,
    skew_aware_left_join,
    segment_rows,
)
from haulmetry.session import default_settings
from tests.builders import timestamp_at, collect_multiset, make_df, collect_tuples

SCHEMA = "key bigint, time timestamp, id bigint, value double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed rows: a hot key with many tied timestamps, a hot null key, two rare keys and IDs that need 64 bits."""
    rng = random.Random(5)
    keys = [1] * 120 + [None] * 40 + [2] * 3 + [3]
    ids = rng.sample(range(2**62, 2**62 + 1000), len(keys))
    return [
        (
            key,
            timestamp_at(rng.choice([0, rng.random() * 9])),
            row_id,
            rng.choice([0.0, rng.random()]),
        )
        for key, row_id in zip(keys, ids)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, *row[1:]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def compute_expected_by_id(rows: list[tuple], reference_fn) -> dict:
    """Apply ``reference_fn`` to each key's ordered values and return the results keyed by row ID."""
    return {
        row[2]: result
        for group in group_by_key(rows)
        for row, result in zip(group, reference_fn([r[3] for r in group]))
    }


@pytest.fixture
def series(spark, rows, any_segments) -> Series:
    return Series.of(make_df(spark, SCHEMA, rows), ["key"], ["time", "id"])


def test_with_previous_returns_lagged_value(series, rows):
    result = dict(
        collect_tuples(series.with_previous("value").rows, "id", "previous.value")
    )
    assert result == compute_expected_by_id(rows, lambda values: [None, *values])


def test_running_sum_matches_brute_force_and_is_non_decreasing(series, rows):
    result = dict(
        collect_tuples(series.with_running_sum(total="value").rows, "id", "total")
    )
    assert result == pytest.approx(compute_expected_by_id(rows, accumulate))
    assert all(
        result[a[2]] <= result[b[2]]
        for group in group_by_key(rows)
        for a, b in pairwise(group)
    )


def test_running_max_skips_nulls(series, rows):
    result = dict(
        collect_tuples(
            series.with_running_max(top=expr("if(value > 0.9, value, NULL)")).rows,
            "id",
            "top",
        )
    )
    assert result == compute_expected_by_id(
        rows,
        lambda values: [
            running_max if running_max > 0.9 else None
            for running_max in accumulate(values, max)
        ],
    )


def test_with_overall_adds_per_key_aggregate(series, rows):
    totals = series.with_overall(
        "total",
        lambda window: F.sum("value").over(window) if window else F.sum("value"),
    )
    assert dict(collect_tuples(totals.rows, "id", "total")) == pytest.approx(
        compute_expected_by_id(rows, lambda v: [sum(v)] * len(v))
    )


def test_trailing_frame_spans_multiple_segments(series, rows):
    result = dict(
        collect_tuples(
            series.with_trailing(12, before=collect_list("value")).rows, "id", "before"
        )
    )
    assert result == compute_expected_by_id(
        rows, lambda values: [values[max(n - 12, 0) : n] for n in range(len(values))]
    )


def test_recurrence_matches_brute_force_when_segments_span_arrow_batches(
    spark, series, rows
):
    def compute_recurrence(values):
        return accumulate(
            values, lambda acc, value: 0.9 * acc + value if value < 0.9 else value
        )

    decay = when(col("value") < 0.9, 0.9).otherwise(0.0)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result = dict(
            collect_tuples(
                series.with_recurrence("level", decay, col("value")).rows, "id", "level"
            )
        )
    assert result == pytest.approx(compute_expected_by_id(rows, compute_recurrence))


def test_hot_key_with_identical_timestamps_is_split_into_segments(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) key", "timestamp_seconds(0) time", "id"
    )
    segment_sizes_df = (
        Series.of(skewed_df, ["key"], ["time", "id"])
        .rows.groupBy("key", SEGMENT_COLUMN)
        .count()
    )
    max_segment_size, non_hot_segment_count = segment_sizes_df.agg(
        F.max("count"), count_if(col("key") >= 0)
    ).first()
    assert max_segment_size < 2 * segment_rows(spark, 900_000) < 300_000 / 4
    assert non_hot_segment_count == 1000


def test_segment_count_is_bounded_for_any_input_size(spark):
    assert all(
        row_count / segment_rows(spark, row_count) <= MAX_SEGMENTS
        for row_count in (10**6, 10**9, 10**13)
    )


@pytest.mark.parametrize("count", [0, 1, 7, 8, MAX_SEGMENTS])
def test_bucket_index_matches_bisect_right(spark, count):
    bounds = range(0, 2 * count, 2)
    values = [*range(-1, 18), count, 2 * count - 2, 2 * count]
    bucketed_df = with_bucket_index(
        make_df(spark, "v bigint", zip(values)), "n", col("v"), [str(b) for b in bounds]
    )
    assert collect_tuples(bucketed_df) == [
        (value, bisect_right(bounds, value)) for value in values
    ]


def test_skew_aware_join_matches_left_join(spark, rows, tiny_segments):
    facts_df = make_df(spark, SCHEMA, rows)
    names_by_key = {1: "busy", 3: "quiet", None: "nobody", 9: "absent"}
    assert {
        key
        for (key,) in collect_tuples(
            facts_df.filter(detect_hot_keys(facts_df, ["key"])), "key"
        )
    } == {1, None}
    joined_df = skew_aware_left_join(
        facts_df,
        make_df(spark, "key bigint, name string", names_by_key.items()),
        ["key"],
    )
    assert collect_multiset(joined_df, "id", "name") == Counter(
        (row[2], row[0] and names_by_key.get(row[0])) for row in rows
    )


def test_bucket_index_filter_does_not_duplicate_bounds_in_plan(spark):
    bounds = [str(bound) for bound in range(7_000_010, 7_000_640, 10)]
    bucketed_df = with_bucket_index(
        spark.range(7_000_000, 7_000_640), "n", col("id"), bounds
    ).filter("n <> 1")
    assert (
        bucketed_df._jdf.queryExecution().optimizedPlan().toString().count(bounds[31])
        == 1
    )
    assert collect_multiset(bucketed_df, "n") == {(n,): 10 for n in range(64) if n != 1}


def test_sequential_ids_skip_excluded_rows(spark, rows, tiny_segments):
    numbered_df = with_sequential_ids(
        make_df(spark, SCHEMA, rows), "n", ["id"], after=100, only=col("value") > 0
    )
    expected_ids = {
        row_id: n
        for n, row_id in enumerate(
            sorted(row[2] for row in rows if row[3] > 0), start=101
        )
    }
    assert dict(collect_tuples(numbered_df, "id", "n")) == {
        row[2]: expected_ids.get(row[2]) for row in rows
    }


def test_percentiles_and_median_are_exact(spark, rows, tiny_segments):
    distribution_df = compute_distribution(
        make_df(spark, SCHEMA, [*rows, (1, None, 0, None)]), ["key"], "value"
    )
    summary_df = distribution_df.groupBy("key").agg(
        nearest_rank("value", 95), median("value")
    )
    result = {key: stats for key, *stats in collect_tuples(summary_df)}
    for group in group_by_key(rows):
        values = sorted(row[3] for row in group)
        assert result[group[0][0]] == [
            values[-(-95 * len(values) // 100) - 1],
            statistics.median(values),
        ]


def test_asof_join_matches_brute_force(spark, rows, tiny_segments):
    left_rows = [
        (n, key, timestamp_at(n / 4 - 1)) for n in range(44) for key in (1, 2, 9, None)
    ]
    left_df = make_df(spark, "n int, key bigint, asked timestamp", left_rows)
    joined_df = asof_join(
        left_df, make_df(spark, SCHEMA, rows), ["key"], "asked", "time"
    )

    def find_latest_id(key, asof_ts):
        candidates = [
            row[1:3]
            for row in rows
            if key is not None and row[0] == key and row[1] <= asof_ts
        ]
        return max(candidates)[1] if candidates else None

    assert collect_multiset(joined_df, "n", "key", "match.id") == Counter(
        (n, key, find_latest_id(key, asof_ts)) for n, key, asof_ts in left_rows
    )

"""Tests for metrics, joins and analytics over stored readings, using synthetic boundary cases."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from haulmetry.analytics import (
    dashboards,
    fuel,
    odometer,
    speed,
    statistics,
    topic_health,
    trips,
)
from haulmetry.operators.history import (
    READING_KEY,
    get_latest_readings,
    get_last_inserted_reading,
)
from haulmetry.operators.metrics import combine_metrics, filter_speeding
from haulmetry.operators.speeding_join import join_speeding, join_speeding_in_blocks
from haulmetry.schemas import TRUCK_HISTORY_SCHEMA, TRUCK_MESSAGES_SCHEMA
from tests.builders import (
    DAY,
    timestamp_at,
    collect_multiset,
    make_df,
    make_raw_message,
    collect_tuples,
)

# Ten consecutive readings of one truck within four seconds: (second, distance in km, speed in km/h).
SAMPLE_READINGS = [
    (27, 0.0, 80.22),
    (28, 0.01, 79.2),
    (28, 0.02, 79.45),
    (29, 0.03, 79.54),
    (29, 0.03, 78.58),
    (29, 0.03, 80.83),
    (29, 0.05, 78.34),
    (30, 0.06, 80.13),
    (30, 0.07, 80.24),
    (30, 0.13, 80.62),
]


def create_history_df(spark, *readings_per_truck):
    """Build a history DataFrame from one list of (second, distance, speed) per truck, with fuel set to distance / 10."""
    readings = [
        (truck_id, *reading)
        for truck_id, rows in enumerate(readings_per_truck, 1)
        for reading in rows
    ]
    rows = [
        (n, truck_id, timestamp_at(t), km, kmh, km and km / 10)
        for n, (truck_id, t, km, kmh) in enumerate(readings, 1)
    ]
    return make_df(spark, TRUCK_HISTORY_SCHEMA, rows)


def test_core_transformations_on_sample_readings(spark):
    readings_df = create_history_df(spark, SAMPLE_READINGS)
    joined_speeds = [
        kmh
        for (kmh,) in collect_tuples(
            join_speeding(readings_df, READING_KEY), "other_engine_speed"
        )
    ]

    assert filter_speeding(readings_df).count() == 5
    assert (len(joined_speeds), sum(kmh <= 80 for kmh in joined_speeds)) == (14, 3)
    assert combine_metrics(readings_df).count() == 20
    assert (
        collect_tuples(get_last_inserted_reading(readings_df), "reading_id")
        == collect_tuples(get_latest_readings(readings_df), "reading_id")
        == [(10,)]
    )


@pytest.mark.parametrize(("by_name", "under_speed"), [(False, 2.0), (True, None)])
def test_combine_metrics_unions_by_position_or_name(spark, by_name, under_speed):
    combined_df = combine_metrics(
        create_history_df(spark, [(0, 100.0, 50.0), (1, 100.0, 0.0)]), by_name
    )
    assert collect_multiset(
        combined_df, "branch", "speed_doubled", "distance_engine_ratio"
    ) == Counter(
        [
            ("speed", 60.0, 2.0),
            ("ratio", under_speed, 2.0),
            ("speed", 0.0, None),
            ("ratio", None, None),
        ]
    )


def assert_join_complete_and_distributed(spark, speeds):
    readings_df = create_history_df(
        spark, [(0, 1.0, kmh) for kmh in speeds], SAMPLE_READINGS
    )
    id_columns = "reading_id", "other_reading_id"
    joined_df = join_speeding_in_blocks(readings_df, READING_KEY, pairs_per_block=1_000)
    rows = collect_tuples(joined_df.select(*id_columns, spark_partition_id()))

    assert Counter(row[:2] for row in rows) == collect_multiset(
        join_speeding(readings_df, READING_KEY), *id_columns
    )
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3


def test_join_key_with_many_pairs_is_split_across_partitions(spark):
    assert_join_complete_and_distributed(spark, [70.0 + n % 20 for n in range(300)])


def test_hot_join_key_with_one_speeding_reading_is_split_across_partitions(
    spark, tiny_segments
):
    assert_join_complete_and_distributed(spark, [90.0] + [50.0] * 900)


def test_gap_of_exactly_30_minutes_does_not_split_trip(spark):
    readings_df = create_history_df(
        spark,
        [(10, None, 40.0), (1810, 5.0, None), (1810, 3.0, 60.0), (3611, None, None)],
    )
    assert collect_multiset(trips.summarise_trips(readings_df)) == Counter(
        [
            (1, 1, timestamp_at(10), timestamp_at(1810), 3, 50.0, 60.0, -2.0),
            (1, 2, timestamp_at(3611), timestamp_at(3611), 1, None, None, None),
        ]
    )


def test_trips_sharing_an_endpoint_are_concurrent(spark):
    intervals = [
        (timestamp_at(0), timestamp_at(100)),
        (timestamp_at(100), timestamp_at(7200)),
        (timestamp_at(3599), timestamp_at(3599)),
        (timestamp_at(7201), timestamp_at(7201)),
    ]
    concurrency_df = trips.hourly_concurrency(
        make_df(spark, "start_ts timestamp, end_ts timestamp", intervals)
    )
    assert sorted(collect_tuples(concurrency_df)) == [
        (timestamp_at(0), 3, 2, timestamp_at(100)),
        (timestamp_at(3600), 1, 1, timestamp_at(3600)),
        (timestamp_at(7200), 2, 1, timestamp_at(7200)),
    ]


def test_consecutive_runs_skip_null_speeds_and_span_segments(spark, any_segments):
    speeds = [80.0, *[90.0] * 4, None, *[90.0] * 8, *[0.0] * 6, 85.0]
    readings_df = create_history_df(
        spark, [(t, 0.0, kmh) for t, kmh in enumerate(speeds)] + [(1821, 0.0, 86.0)]
    )
    assert collect_tuples(
        speed.detect_stuck_sensors(readings_df), "first_id", "last_id", "readings"
    ) == [(2, 14, 12)]
    episodes_df = speed.find_speeding_episodes(readings_df)
    assert sorted(
        collect_tuples(episodes_df, "first_id", "duration_seconds", "readings")
    ) == [(2, 12, 12), (21, 0, 1), (22, 0, 1)]


def test_anomaly_detection_skips_constant_or_short_baselines(spark):
    constant = [80.1] * 20 + [120.0]
    varying = [79.0, 81.0] * 10 + [84.5]
    too_short = [79.0, 81.0] * 9 + [80.0, 200.0]
    readings_df = create_history_df(
        spark,
        *(
            [(t, 0.0, kmh) for t, kmh in enumerate(speeds)]
            for speeds in (constant, varying, too_short)
        ),
    )
    assert collect_tuples(
        speed.detect_speed_anomalies(readings_df), "truck_id", "z_score"
    ) == [(2, pytest.approx(4.5))]


def test_small_odometer_decreases_are_not_resets_or_anomalies(spark):
    readings_df = create_history_df(
        spark,
        [(t * 18, km, 50.0) for t, km in enumerate([1.3, 0.3, 2.3, 4.31, 3.0, 0.5])],
    )
    corrected_df = odometer.correct_counter_resets(readings_df).filter("restarts > 0")
    assert collect_tuples(corrected_df, "reading_id", "lifetime_km") == [(6, 3.5)]
    anomalies_df = odometer.detect_odometer_anomalies(readings_df)
    assert dict(collect_tuples(anomalies_df, "reading_id", "kind")) == {
        4: "jump",
        5: "drop",
        6: "drop",
    }


def test_resampling_interpolates_only_short_gaps(spark):
    readings_df = create_history_df(
        spark,
        [
            (30, 9.0, 0.0),
            (30, 1.0, 0.0),
            (150, 5.0, 0.0),
            (3600, 7.0, 0.0),
            (3610, 8.0, 0.0),
        ],
    )
    assert sorted(collect_tuples(odometer.resample(readings_df))) == [
        (1, timestamp_at(60), 2.0, True),
        (1, timestamp_at(120), 4.0, True),
        (1, timestamp_at(3600), 7.0, False),
    ]


def test_fuel_regression_is_numerically_stable_with_large_offset(spark):
    rows = [(n, 1, None, 1e9 + n, None, 0.25 * n) for n in range(50)]
    rows += [(100 + n, 2, None, 0.1, None, float(n)) for n in range(9)]
    rows += [(200 + n, 3, None, float(n), None, 0.1) for n in range(9)]
    regression_df = fuel.fit_fuel_regression(make_df(spark, TRUCK_HISTORY_SCHEMA, rows))
    assert sorted(
        collect_tuples(regression_df, "truck_id", "litres_per_km", "r_squared")
    ) == [
        (1, pytest.approx(0.25), pytest.approx(1)),
        (2, None, None),
        (3, 0, None),
    ]


def test_empty_history_returns_profile_and_correlation_rows(spark):
    empty_df = create_history_df(spark)
    assert collect_multiset(
        statistics.profile_measures(empty_df),
        "filled",
        "distinct_values",
        "median_value",
    ) == {(0, 0, None): 3}
    assert collect_multiset(
        statistics.correlate_measures(empty_df), "readings", "pearson", "spearman"
    ) == {(0, None, None): 3}


def test_window_length_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple"):
        dashboards.sliding_averages(create_history_df(spark), length=100, slide=30)


def test_offset_gaps_match_brute_force(spark, any_segments):
    rng = random.Random(3)
    offsets = [
        n for n in range(-70, 9_000) if rng.random() < 0.97 or 2_000 < n < 7_000
    ] + [2**40, 2**40 + 1]
    messages_df = make_df(
        spark,
        TRUCK_MESSAGES_SCHEMA,
        [make_raw_message(n, None, None, arrival=n % 977) for n in offsets],
    )
    expected = [
        (a + 1, b - 1, timestamp_at(a % 977), timestamp_at(b % 977))
        for a, b in pairwise(offsets)
        if b > a + 1
    ]
    gaps_df = topic_health.find_offset_gaps({"trucks": messages_df})
    assert (
        sorted(
            collect_tuples(
                gaps_df, "first_missing", "last_missing", "before_ts", "after_ts"
            )
        )
        == expected
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(2)
    speeds = {
        1: [rng.expovariate(0.02) for _ in range(30_000)],
        2: [5.0],
        None: [500.0] * 400,
    }
    rows = [
        (0, truck_id, None, None, kmh, None)
        for truck_id, values in speeds.items()
        for kmh in [*values, None]
    ]
    series = {
        "1": speeds[1],
        "2": speeds[2],
        "fleet": [kmh for values in speeds.values() for kmh in values],
    }
    result = collect_tuples(
        speed.estimate_speed_percentiles(make_df(spark, TRUCK_HISTORY_SCHEMA, rows))
    )

    assert {name: n for name, n, *_ in result} == {
        name: len(values) for name, values in series.items()
    }
    for name, n, *estimates in result:
        sorted_speeds = sorted(series[name])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert (
                sorted_speeds[min_rank - 1] <= estimate <= sorted_speeds[max_rank - 1]
            )


def test_active_truck_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    id_ranges_by_day = {0: (0, 90_000), 1: (60_000, 150_000), 7: (0, 5), 20: (0, 3)}
    daily_dfs = [
        spark.range(*id_range).select("id", lit(timestamp_at(day * DAY)))
        for day, id_range in id_ranges_by_day.items()
    ]
    messages_df = reduce(DataFrame.union, daily_dfs).toDF("truck_id", "broker_ts")
    columns = "broker_day", "day_trucks", "week_trucks"
    result = sorted(
        collect_tuples(topic_health.estimate_active_trucks(messages_df), *columns)
    )

    exact_counts = {
        0: (90_000, 90_000),
        1: (90_000, 150_000),
        7: (5, 90_005),
        20: (3, 3),
    }
    assert [row[0] for row in result] == [
        timestamp_at(day * DAY).date() for day in exact_counts
    ]
    assert [row[1:] for row in result] == [
        pytest.approx(counts, rel=0.05) for counts in exact_counts.values()
    ]
    assert (
        sorted(
            collect_tuples(
                topic_health.estimate_active_trucks(
                    messages_df.union(daily_dfs[1]).repartition(3)
                ),
                *columns,
            )
        )
        == result
    )

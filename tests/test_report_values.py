"""Tests that check reports against hand-calculated values for small, synthetic boundary cases."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from haulmetry.plans.catalog import get_named_queries
from haulmetry.schemas import TABLE_SCHEMAS
from tests.builders import (
    DAY,
    NAN,
    make_arrow_table,
    timestamp_at,
    message,
    make_raw_message,
    collect_tuples,
)

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
SECONDS_PER_HOUR = 3600


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a named query on the given tables and returns its sorted rows."""

    def run_query(name: str, **tables: list[tuple]) -> list[tuple]:
        for table, rows in tables.items():
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[table], rows),
                tmp_path / f"{table}.parquet",
            )
        return sorted(collect_tuples(get_named_queries()[name](spark, str(tmp_path))))

    return run_query


def build_history_rows(*rows: tuple) -> list[tuple]:
    """Build history rows with sequential IDs starting at 1 from (truck ID, second, distance, speed, total fuel) tuples."""
    return [
        (n, truck_id, None if time is None else timestamp_at(time), *measures)
        for n, (truck_id, time, *measures) in enumerate(rows, 1)
    ]


def build_speed_rows(*rows: tuple) -> list[tuple]:
    return build_history_rows(
        *((truck_id, time, None, speed, None) for truck_id, time, speed in rows)
    )


def steps(*rows: tuple) -> list[tuple]:
    return [
        (n, truck_id, timestamp_at(0), speed, seconds)
        for n, (truck_id, speed, seconds) in enumerate(rows, 1)
    ]


def test_speed_bands_round_down_and_are_capped_at_200(report):
    rows = steps(
        (1, 79.0, SECONDS_PER_HOUR),
        (2, 70.0, SECONDS_PER_HOUR),
        (1, 140.0, SECONDS_PER_HOUR / 2),
        (1, 200.0, SECONDS_PER_HOUR),
        (1, 350.0, 2 * SECONDS_PER_HOUR),
    )
    total_fuel = 1.49 + 3.85 + 90
    assert report(
        "fuel_by_speed_band",
        trip_steps=[*rows, rows[0], (9, None, timestamp_at(0), 75.0, 9.0)],
    ) == [
        approx((70, 2, 2, 2, 149, 1.49, 1.49 / total_fuel)),
        approx((140, 1, 1, 0.5, 70, 3.85, 3.85 / total_fuel)),
        approx((200, 2, 1, 3, 900, 90, 90 / total_fuel)),
    ]


def test_daily_usage_spans_midnight_but_excludes_gaps_and_counter_resets(report):
    rows = build_history_rows(
        (1, DAY - 1, 100.0, None, 10.0),
        (1, DAY, 104.0, None, 11.0),
        (1, DAY + 1800, 110.0, None, 9.0),
        (1, DAY + 3601, 500.0, None, 50.0),
        (1, DAY + 3602, 900.0, None, None),
        (1, DAY + 3603, 0.0, None, 51.0),
    )
    assert report("daily_truck_usage", truck_history=rows) == [
        (1, FIRST, 1, 0, 0, None),
        (1, SECOND, 4, 10, 2, 20),
    ]


def test_top_speeders_break_ties_by_truck_id_and_are_limited_to_ten(report):
    rows = build_speed_rows(
        *((truck_id, 0, 81.0) for truck_id in range(1, 13)),
        (12, 0, 95.0),
        (12, 1, 80.0),
        (13, DAY, 80.0),
    )
    tied_rows = [(FIRST, truck_id + 1, truck_id, 1, 1, 81) for truck_id in range(1, 10)]
    assert report("top_speeders_daily", truck_history=rows) == [
        (FIRST, 1, 12, 2, 3, 95),
        *tied_rows,
    ]


def test_minute_windows_are_end_exclusive_and_averages_skip_nulls(report):
    rows = build_history_rows(
        (1, 0, 1.0, 10.0, None),
        (1, 59, 2.0, None, None),
        (1, 60, 3.0, 30.0, 5.0),
        (None, 0, 9.0, 9.0, 9.0),
    )
    assert report("truck_minute_averages", truck_history=rows) == [
        (1, timestamp_at(0), 2, 1.5, 10, None),
        (1, timestamp_at(60), 1, 3, 30, 5),
    ]


def test_each_reading_belongs_to_twelve_sliding_windows(report):
    windows = report(
        "fleet_sliding_averages",
        truck_history=build_speed_rows(
            (1, 299, 10.0), (None, 300, 30.0), (1, None, 99.0)
        ),
    )
    expected_stats = [(1, 10), *[(2, 20)] * 11, (1, 30)]
    window_starts = range(-3300, 301, 300)
    assert windows == [
        (timestamp_at(s), timestamp_at(s + SECONDS_PER_HOUR), count, None, mean, None)
        for s, (count, mean) in zip(window_starts, expected_stats)
    ]


def test_downsampling_breaks_speed_ties_by_earliest_timestamp(report):
    rows = build_speed_rows(
        (1, 0, 50.0),
        (1, 9, 90.0),
        (1, 5, 90.0),
        (1, 20, 60.0),
        (1, SECONDS_PER_HOUR - 1, 50.0),
        (1, SECONDS_PER_HOUR, 1.0),
    )
    assert [
        (row[0], *row[4:])
        for row in report("speed_chart_downsample", truck_history=rows)
    ] == [
        (1, True, False, True, False),
        (3, False, False, False, True),
        (5, False, True, False, False),
        (6, True, True, True, True),
    ]


def test_rollups_weight_readings_equally_and_count_distinct_trucks(report):
    rows = build_speed_rows(
        (1, 0, 80.0), (1, 59, 100.0), (1, 60, 30.0), (None, 60, None)
    )
    totals = [
        ("1", timestamp_at(0), 3, 1, 1, 30, 70, 100),
        ("fleet", timestamp_at(0), 4, 1, 1, 30, 70, 100),
    ]
    assert report("dashboard_rollups", truck_history=rows) == [
        *((grain, *row) for grain in ("day", "hour") for row in totals),
        ("minute", "1", timestamp_at(0), 2, 1, 1, 80, 90, 100),
        ("minute", "1", timestamp_at(60), 1, 1, 0, 30, 30, 30),
        ("minute", "fleet", timestamp_at(0), 2, 1, 1, 80, 90, 100),
        ("minute", "fleet", timestamp_at(60), 2, 1, 0, 30, 30, 30),
    ]


def test_message_rate_counts_bytes_and_skips_empty_minutes(report):
    rows = [
        make_raw_message(1, 1, "é".encode()),
        make_raw_message(2, None, None, 59.999999),
        make_raw_message(3, 1, b"abc", 180),
    ]
    assert report("message_rate", truck_messages=rows) == [
        (timestamp_at(0), 2, 2, 2),
        (timestamp_at(180), 1, 3, 3),
    ]


def test_lag_percentiles_use_nearest_rank(report):
    lags = [-1, 0, *range(1, 17), 600, 601]
    rows = [message(n, None, -lag, arrival=0) for n, lag in enumerate(lags)] + [
        make_raw_message(99, 1, b"{}")
    ]
    assert report("delivery_lag_report", truck_messages=rows) == [
        (timestamp_at(0), 20, 1, 1, 8e6, 600e6, 601e6, 601e6)
    ]


def test_only_strictly_older_messages_are_out_of_order(report):
    timings = [(100, 0), (100, 1), (99.5, 2), (604, 3), (604, 4), (200, 5)]
    rows = [
        message(n, 1, event_time, arrival_time)
        for n, (event_time, arrival_time) in enumerate(timings)
    ] + [message(9, 2, 0, 9)]
    rows.append(message(10, 1, 150, arrival=3))
    assert report("out_of_order_messages", truck_messages=rows) == [
        (0, 2, 1, timestamp_at(99.5), timestamp_at(100), 500_000),
        (0, 5, 1, timestamp_at(200), timestamp_at(604), 404_000_000),
    ]


def test_reconciliation_matches_on_whole_seconds_and_deduplicates_readings(report):
    topic_rows = [
        message(1, 1, 0.9),
        message(2, 1, 0.1),
        message(3, 1, 1),
        message(4, 1, 2, speed=NAN),
    ]
    history_rows = build_history_rows(
        *[(1, 0, 1.5, 70.0, 0.5)] * 2, (1, 1, 1.5, 70.0, 0.6), (1, DAY, 1.5, None, 0.5)
    )
    assert report(
        "topic_history_reconciliation",
        truck_messages=topic_rows,
        truck_history=history_rows,
    ) == [(1, FIRST, 1, 1, 1)]


def test_heavy_sender_threshold_is_one_thousandth_of_keyed_messages(report):
    truck_ids = Counter({1: 2996, 2: 3, 3: 1, None: 500}).elements()
    rows = [make_raw_message(n, truck_id, None) for n, truck_id in enumerate(truck_ids)]
    assert report("approx_heavy_senders", truck_messages=rows) == [
        (1, 2996, 3000),
        (2, 3, 3000),
    ]


def test_dump_coverage_deduplicates_rows_and_counts_only_complete_sensors(report):
    complete_dump = "Accelerometer Sensor:\n x: 1\n y: 2\n z: 3"
    partial_dump = "Gyroscope Sensor:\n x: 1\n y: 2"
    rows = [(1, timestamp_at(0), complete_dump)] * 2 + [
        (1, timestamp_at(1), partial_dump),
        (1, timestamp_at(2), "asleep"),
        (None, timestamp_at(0), complete_dump),
    ]
    assert report(
        "sensor_dump_coverage", sensor_dumps=rows + [(2, None, None)] * 2
    ) == [
        (1, 3, 1, 1, 0, 0, timestamp_at(1)),
        (2, 1, 1, 0, 0, 0, None),
    ]


def test_smoothing_resets_after_gap_over_30_minutes(report, any_segments):
    rows = build_speed_rows(
        (1, 0, 100.0),
        (1, 0, 0.0),
        (1, 9, -1.0),
        (1, 1800, 50.0),
        (1, 3601, 20.0),
        (1, 3602, 30.0),
    )
    smoothed = {row[0]: row[-1] for row in report("smoothed_speed", truck_history=rows)}
    assert smoothed == approx({1: 100, 2: 90, 4: 86, 5: 20, 6: 21})


def test_step_correlations_are_null_for_constants_and_stable_for_extreme_values(
    report, any_segments
):
    normal_rows = [
        (1, 60.0, SECONDS_PER_HOUR),
        (1, 20.0, 3 * SECONDS_PER_HOUR),
        (1, 30.0, 2 * SECONDS_PER_HOUR),
        (2, 50.0, 9.0),
        (3, 5.0, 9.0),
        (3, 6.0, 9.0),
    ]
    large_value_rows = [
        (4, 10.0, 1e200),
        (4, 20.0, 1.0),
        (4, 30.0, 2.0),
        (4, 40.0, 3e199),
    ]
    small_value_rows = [
        (5, speed, seconds * 1e-200) for _, speed, seconds in normal_rows[:3]
    ]
    rows = steps(*normal_rows, *large_value_rows, *small_value_rows)

    def get_correlations_by_truck(query_name):
        return {row[1]: row[-1] for row in report(query_name, trip_steps=rows)}

    speed_corr = -40 / math.sqrt(2 * 2600 / 3)
    large_value_corr = -10.5 / math.sqrt(500 * 0.6675)
    assert get_correlations_by_truck("distance_correlation_table") == approx(
        {1: 0.5, 2: None, 3: None, 4: -0.035333, 5: 0.5}, abs=1e-6
    )
    assert get_correlations_by_truck("speed_correlation_table") == approx(
        {1: speed_corr, 2: None, 3: None, 4: large_value_corr, 5: speed_corr}
    )


def test_column_profile_median_averages_two_middle_values(report):
    rows = build_history_rows(
        *(
            (None, None, km, speed, None)
            for km, speed in [(-2, 5), (2, 5), (4, None), (12, 8)]
        )
    )
    assert report("history_column_profile", truck_history=rows) == [
        ("distance_covered", 4, 0, 1, 4, -2, 12, 4, approx(math.sqrt(26)), 3),
        ("engine_speed", 3, 1, 0, 2, 5, 8, 6, approx(math.sqrt(2)), 5),
        ("fuel_consumed", 0, 4, 0, 0, None, None, None, None, None),
    ]


def test_measure_correlations_use_average_rank_for_ties(report, any_segments):
    values = [
        (1e200, 0.0, 7.0),
        (2e200, 0.0, 7.0),
        (3e200, 1.0, 7.0),
        (4e200, 7.0, 7.0),
        (9.0, None, 7.0),
    ]
    assert report(
        "measure_correlation_matrix",
        truck_history=build_history_rows(*((None, None, *row) for row in values)),
    ) == [
        (
            "distance_covered",
            "engine_speed",
            4,
            approx(11 / math.sqrt(5 * 34)),
            approx(math.sqrt(0.9)),
        ),
        ("distance_covered", "fuel_consumed", 4, None, None),
        ("engine_speed", "fuel_consumed", 4, None, None),
    ]

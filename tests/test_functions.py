"""Tests for column expressions on typical and edge-case values."""

from __future__ import annotations

from datetime import date, datetime, timezone

import numpy as np
import pytest

from haulmetry.functions.driving import fuel_rate, is_speeding
from haulmetry.functions.numeric import finite_or_null, pearson, round_half_even
from haulmetry.functions.times import (
    HOUR,
    day_label,
    floor_time,
    format_utc_timestamp,
    parse_utc_timestamp,
    utc_date,
)
from tests.builders import INF, NAN, make_df, collect_tuples


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def apply(spark, data_type, values, expression):
    return [
        result
        for (result,) in collect_tuples(
            make_df(spark, f"v {data_type}", [(v,) for v in values]).select(expression)
        )
    ]


def test_fuel_rate_matches_numpy_interpolation(spark):
    speeds = [
        -1.0,
        60.0,
        80.0,
        140.0,
        200.0,
        250.0,
        INF,
        NAN,
        *np.random.default_rng(1).uniform(0, 260, 500),
    ]
    expected = np.interp(speeds, [80, 200], [0.01, 0.1])
    np.testing.assert_array_equal(
        apply(spark, "double", speeds, fuel_rate("v")), expected
    )
    assert apply(spark, "double", [None], fuel_rate("v")) == [None]


def test_rounding_matches_numpy(spark):
    values = [0.125, 0.375, 2.675, -0.125, *(np.arange(2000) / 1000 + 0.005)]
    assert (
        apply(spark, "double", values, round_half_even("v"))
        == np.round(values, 2).tolist()
    )


def test_is_speeding_excludes_exact_limit_and_includes_nan(spark):
    assert apply(spark, "double", [80.0, 80.01, NAN, None], is_speeding("v")) == [
        False,
        True,
        True,
        None,
    ]


def test_non_finite_values_become_null(spark):
    assert apply(
        spark, "double", [-1.5, NAN, INF, -INF, None], finite_or_null("v")
    ) == [-1.5, None, None, None, None]


def test_correlation_is_null_for_zero_variance(spark):
    rows = (
        [(1, 0.1, float(y)) for y in range(30)]
        + [(2, 1.0, 1.0)]
        + [(3, 0.1 * x, -0.3 * x) for x in range(30)]
    )
    groups = (
        make_df(spark, "k int, x double, y double", rows).repartition(4).groupBy("k")
    )
    result = dict(collect_tuples(groups.agg(pearson("x", "y"))))
    assert result == {1: None, 2: None, 3: pytest.approx(-1)}
    assert result[3] >= -1


def test_timestamp_parsing_is_strict(spark):
    cases = {
        "2024-02-29 23:59:59": utc_datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00.5": utc_datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "1969-12-31 23:59:59.999999": utc_datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "0001-01-01 00:00:00": utc_datetime(1, 1, 1),
        "0000-01-01 00:00:00": None,
        "2024-02-30 00:00:00": None,
        "2024-02-01 24:00:00": None,
        "2024-02-01 23:59:60": None,
        "2024-02-01 00:00:00.": None,
        "2024-02-01 00:00:00.1234567": None,
        "2024-02-01T00:00:00": None,
        " 2024-02-01 00:00:00": None,
        "2024-02-01 00:00:00\n": None,
        "01/02/2024 00:00:00": None,
        None: None,
    }
    assert (
        dict(zip(cases, apply(spark, "string", cases, parse_utc_timestamp("v"))))
        == cases
    )


def test_timestamp_formatting_omits_fractional_seconds_only_when_zero(spark):
    timestamps = [
        utc_datetime(2024, 3, 10, 2, 30),
        utc_datetime(2024, 3, 10, 5, 30, 0, 120),
        utc_datetime(1969, 12, 31, 23, 59, 59, 500_000),
        None,
    ]
    expected = [
        "2024-03-10 02:30:00",
        "2024-03-10 05:30:00.000120",
        "1969-12-31 23:59:59.500000",
        None,
    ]
    assert apply(spark, "timestamp", timestamps, format_utc_timestamp("v")) == expected


def test_day_and_hour_truncation_uses_utc_including_before_epoch(spark):
    timestamps = [
        utc_datetime(2024, 3, 1, 0, 10),
        utc_datetime(1969, 12, 31, 23, 10),
        None,
    ]
    assert apply(spark, "timestamp", timestamps, floor_time("v", HOUR)) == [
        utc_datetime(2024, 3, 1),
        utc_datetime(1969, 12, 31, 23),
        None,
    ]
    assert apply(spark, "timestamp", timestamps, utc_date("v")) == [
        date(2024, 3, 1),
        date(1969, 12, 31),
        None,
    ]
    assert apply(spark, "timestamp", timestamps, day_label("v")) == [
        "2024-03-01",
        "1969-12-31",
        "unknown",
    ]

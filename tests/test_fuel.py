"""Tests for fuel consumption and refuelling calculations on synthetic trip steps."""

from __future__ import annotations

import random

import pytest

from haulmetry.analytics.fuel import rank_by_fuel_economy, compute_tank_range
from haulmetry.analytics.refuelling import summarise_refuel_cycles
from haulmetry.operators.skew import MIN_ROWS_SETTING
from haulmetry.operators.steps import (
    resume_trips,
    with_running_totals,
    build_step_series,
    filter_until_tank_empty,
    clean_steps,
)
from haulmetry.schemas import TRIP_STEPS_SCHEMA, TRUCK_HISTORY_SCHEMA
from haulmetry.session import default_settings
from haulmetry.sources.scratch import materialize
from tests.builders import INF, NAN, timestamp_at, make_df, collect_tuples


def make_fuel_step(step_id: int, truck_id: int, litres: float) -> tuple:
    """Build a step that consumes the given amount of fuel at 50 km/h (0.5 litres per hour)."""
    return step_id, truck_id, timestamp_at(0), 50.0, litres * 7200


def test_drops_invalid_and_duplicate_steps(spark):
    invalid_values = [
        (None, 1.0),
        (NAN, 1.0),
        (INF, 1.0),
        (-1.0, 1.0),
        (1.0, None),
        (1.0, -1.0),
        (1.0, INF),
    ]
    rows = [
        (n, 1, timestamp_at(0), *values) for n, values in enumerate(invalid_values)
    ] + [(20, None, timestamp_at(0), 1.0, 1.0)]
    steps_df = make_df(
        spark, TRIP_STEPS_SCHEMA, rows + [(21, 1, timestamp_at(0), 0.0, 0.0)] * 3
    )
    assert collect_tuples(clean_steps(steps_df), "step_id") == [(21,)]


def test_excludes_step_that_empties_tank(spark):
    steps_df = make_df(
        spark,
        TRIP_STEPS_SCHEMA,
        [(n, 1, timestamp_at(n), 80.0, 3600.0) for n in range(3)]
        + [make_fuel_step(9, 2, 2.0)],
    )
    completed_steps_df = filter_until_tank_empty(
        with_running_totals(build_step_series(steps_df), tank=2).rows
    ).orderBy("step_id")
    assert collect_tuples(completed_steps_df, "fuel_remaining") == [
        (pytest.approx(1.2),),
        (pytest.approx(0.4),),
    ]
    ranges = sorted(collect_tuples(compute_tank_range(steps_df, tank=2)))
    assert ranges == [
        (1, 2, 160, pytest.approx(0.4), 2, timestamp_at(2)),
        (2, 0, 0, 2, 9, timestamp_at(0)),
    ]


def test_running_totals_resume_when_earlier_steps_are_already_processed(
    spark, any_segments
):
    steps_df = make_df(
        spark, TRIP_STEPS_SCHEMA, [make_fuel_step(n, 1, 1.0) for n in range(40)]
    )
    history_df = make_df(
        spark,
        TRUCK_HISTORY_SCHEMA,
        [(1, 1, None, 9.0, 0.0, 9.0), (2, 1, None, 5000.0, 0.0, 700.0)],
    )
    totals_df = resume_trips(
        steps_df, history_df, clean_steps(steps_df).filter("step_id >= 38")
    )
    result = sorted(
        collect_tuples(totals_df, "distance_covered", "fuel_consumed", "fuel_remaining")
    )
    assert result == [(5100, 701, 599), (5200, 702, 598)]


def test_trucks_with_equal_fuel_economy_have_same_rank(spark):
    speeds = {1: 50.0, 2: 70.0, 3: 140.0, 4: 250.0, 5: 0.0}
    steps_df = make_df(
        spark,
        TRIP_STEPS_SCHEMA,
        [
            (truck_id, truck_id, timestamp_at(0), kmh, 1234.5)
            for truck_id, kmh in speeds.items()
        ],
    )
    ranking = sorted(
        collect_tuples(
            rank_by_fuel_economy(steps_df),
            "truck_id",
            "litres_per_100km",
            "place",
            "fleet_share",
        )
    )
    assert ranking == [
        (1, 1.0, 1, 0.5),
        (2, 1.0, 1, 0.5),
        (3, 5.5, 3, 0.75),
        (4, 10.0, 4, 1.0),
    ]


def test_refuel_cycles_match_sequential_simulation(spark, any_segments):
    rng = random.Random(7)
    litres_by_truck = {
        1: [
            rng.choice([0.0, rng.uniform(0, 400), rng.uniform(0, 90), 1e250])
            for _ in range(150)
        ],
        2: [rng.uniform(0, 25) for _ in range(200)],
        3: [300.0, 300.0, 600.0, 599.0, 0.0, 1.0] * 5,
        4: [0.1] * 60,
        5: [700.0],
    }
    expected = []
    for truck_id, litres_per_step in litres_by_truck.items():
        cycle_no, cycle_start, cycle_litres = 1, 0, []
        for n, litres in enumerate(litres_per_step):
            is_tank_empty = sum(cycle_litres) + litres >= 600
            cycle_litres += [] if is_tank_empty else [litres]
            if is_tank_empty or n == len(litres_per_step) - 1:
                empty_step_id = n * 10 + truck_id if is_tank_empty else None
                expected.append(
                    (
                        truck_id,
                        cycle_no,
                        cycle_start * 10 + truck_id,
                        empty_step_id,
                        len(cycle_litres),
                        pytest.approx(sum(cycle_litres)),
                    )
                )
                cycle_no = cycle_no + 1
                cycle_start = n + 1
                cycle_litres = []

    rows = [
        make_fuel_step(n * 10 + truck_id, truck_id, litres)
        for truck_id, litres_per_step in litres_by_truck.items()
        for n, litres in enumerate(litres_per_step)
    ]
    cycles_df = summarise_refuel_cycles(
        make_df(spark, TRIP_STEPS_SCHEMA, rows + rows[:9])
    )
    assert sorted(collect_tuples(cycles_df.drop("km"))) == expected


@pytest.mark.parametrize("segment_rows", [7000, 25_000, 40_000, 100_000])
def test_step_exceeding_tank_capacity_ends_cycle_for_any_segment_size(
    spark, segment_rows
):
    rng = random.Random(1)
    rows = []
    empty_step_ids = []
    fuel_remaining = 600.0
    for step_id in range(100_000):
        speed = rng.uniform(60, 120)
        seconds = 4294967.295 if rng.random() < 0.5 else rng.uniform(1, 600)
        rows.append((step_id, 1, timestamp_at(0), speed, seconds))
        fuel_remaining -= (
            seconds / 3600 * speed * (0.01 + max(speed - 80, 0) * 0.09 / 120)
        )
        if fuel_remaining <= 0:
            empty_step_ids.append(step_id)
            fuel_remaining = 600.0

    steps_df = materialize(make_df(spark, TRIP_STEPS_SCHEMA, rows))
    with default_settings(spark, {MIN_ROWS_SETTING: str(segment_rows)}):
        cycles = sorted(
            collect_tuples(
                summarise_refuel_cycles(steps_df), "run_no", "empty_step_id", "litres"
            )
        )
    assert [cycle[:2] for cycle in cycles[: len(empty_step_ids)]] == list(
        enumerate(empty_step_ids, 1)
    )
    assert (
        len(cycles) == len(empty_step_ids) + (empty_step_ids[-1] != rows[-1][0])
        and max(cycle[2] for cycle in cycles) < 600
    )

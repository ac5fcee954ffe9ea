"""Clean driving steps and compute running totals of distance, fuel consumed and fuel remaining."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from haulmetry.functions.columns import all_of, all_not_null
from haulmetry.functions.driving import TANK_LITRES, fuel_rate, step_distance
from haulmetry.operators.history import get_latest_readings
from haulmetry.operators.series import Series


def clean_steps(steps: DataFrame) -> DataFrame:
    """Return deduplicated steps that have a truck ID and a finite, non-negative speed and duration.

    Adds ``step_km``, ``fuel_rate`` (litres per km) and ``step_litres``.
    """
    return steps.filter(_is_valid_step()).distinct().withColumns(_consumption_columns())


def build_step_series(
    steps: DataFrame, cleaned_steps: DataFrame | None = None
) -> Series:
    """Build a series of valid steps per truck, ordered by ``step_id``. Reuses ``cleaned_steps`` if provided."""
    if cleaned_steps is not None:
        return Series.of(cleaned_steps, ["truck_id"], ["step_id"], like=steps)
    series = Series.of(
        steps.filter(_is_valid_step()),
        ["truck_id"],
        ["step_id"],
        like=steps,
        drop_copies=True,
    )
    return series.with_columns(**_consumption_columns())


def with_running_totals(series: Series, tank: float = TANK_LITRES) -> Series:
    """Add running ``distance_covered``, ``fuel_consumed`` and ``fuel_remaining``, starting at zero with a full tank."""
    totals = series.with_running_sum(
        distance_covered="step_km", fuel_consumed="step_litres"
    )
    return totals.with_columns(fuel_remaining=lit(tank) - col("fuel_consumed"))


def filter_until_tank_empty(totals: DataFrame) -> DataFrame:
    """Keep each truck's steps before the one that empties its tank. Fuel never increases, so a filter suffices."""
    return totals.filter("fuel_remaining > 0")


def resume_trips(
    steps: DataFrame,
    history: DataFrame,
    cleaned_steps: DataFrame | None = None,
    tank: float = TANK_LITRES,
) -> DataFrame:
    """Compute running totals, resuming the distance and fuel counters from each truck's latest stored reading.

    A counter starts at zero if the truck has no history or its stored value is null. The tank always
    starts full. The stored reading is unioned in as the first step, which avoids a join.
    """
    initial_totals = get_latest_readings(history).selectExpr(
        "truck_id",
        "coalesce(distance_covered, 0) AS step_km",
        "coalesce(fuel_consumed, 0) AS _stored_litres",
        "0D AS step_litres",
    )
    seeded_steps = (
        clean_steps(steps) if cleaned_steps is None else cleaned_steps
    ).unionByName(initial_totals, allowMissingColumns=True)
    totals = build_step_series(steps, seeded_steps).with_running_sum(
        distance_covered="step_km",
        fuel_consumed=coalesce("_stored_litres", "step_litres"),
        _burnt="step_litres",
    )
    step_totals = totals.to_frame().filter(all_not_null("step_id"))
    return step_totals.withColumn("fuel_remaining", lit(tank) - col("_burnt")).drop(
        "_stored_litres", "_burnt"
    )


def _is_valid_step() -> Column:
    range_checks = (
        (col(name) >= 0) & (col(name) < math.inf)
        for name in ("engine_speed", "time_elapsed")
    )
    return all_not_null("truck_id") & all_of(range_checks)


def _consumption_columns() -> dict[str, Column]:
    return {
        "step_km": step_distance(),
        "fuel_rate": fuel_rate(),
        "step_litres": step_distance() * fuel_rate(),
    }

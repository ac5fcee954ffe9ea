"""Fuel analytics: range on one tank, consumption by speed and by truck, and daily usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.driving import TANK_LITRES
from haulmetry.functions.numeric import pearson
from haulmetry.functions.times import HOUR, utc_date
from haulmetry.operators.history import is_same_trip, build_reading_series
from haulmetry.operators.ranks import compute_distribution
from haulmetry.operators.steps import (
    with_running_totals,
    build_step_series,
    clean_steps,
)
from haulmetry.sources.scratch import materialize


def compute_tank_range(steps: DataFrame, tank: float = TANK_LITRES) -> DataFrame:
    """Compute each truck's step count, distance and remaining fuel on one tank, and the step that empties it."""
    has_fuel = col("fuel_remaining") > 0
    empty_step_id = when(~has_fuel, col("step_id"))
    return (
        with_running_totals(build_step_series(steps), tank)
        .rows.groupBy("truck_id")
        .agg(
            count_if(has_fuel).alias("kept_steps"),
            F.max(when(has_fuel, col("distance_covered")).otherwise(0.0)).alias(
                "range_km"
            ),
            F.min(when(has_fuel, col("fuel_remaining")).otherwise(float(tank))).alias(
                "fuel_remaining"
            ),
            F.min(empty_step_id).alias("empty_step_id"),
            min_by("step_ts", empty_step_id).alias("empty_ts"),
        )
    )


def aggregate_by_speed_band(
    steps: DataFrame, band_width: int = 10, speed_cap: int = 200
) -> DataFrame:
    """Aggregate fleet-wide steps, trucks, hours, distance and fuel by speed band, clamping speeds to ``speed_cap``."""
    band = (
        floor(least("engine_speed", lit(speed_cap)) / band_width) * band_width
    ).cast("int")
    bands_df = (
        clean_steps(steps)
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("steps"),
            count_distinct("truck_id").alias("trucks"),
            F.sum(col("time_elapsed") / HOUR).alias("hours"),
            F.sum("step_km").alias("km"),
            F.sum("step_litres").alias("litres"),
        )
    )
    # There are at most speed_cap / band_width + 1 bands, so it is safe to collect them into one row with their total.
    collected_df = bands_df.agg(
        collect_list(struct("*")).alias("bands"), F.sum("litres").alias("all_litres")
    )
    with_total_df = collected_df.select(inline("bands"), "all_litres")
    return with_total_df.withColumn(
        "fuel_share", try_divide("litres", "all_litres")
    ).drop("all_litres")


def rank_by_fuel_economy(steps: DataFrame) -> DataFrame:
    """Rank trucks with a positive distance by litres per 100 km, rounded to four decimals.

    Ties share a ``place``; ``fleet_share`` is the fraction of trucks that are at least as fuel-efficient.
    """
    per_truck_df = materialize(
        clean_steps(steps)
        .groupBy("truck_id")
        .agg(F.sum("step_km").alias("km"), F.sum("step_litres").alias("litres"))
        .filter("km > 0")
        .withColumn("litres_per_100km", expr("round(100 * litres / km, 4)"))
    )
    ranks_df = compute_distribution(per_truck_df, [], "litres_per_100km").selectExpr(
        "litres_per_100km",
        "at_most - tied + 1 AS place",
        "at_most / total AS fleet_share",
    )
    # Safe to broadcast at any fleet size: the fuel curve keeps the value between 1 and 10, so at most 90,001 ranks exist.
    return per_truck_df.join(broadcast(ranks_df), "litres_per_100km").select(
        *per_truck_df.columns, "place", "fleet_share"
    )


def daily_usage(history: DataFrame) -> DataFrame:
    """Compute distance and fuel per truck and UTC day by summing positive counter deltas within trips."""
    counters = {"km": "distance_covered", "litres": "fuel_consumed"}
    lagged_df = (
        build_reading_series(history, *counters.values())
        .with_previous("reading_ts", *counters.values())
        .rows
    )
    delta_sums = [
        expr(
            f"sum(if(same_trip, greatest({counter} - previous.{counter}, 0), 0)) AS {name}"
        )
        for name, counter in counters.items()
    ]
    return (
        lagged_df.withColumn("same_trip", is_same_trip())
        .groupBy("truck_id", utc_date("reading_ts").alias("reading_day"))
        .agg(count("*").alias("readings"), *delta_sums)
        .withColumn("litres_per_100km", expr("try_divide(100 * litres, km)"))
    )


def fit_fuel_regression(history: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fuel on distance per truck, returning the slope and R-squared."""
    x, y = "distance_covered", "fuel_consumed"
    slope_sql = f"""
        CASE WHEN min({x}) = max({x}) THEN NULL
             WHEN min({y}) = max({y}) THEN 0
             ELSE try_divide(covar_pop({x}, {y}), var_pop({x})) END"""
    return (
        history.filter(all_not_null("truck_id", x, y))
        .groupBy("truck_id")
        .agg(
            count("*").alias("readings"),
            avg(x).alias("mean_distance"),
            avg(y).alias("mean_fuel"),
            expr(slope_sql).alias("litres_per_km"),
            F.pow(pearson(x, y), 2).alias("r_squared"),
        )
    )

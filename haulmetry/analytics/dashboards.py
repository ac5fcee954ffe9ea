"""Time series for dashboards: windowed averages, rollups and downsampled chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    window,
)

from haulmetry.analytics.speed import FLEET
from haulmetry.functions.columns import all_not_null
from haulmetry.functions.driving import is_speeding
from haulmetry.functions.times import DAY, HOUR, MINUTE, floor_time
from haulmetry.operators.history import READING_KEY

AVERAGE_COLUMNS = {
    "avg_distance": "distance_covered",
    "avg_speed": "engine_speed",
    "avg_fuel": "fuel_consumed",
}
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def measure_totals() -> dict[str, Column]:
    """Return mergeable partial aggregates for averages: ``readings``, plus a sum and a count per measure."""
    totals = {"readings": count("*")}
    for measure in AVERAGE_COLUMNS.values():
        totals |= {f"{measure}_sum": F.sum(measure), f"{measure}_count": count(measure)}
    return totals


def averages_from_totals() -> list[Column]:
    """Return the mean of each measure, computed from the ``measure_totals`` columns."""
    return [
        expr(f"try_divide({measure}_sum, {measure}_count) AS {name}")
        for name, measure in AVERAGE_COLUMNS.items()
    ]


def tumbling_averages(
    history: DataFrame, length: int = MINUTE, keys: Sequence[str] = ("truck_id",)
) -> DataFrame:
    """Compute the row count and measure averages per key and tumbling window of ``length`` seconds."""
    return (
        history.filter(all_not_null(*keys, "reading_ts"))
        .groupBy(*keys, floor_time("reading_ts", length).alias("window_start"))
        .agg(
            count("*").alias("readings"),
            *(avg(measure).alias(name) for name, measure in AVERAGE_COLUMNS.items()),
        )
    )


def sliding_averages(
    history: DataFrame, length: int = HOUR, slide: int = 5 * MINUTE
) -> DataFrame:
    """Compute fleet-wide row counts and measure averages over ``length``-second windows, every ``slide`` seconds.

    Readings are pre-aggregated per slide interval, so only partial aggregates are replicated to overlapping windows.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    totals = measure_totals()
    return (
        history.filter(all_not_null("reading_ts"))
        .groupBy(floor_time("reading_ts", slide).alias("pane"))
        .agg(*(total.alias(name) for name, total in totals.items()))
        .groupBy(window("pane", f"{length} seconds", f"{slide} seconds"))
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select("window_start", "window_end", "readings", *averages_from_totals())
    )


def hourly_speeds(history: DataFrame) -> DataFrame:
    """Compute the row count, average speed and maximum speed per truck and UTC hour."""
    return (
        history.filter(all_not_null(*READING_KEY))
        .groupBy("truck_id", floor_time("reading_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            avg("engine_speed").alias("avg_speed"),
            F.max("engine_speed").alias("max_speed"),
        )
    )


def rollup_speeds(history: DataFrame) -> DataFrame:
    """Roll up speed statistics by minute, hour and day, for each truck and for the fleet.

    Only the minute grain is computed from raw readings; coarser grains re-aggregate it. Fleet rows
    re-aggregate the per-truck rows, which also gives an exact truck count without a distinct aggregate.
    """
    rollup_aggs = [
        *(
            F.sum(name).alias(name)
            for name in ("readings", "speeding", "speeds", "speed_sum")
        ),
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
    ]
    grains_sql = ", ".join(f"'{name}', {seconds}L" for name, seconds in GRAINS.items())
    per_truck_df = (
        history.filter(all_not_null("reading_ts"))
        .groupBy("truck_id", floor_time("reading_ts", MINUTE).alias("minute"))
        .agg(
            count("*").alias("readings"),
            count_if(is_speeding()).alias("speeding"),
            count("engine_speed").alias("speeds"),
            F.sum("engine_speed").alias("speed_sum"),
            F.min("engine_speed").alias("min_speed"),
            F.max("engine_speed").alias("max_speed"),
        )
        .selectExpr("*", f"explode(map({grains_sql})) AS (grain, seconds)")
        .groupBy(
            "grain",
            "truck_id",
            floor_time("minute", col("seconds")).alias("bucket_start"),
        )
        .agg(expr("least(count(truck_id), 1) AS trucks"), *rollup_aggs)
    )
    fleet_df = per_truck_df.groupBy("grain", "bucket_start").agg(
        F.sum("trucks").alias("trucks"), *rollup_aggs
    )
    return (
        per_truck_df.filter("trucks > 0")
        .unionByName(fleet_df, allowMissingColumns=True)
        .selectExpr(
            "grain",
            f"coalesce(string(truck_id), '{FLEET}') AS series",
            "bucket_start",
            "readings",
            "trucks",
            "speeding",
            "min_speed",
            "try_divide(speed_sum, speeds) AS avg_speed",
            "max_speed",
        )
    )


def downsample_for_chart(history: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Keep the first, last, slowest and fastest reading per truck and time bucket (M4) to preserve the chart's shape."""
    reading_sql = "struct(reading_ts, reading_id, engine_speed)"
    agg_sql_by_flag = {
        "is_first": f"min({reading_sql})",
        "is_last": f"max({reading_sql})",
        "is_min": f"min(struct(engine_speed, {reading_sql} AS reading)).reading",
        "is_max": f"min(struct(-engine_speed, {reading_sql} AS reading)).reading",
    }
    return (
        history.filter(all_not_null(*READING_KEY, "engine_speed"))
        .groupBy("truck_id", floor_time("reading_ts", bucket_seconds))
        .agg(*(expr(agg_sql).alias(flag) for flag, agg_sql in agg_sql_by_flag.items()))
        .withColumn("point", explode(array_distinct(array(*agg_sql_by_flag))))
        .selectExpr(
            "point.reading_id",
            "truck_id",
            "point.reading_ts",
            "point.engine_speed",
            *(
                f"point.reading_id = {flag}.reading_id AS {flag}"
                for flag in agg_sql_by_flag
            ),
        )
    )

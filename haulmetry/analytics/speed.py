"""Speed analytics: speeding episodes and rankings, stuck sensors, anomalies, smoothing and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    percentile_approx,
    row_number,
    stddev_pop,
    struct,
    when,
)

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.driving import SPEED_LIMIT_KMH, is_speeding
from haulmetry.functions.times import seconds_between, utc_date
from haulmetry.operators.history import (
    READING_KEY,
    TIME_ORDER,
    is_same_trip,
    build_reading_series,
)

FLEET = "fleet"

_READING_COLUMNS = ("reading_id", "truck_id", "reading_ts", "engine_speed")


def find_speeding_episodes(
    history: DataFrame, speed_limit: float = SPEED_LIMIT_KMH
) -> DataFrame:
    """Return one row per run of consecutive speeding readings within a trip, with its duration and peak speed."""
    series = build_reading_series(history, "engine_speed").with_previous(
        "reading_ts", "engine_speed"
    )
    is_episode_start = ~(
        is_same_trip() & is_speeding("previous.engine_speed", speed_limit)
    )
    return (
        series.with_running_sum(episode=is_episode_start.cast("long"))
        .rows.filter(is_speeding(limit=speed_limit))
        .groupBy("truck_id", "episode")
        .agg(
            F.max(when(is_episode_start, col("reading_id"))).alias("first_id"),
            F.min("reading_ts").alias("start_ts"),
            F.max("reading_ts").alias("end_ts"),
            seconds_between(F.min("reading_ts"), F.max("reading_ts"))
            .cast("long")
            .alias("duration_seconds"),
            count("*").alias("readings"),
            F.max("engine_speed").alias("peak_speed"),
        )
        .drop("episode")
    )


def detect_stuck_sensors(history: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of at least ``min_readings`` (minimum two) consecutive readings with an identical positive speed.

    Only readings that repeat the previous speed are grouped, which avoids shuffling the many single-reading runs.
    """
    series = build_reading_series(history, "engine_speed").with_previous(
        *TIME_ORDER, "engine_speed"
    )
    is_repeat = expr("engine_speed <=> previous.engine_speed")
    first_reading = F.min("previous")
    last_reading = F.max(struct(*TIME_ORDER))
    return (
        series.with_running_sum(run=(~is_repeat).cast("long"))
        .rows.filter(is_repeat & (col("engine_speed") > 0))
        .groupBy("truck_id", "run")
        .agg(
            first_reading["reading_id"].alias("first_id"),
            last_reading["reading_id"].alias("last_id"),
            first_reading["reading_ts"].alias("start_ts"),
            last_reading["reading_ts"].alias("end_ts"),
            F.max("engine_speed").alias("engine_speed"),
            (count("*") + 1).alias("readings"),
        )
        .filter(col("readings") >= min_readings)
        .drop("run")
    )


def top_speeders(
    history: DataFrame, top_n: int = 10, speed_limit: float = SPEED_LIMIT_KMH
) -> DataFrame:
    """Return the ``top_n`` trucks with the most speeding readings per UTC day, breaking ties by smallest id.

    Spark limits each task's output to ``top_n`` trucks per day before the final ranking.
    """
    rank_window = Window.partitionBy("reading_day").orderBy(
        desc("speeding"), "truck_id"
    )
    return (
        history.filter(all_not_null(*READING_KEY, "engine_speed"))
        .groupBy(utc_date("reading_ts").alias("reading_day"), "truck_id")
        .agg(
            count_if(is_speeding(limit=speed_limit)).alias("speeding"),
            count("*").alias("readings"),
            F.max("engine_speed").alias("peak_speed"),
        )
        .filter("speeding > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "reading_day", "place", "truck_id", "speeding", "readings", "peak_speed"
        )
    )


def detect_speed_anomalies(
    history: DataFrame, window_size: int = 20, max_z: float = 4.0
) -> DataFrame:
    """Return readings whose absolute z-score against the truck's previous ``window_size`` readings exceeds ``max_z``."""
    series = build_reading_series(history, "engine_speed").with_trailing(
        window_size,
        before=count("*"),
        baseline_mean=avg("engine_speed"),
        baseline_std=stddev_pop("engine_speed"),
    )
    return (
        series.rows.withColumn(
            "z_score", expr("try_divide(engine_speed - baseline_mean, baseline_std)")
        )
        .filter((col("before") == window_size) & (F.abs("z_score") > max_z))
        .select(*_READING_COLUMNS, "baseline_mean", "baseline_std", "z_score")
    )


def smooth_speed(history: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially smooth non-negative speeds with smoothing factor ``alpha``, resetting at the start of each trip."""
    speed = col("engine_speed")
    same_trip = col("same_trip")
    series = build_reading_series(
        history.select(*_READING_COLUMNS), only=speed >= 0
    ).with_previous("reading_ts")
    series = series.with_rows(
        series.rows.withColumn("same_trip", is_same_trip()).drop("previous")
    )
    decay = when(same_trip, 1 - alpha).otherwise(0.0)
    weighted_speed = when(same_trip, speed * alpha).otherwise(speed)
    return series.with_recurrence("smoothed", decay, weighted_speed).rows.select(
        *_READING_COLUMNS, "smoothed"
    )


def estimate_speed_percentiles(history: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 speed per truck and for the fleet, with relative rank error at most ``1 / accuracy``."""
    speeds_df = history.filter(all_not_null("engine_speed"))
    summary_aggs = count("*").alias("readings"), percentile_approx(
        "engine_speed", [0.5, 0.9, 0.99], accuracy
    ).alias("p")
    per_truck_df = (
        speeds_df.filter(all_not_null("truck_id"))
        .groupBy("truck_id")
        .agg(*summary_aggs)
    )
    fleet_df = speeds_df.agg(*summary_aggs).filter("readings > 0")
    return per_truck_df.unionByName(fleet_df, allowMissingColumns=True).selectExpr(
        f"coalesce(string(truck_id), '{FLEET}') AS series",
        "readings",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
    )

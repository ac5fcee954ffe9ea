"""Sessionize truck readings into trips by inactivity gap and measure trip concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    lag,
    lit,
    struct,
    when,
)

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.driving import TRIP_PAUSE_SECONDS
from haulmetry.functions.times import HOUR, floor_time, seconds_between
from haulmetry.operators.history import READING_KEY, TIME_ORDER


def summarise_trips(
    history: DataFrame, gap_seconds: int = TRIP_PAUSE_SECONDS
) -> DataFrame:
    """Return one row per trip, starting a new trip after a gap longer than ``gap_seconds``.

    Readings in a time bucket of that length always belong to the same trip. Each bucket is pre-aggregated before
    the shuffle, so with the default gap the window sees at most 48 rows per truck per day, regardless of volume.
    """
    odometer = when(
        all_not_null("distance_covered"), struct(*TIME_ORDER, "distance_covered")
    )
    buckets = (
        history.filter(all_not_null(*READING_KEY))
        .groupBy("truck_id", floor_time("reading_ts", gap_seconds))
        .agg(
            F.min("reading_ts").alias("start_ts"),
            F.max("reading_ts").alias("end_ts"),
            count("*").alias("readings"),
            count("engine_speed").alias("speeds"),
            F.sum("engine_speed").alias("speed_sum"),
            F.max("engine_speed").alias("max_speed"),
            F.min(odometer).alias("opening"),
            F.max(odometer).alias("closing"),
        )
    )
    window = Window.partitionBy("truck_id").orderBy("start_ts")
    is_trip_start = coalesce(
        seconds_between(lag("end_ts").over(window), "start_ts") > gap_seconds, lit(True)
    )
    return (
        buckets.withColumn("trip_no", count_if(is_trip_start).over(window))
        .groupBy("truck_id", "trip_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("readings").alias("readings"),
            expr("try_divide(sum(speed_sum), sum(speeds)) AS avg_speed"),
            F.max("max_speed").alias("max_speed"),
            expr(
                "max(closing).distance_covered - min(opening).distance_covered AS trip_km"
            ),
        )
    )


def hourly_concurrency(trips: DataFrame) -> DataFrame:
    """Return the active trip count, peak concurrency and earliest peak timestamp per UTC hour.

    Trips are clipped to each hour they overlap, so the sweep line runs independently per hour, over at most
    3,601 rows pre-aggregated by second.
    """
    trip_hours = trips.selectExpr(
        "unix_seconds(start_ts) AS opens", "unix_seconds(end_ts) AS closes"
    ).selectExpr(
        "*", f"explode(sequence(opens - pmod(opens, {HOUR}), closes, {HOUR})) AS hour"
    )
    # The end time is inclusive, so the -1 event is emitted one second later.
    boundary_events = f"stack(2, greatest(opens, hour), 1, least(closes + 1, hour + {HOUR}), -1) AS (second, change)"
    return (
        trip_hours.selectExpr("hour", boundary_events)
        .groupBy("hour", "second")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS entering"))
        .withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy("hour").orderBy("second")),
        )
        .groupBy("hour")
        .agg(
            F.sum("entering").alias("trips"),
            expr("max(struct(under_way, -second AS earliness)) AS peak"),
        )
        .selectExpr(
            "timestamp_seconds(hour) AS hour_start",
            "trips",
            "peak.under_way AS peak_trips",
            "timestamp_seconds(-peak.earliness) AS peak_ts",
        )
    )

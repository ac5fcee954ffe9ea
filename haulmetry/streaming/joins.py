"""Streaming joins: speeding pairs, jolts while speeding, and readings above a stored baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.driving import is_speeding
from haulmetry.functions.numeric import is_finite, vector_length
from haulmetry.functions.times import add_seconds, floor_time
from haulmetry.operators.phone_messages import decode_sensor_values
from haulmetry.operators.ranks import compute_distribution, nearest_rank
from haulmetry.operators.skew import skew_aware_left_join, salted_join
from haulmetry.operators.speeding_join import STREAM_SALT_BUCKETS
from haulmetry.operators.truck_messages import (
    decode_readings,
    is_on_time,
    decode_with_event_time,
)
from haulmetry.schemas import ACCELEROMETER_FIELDS, LOG_POSITION
from haulmetry.sources.formats import PARQUET
from haulmetry.sources.tables import BatchId, FolderTable, Table
from haulmetry.streaming.lateness import (
    ARRIVAL_WATERMARK_DELAY,
    EVENT_WATERMARK_DELAY,
    split_on_time_messages,
)
from haulmetry.streaming.outputs import to_files, to_handler
from haulmetry.streaming.pairing import to_speeding_pairs
from haulmetry.streaming.runner import StreamRunner

SPEEDING_PAIRS_SCHEMA = (
    "log_partition bigint, log_offset bigint, other_partition bigint, other_offset bigint, truck_id bigint, "
    "event_second timestamp, distance_covered double, engine_speed double"
)
JOLT_PAIRS_SCHEMA = (
    "phone_partition bigint, phone_offset bigint, log_partition bigint, log_offset bigint, truck_id bigint, "
    "jolt_ts timestamp, event_ts timestamp, accel double, engine_speed double"
)
BASELINE_ALERTS_SCHEMA = "log_partition bigint, log_offset bigint, truck_id bigint, engine_speed double, usual_max double, baseline string"

# In m/s^2 with gravity included, so a phone at rest reads about 9.8.
JOLT_ACCELERATION_THRESHOLD = 15.0


def pair_speeding(
    messages: DataFrame,
    folder: str,
    runner: StreamRunner,
    lanes: int = STREAM_SALT_BUCKETS,
) -> None:
    """Join each on-time speeding message to the on-time messages from the same truck and second.

    State is grouped by truck into ten-minute windows, which Spark evicts once no more matches can arrive.
    """
    runner.pin("lanes", lanes)
    on_time, quarantine_output = split_on_time_messages(messages, f"{folder}/aside")
    readings = on_time.select(
        *LOG_POSITION, "truck_id", "event_second", "distance_covered", "engine_speed"
    )
    watermarked = readings.withWatermark("event_second", EVENT_WATERMARK_DELAY)
    table = FolderTable(runner.spark, f"{folder}/pairs")

    def write_pairs(pairs: DataFrame, batch_id: BatchId) -> None:
        output_df = pairs.selectExpr(
            *LOG_POSITION,
            "other_log_partition AS other_partition",
            "other_log_offset AS other_offset",
            "truck_id",
            "event_second",
            "distance_covered",
            "other_engine_speed AS engine_speed",
        )
        table.append(output_df, batch_id)

    runner.run(
        to_speeding_pairs("pairs", watermarked, write_pairs, lanes), quarantine_output
    )


def read_speeding_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pairs written by ``pair_speeding``."""
    return FolderTable(spark, f"{folder}/pairs").read_or_empty(SPEEDING_PAIRS_SCHEMA)


def pair_jolts(
    messages: DataFrame,
    phone_messages: DataFrame,
    folder: str,
    runner: StreamRunner,
    reach: int = 5,
    lanes: int = STREAM_SALT_BUCKETS,
) -> None:
    """Join each phone jolt to its truck's on-time speeding messages up to ``reach`` seconds before or after it.

    Joining on the truck alone would put all of a busy truck's state under one key and scan it for every jolt.
    Adding a time bucket to the join key distributes that state; each jolt's range spans exactly two buckets.
    Jolts are rare, so replicating them across ``lanes`` salt values is cheap and also spreads skewed buckets.
    """
    runner.pin("lanes", lanes)
    runner.pin("reach", reach)

    def time_bucket(timestamp: Column | str) -> Column:
        return floor_time(timestamp, 2 * reach)

    jolts = (
        decode_sensor_values(phone_messages.filter(all_not_null("truck_id")))
        .withColumn("accel", vector_length(*ACCELEROMETER_FIELDS))
        .filter(col("accel") > JOLT_ACCELERATION_THRESHOLD)
        .select(*LOG_POSITION, "truck_id", "broker_ts", "accel")
        .toDF("phone_partition", "phone_offset", "truck_id", "jolt_ts", "accel")
        .withWatermark("jolt_ts", ARRIVAL_WATERMARK_DELAY)
        .withColumn(
            "slot",
            explode(
                array(
                    *(
                        time_bucket(add_seconds("jolt_ts", shift))
                        for shift in (-reach, reach)
                    )
                )
            ),
        )
    )
    speeding = (
        decode_with_event_time(messages)
        .filter(is_on_time() & is_speeding() & is_finite("engine_speed"))
        .select(
            *LOG_POSITION,
            "truck_id",
            "event_ts",
            "engine_speed",
            time_bucket("event_ts").alias("slot"),
        )
        .withWatermark("event_ts", EVENT_WATERMARK_DELAY)
    )
    in_time_range = f"event_ts >= jolt_ts - INTERVAL {reach} SECONDS AND event_ts <= jolt_ts + INTERVAL {reach} SECONDS"
    pairs = (
        salted_join(jolts, speeding, ["truck_id", "slot"], lanes)
        .filter(in_time_range)
        .drop("slot")
    )
    runner.run(to_files("jolts", pairs, f"{folder}/jolts"))


def read_jolt_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pairs written by ``pair_jolts``."""
    return PARQUET.read(spark, f"{folder}/jolts", JOLT_PAIRS_SCHEMA)


def compute_speed_baselines(
    history: DataFrame, percentile: int = 99, min_readings: int = 30
) -> DataFrame:
    """Compute ``usual_max``, an exact speed percentile, per truck with enough readings and fleet-wide (null id)."""
    usual_max = nearest_rank("engine_speed", percentile).alias("usual_max")
    truck_distribution = compute_distribution(
        history.filter(all_not_null("truck_id")), ["truck_id"], "engine_speed"
    )
    truck_baselines = (
        truck_distribution.filter(col("total") >= min_readings)
        .groupBy("truck_id")
        .agg(usual_max)
    )
    return truck_baselines.unionByName(
        compute_distribution(history, [], "engine_speed").agg(usual_max),
        allowMissingColumns=True,
    )


def alert_above_baseline(
    messages: DataFrame,
    history: DataFrame,
    baselines: Table,
    alerts: Table,
    runner: StreamRunner,
) -> None:
    """Append messages that exceed their truck's speed baseline to ``alerts``, falling back to the fleet baseline.

    ``baselines`` is computed from ``history`` only if absent, so a resumed stream uses the same values.
    """
    if not baselines.exists():
        baselines.replace(compute_speed_baselines(history))
    fleet_max = lit(baselines.read().filter("truck_id IS NULL").first().usual_max).cast(
        "double"
    )
    truck_baselines = (
        baselines.read()
        .filter(all_not_null("truck_id"))
        .withColumnRenamed("usual_max", "truck_max")
    )

    def write_alerts(batch_df: DataFrame, batch_id: BatchId) -> None:
        with_baseline = skew_aware_left_join(
            batch_df, truck_baselines, ["truck_id"]
        ).select(
            *batch_df.columns,
            coalesce("truck_max", fleet_max).alias("usual_max"),
            expr("if(truck_max IS NULL, 'fleet', 'truck') AS baseline"),
        )
        alerts.append(with_baseline.filter("engine_speed > usual_max"), batch_id)

    speeds = decode_readings(messages).select(*LOG_POSITION, "truck_id", "engine_speed")
    runner.run(
        to_handler("alerts", speeds.filter(is_finite("engine_speed")), write_alerts)
    )

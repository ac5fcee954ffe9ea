"""Phone analytics: sensor coverage, motion per minute, and enrichment with truck readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    expr,
    hypot,
    radians,
    sha2,
    sin,
    unhex,
    when,
)

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.numeric import vector_length
from haulmetry.functions.times import MINUTE, floor_time, seconds_between
from haulmetry.operators.asof import asof_join
from haulmetry.operators.phone_messages import (
    decode_sensor_values,
    extract_sensor_values,
    has_sensor_value,
)
from haulmetry.schemas import (
    ACCELEROMETER_FIELDS,
    GYROSCOPE_FIELDS,
    LOG_POSITION,
    ORIENTATION_FIELDS,
)

# The circular mean is treated as undefined when the mean resultant length is below this threshold.
_MIN_DIRECTION_NORM = 1e-6


def dump_coverage(dumps: DataFrame) -> DataFrame:
    """Count each phone's distinct dumps, those with no sensor values, and those with complete data for each sensor.

    Deduplication uses a SHA-256 digest of the full text to avoid shuffling the large payloads.
    """
    sensor_fields = {
        "full_accelerometer": ACCELEROMETER_FIELDS,
        "full_gyroscope": GYROSCOPE_FIELDS,
        "full_orientation": ORIENTATION_FIELDS,
    }
    coverage_df = extract_sensor_values(dumps.filter(all_not_null("device_id"))).select(
        "device_id",
        "captured_at",
        unhex(sha2("dump", 256)).alias("digest"),
        has_sensor_value().alias("good"),
        *(all_not_null(*fields).alias(name) for name, fields in sensor_fields.items()),
    )
    return (
        coverage_df.distinct()
        .groupBy("device_id")
        .agg(
            count("*").alias("dumps"),
            expr("count_if(NOT good) AS empty_dumps"),
            *(count_if(name).alias(name) for name in sensor_fields),
            expr("max(captured_at) FILTER (WHERE good) AS last_good_at"),
        )
    )


def motion_per_minute(messages: DataFrame) -> DataFrame:
    """Aggregate acceleration, rotation and the circular mean of the compass heading per phone and arrival minute."""
    azimuth = radians("azimuth")
    acceleration = vector_length(*ACCELEROMETER_FIELDS)
    heading = expr("round(pmod(degrees(atan2(east, north)), 360), 3) % 360")
    return (
        decode_sensor_values(messages.filter(all_not_null("device_id")))
        .filter(has_sensor_value())
        .groupBy("device_id", floor_time("broker_ts", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("messages"),
            avg(acceleration).alias("avg_accel"),
            F.max(acceleration).alias("max_accel"),
            avg(vector_length(*GYROSCOPE_FIELDS)).alias("avg_gyro"),
            avg(sin(azimuth)).alias("east"),
            avg(cos(azimuth)).alias("north"),
        )
        .withColumn(
            "heading", when(hypot("east", "north") >= _MIN_DIRECTION_NORM, heading)
        )
        .drop("east", "north")
    )


def join_latest_truck_reading(
    messages: DataFrame, history: DataFrame, max_age_seconds: int = 5 * MINUTE
) -> DataFrame:
    """As-of join each phone message to its truck's latest stored reading, if at most ``max_age_seconds`` old."""
    message_columns = [*LOG_POSITION, "device_id", "truck_id", "broker_ts"]
    reading_columns = ["reading_id", "reading_ts", "engine_speed", "distance_covered"]
    joined_df = asof_join(
        messages.select(*message_columns),
        history.select("truck_id", *reading_columns),
        ["truck_id"],
        "broker_ts",
        "reading_ts",
    )
    recent_match = when(
        seconds_between("match.reading_ts", "broker_ts") <= max_age_seconds,
        col("match"),
    )
    return joined_df.withColumn("match", recent_match).select(
        *message_columns, *(f"match.{name}" for name in reading_columns)
    )

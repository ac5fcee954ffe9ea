"""Explicit schemas for the input tables and topics. Schemas are never inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import StructType

# distance_covered (km) and fuel_consumed (litres) are cumulative counters; engine_speed is in km/h.
MEASURE_FIELDS = ("distance_covered", "engine_speed", "fuel_consumed")

ACCELEROMETER_FIELDS = ("x", "y", "z")
GYROSCOPE_FIELDS = ("gyro_x", "gyro_y", "gyro_z")
ORIENTATION_FIELDS = ("azimuth", "pitch", "roll")
SENSOR_FIELDS = ACCELEROMETER_FIELDS + GYROSCOPE_FIELDS + ORIENTATION_FIELDS

QUATERNION_FIELDS = ("qx", "qy", "qz", "qw")

# Partition and offset uniquely identify a message within its topic.
LOG_POSITION = ("log_partition", "log_offset")

MEASURES_SCHEMA = "distance_covered double, engine_speed double, fuel_consumed double"
_ENVELOPE_SCHEMA = (
    "log_offset bigint, log_partition bigint, topic string, broker_ts timestamp"
)

TRUCK_MESSAGES_SCHEMA = f"{_ENVELOPE_SCHEMA}, truck_id bigint, payload binary"
PHONE_MESSAGES_SCHEMA = (
    f"{_ENVELOPE_SCHEMA}, device_id bigint, truck_id bigint, payload binary"
)
TRUCK_HISTORY_SCHEMA = (
    f"reading_id bigint, truck_id bigint, reading_ts timestamp, {MEASURES_SCHEMA}"
)
READING_UPDATES_SCHEMA = (
    f"update_id bigint, truck_id bigint, reading_ts timestamp, {MEASURES_SCHEMA}"
)
LABELLED_READINGS_SCHEMA = f"example_id bigint, truck_id bigint, reading_ts timestamp, {MEASURES_SCHEMA}, label double"
TRIP_STEPS_SCHEMA = "step_id bigint, truck_id bigint, step_ts timestamp, engine_speed double, time_elapsed double"
SENSOR_DUMPS_SCHEMA = "device_id bigint, captured_at timestamp, dump string"
ORIENTATION_LOG_SCHEMA = (
    "recording_id bigint, sample_no bigint, device_id bigint, logged_at timestamp, seconds_elapsed double, "
    "qz double, qy double, qx double, qw double, roll double, pitch double, yaw double"
)

# Schema of the CSV export of full readings, with columns in file order.
SCALED_READINGS_SCHEMA = f"ts_text string, {MEASURES_SCHEMA}, speed_doubled double"

TABLE_SCHEMAS = {
    "truck_messages": TRUCK_MESSAGES_SCHEMA,
    "phone_messages": PHONE_MESSAGES_SCHEMA,
    "truck_history": TRUCK_HISTORY_SCHEMA,
    "reading_updates": READING_UPDATES_SCHEMA,
    "labelled_readings": LABELLED_READINGS_SCHEMA,
    "trip_steps": TRIP_STEPS_SCHEMA,
    "sensor_dumps": SENSOR_DUMPS_SCHEMA,
    "orientation_log": ORIENTATION_LOG_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """Raised when data does not match a table's declared schema or file layout."""


def validate_schema(
    actual: StructType, expected: StructType | str, target_name: str
) -> None:
    """Raise ``SchemaMismatchError`` unless both schemas have the same column names and types, in any order."""
    if isinstance(expected, str):
        expected = StructType.fromDDL(expected)
    actual_fields, expected_fields = (
        {f"{f.name} {f.dataType.simpleString()}" for f in schema}
        for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise SchemaMismatchError(
            f"rows do not fit {target_name}: missing {sorted(expected_fields - actual_fields)}, unexpected {sorted(actual_fields - expected_fields)}"
        )

"""Tests for phone sensor dumps, phone messages and orientation recordings."""

from __future__ import annotations

import math

import pytest

from haulmetry.analytics.orientation import compute_turn_rates, unwrap_yaw
from haulmetry.analytics.phones import motion_per_minute, join_latest_truck_reading
from haulmetry.operators.phone_messages import (
    decode_sensor_values,
    extract_sensor_values,
)
from haulmetry.schemas import (
    ORIENTATION_LOG_SCHEMA,
    PHONE_MESSAGES_SCHEMA,
    SENSOR_FIELDS,
    TRUCK_HISTORY_SCHEMA,
)
from tests.builders import NAN, timestamp_at, make_df, phone_message, collect_tuples

ACC = "Accelerometer Sensor:"
GYRO = "Gyroscope Sensor:"
ORIENT = "Orientation Sensor:"
FULL_DUMP = f"{ACC}\n x: 1\n y: 2\n z: 3\n{GYRO}\n x: 4\n y: 5\n z: 6\n{ORIENT}\n azimuth: 7\n pitch: 8\n roll: 9"

# These dumps and payloads, including the malformed ones, are synthetic test data.
SENSOR_DUMP_CASES = {
    FULL_DUMP: dict(zip(SENSOR_FIELDS, range(1, 10))),
    f"up 5 s\r\n  [0] µ1 {ACC} on\r\n\tx: -3 \t\r\n y: 9.\r\nz: last = +1.2e-3\r\n": {
        "x": -3,
        "y": 9,
        "z": 0.0012,
    },
    f"{ACC}\n\n max: 5\n\n x: .5\n y: 2": {"x": 0.5},
    f"{ACC}\n x: 1\n{GYRO}\n y: 2": {"x": 1, "gyro_y": 2},
    f"{ACC}\n x: 1\nMagnetic Field Sensor:\n y: 2": {"x": 1, "y": 2},
    f"{ACC}\n x: 1\n y: 2\n{ACC}\n x: stale": {"y": 2},
    f"{ACC}\n x: 1\n x: 3\n azimuth: 4": {"x": 3},
    f"{ACC}\n x: 1 (raw)\n y: 1,5\n z: NaN\n{GYRO}\n x: 1e999\n y:2\n z:\t3": {},
    f"{ORIENT}\n azimuth: 1d\n pitch: 0x10\n roll:": {},
    f"x: 1 {ACC} 2": {},
    f"{ACC.lower()}\n x: 1": {},
    f"{ACC}\r x: 1": {},
    "noise " * 30_000 + f"\n{ACC}\n x: 1": {"x": 1},
    "": {},
    None: {},
}
PHONE_PAYLOAD_CASES = {
    b'{"x": 1, "roll": -2.5, "note": "x"}': {"x": 1, "roll": -2.5},
    b'{"x": NaN, "y": "2", "z": 3, "pitch": Infinity, "roll": null, "gyro_x": true}': {
        "z": 3
    },
    b'{"x": 1, "x": 2, "Y": 3, "inner": {"z": 4}}': {"x": 2},
    b'{"x": 1, "y": 2': {},
    b'{"x": 1} trailing': {},
    b"{'x': 1}": {},
    b"\xff": {},
    None: {},
}


def collect_non_null_sensor_values(df) -> list[dict]:
    return [
        {k: v for k, v in zip(SENSOR_FIELDS, row) if v is not None}
        for row in collect_tuples(df, *SENSOR_FIELDS)
    ]


def sample(
    sample_no: int,
    seconds: float,
    quaternion: tuple,
    yaw: float = 0.0,
    recording: int = 1,
) -> tuple:
    return (
        recording,
        sample_no,
        None,
        timestamp_at(0),
        seconds,
        *quaternion,
        0.0,
        0.0,
        yaw,
    )


def test_extracts_valid_fields_from_dumps(spark):
    dumps_df = make_df(spark, "dump string", [(dump,) for dump in SENSOR_DUMP_CASES])
    assert collect_non_null_sensor_values(extract_sensor_values(dumps_df)) == list(
        SENSOR_DUMP_CASES.values()
    )


def test_decodes_only_finite_numbers_from_payloads(spark):
    messages_df = make_df(
        spark, "payload binary", [(payload,) for payload in PHONE_PAYLOAD_CASES]
    )
    assert collect_non_null_sensor_values(decode_sensor_values(messages_df)) == list(
        PHONE_PAYLOAD_CASES.values()
    )


def test_heading_is_a_circular_mean(spark):
    azimuths = {0: [359, 3], 60: [90, 270], 120: [359.9999]}
    rows = [
        phone_message(0, None, second, azimuth=value)
        for second, values in azimuths.items()
        for value in values
    ]
    summary_df = motion_per_minute(make_df(spark, PHONE_MESSAGES_SCHEMA, rows))
    assert dict(collect_tuples(summary_df, "minute_start", "heading")) == {
        timestamp_at(0): 1,
        timestamp_at(60): None,
        timestamp_at(120): 0,
    }


def test_phone_message_joins_latest_reading_within_five_minutes(spark, any_segments):
    history = [
        (5, 1, timestamp_at(0), 1.0, 50.0, 0.0),
        (9, 1, timestamp_at(0), 2.0, None, 0.0),
        (7, 1, timestamp_at(900), 3.0, 60.0, 0.0),
    ]
    history += [
        (11, None, timestamp_at(0), 4.0, 70.0, 0.0),
        (12, 1, None, 5.0, 80.0, 0.0),
    ]
    arrivals = [
        (1, -0.001),
        (1, 0),
        (1, 300),
        (1, 300.000001),
        (1, 901),
        (None, 1),
        (2, 1),
    ]
    messages_df = make_df(
        spark,
        PHONE_MESSAGES_SCHEMA,
        [phone_message(n, *arrival) for n, arrival in enumerate(arrivals)],
    )
    joined_df = join_latest_truck_reading(
        messages_df, make_df(spark, TRUCK_HISTORY_SCHEMA, history)
    ).orderBy("log_offset")
    unmatched = (None, None)
    expected = [
        unmatched,
        (9, None),
        (9, None),
        unmatched,
        (7, 60.0),
        unmatched,
        unmatched,
    ]
    assert collect_tuples(joined_df, "reading_id", "engine_speed") == expected


def test_turn_rates_ignore_sign_flips_duplicates_and_invalid_samples(spark):
    identity = (0.0, 0.0, 0.0, 1.0)
    negated_identity = (0.0, 0.0, 0.0, -1.0)
    quarter_turn = (0.71, 0.0, 0.0, 0.71)
    rows = [
        sample(1, 0.0, identity),
        sample(2, 1.0, negated_identity),
        sample(3, 1.5, (0.0,) * 4),
        sample(4, 2.0, (NAN,) * 4),
    ]
    rows += [
        sample(5, 3.0, quarter_turn),
        sample(5, 3.0, quarter_turn),
        sample(6, 3.0, identity),
    ]
    rows += [
        sample(1, 0.0, quarter_turn, recording=2),
        sample(2, 1.0, tuple(-component for component in quarter_turn), recording=2),
    ]
    rows += [sample(1, 0.0, identity, recording=3)]
    assert sorted(
        collect_tuples(compute_turn_rates(make_df(spark, ORIENTATION_LOG_SCHEMA, rows)))
    ) == [
        (1, 4, pytest.approx(math.pi), pytest.approx(math.pi / 4)),
        (2, 2, 0, 0),
        (3, 1, 0, None),
    ]


def test_unwrap_yaw_restores_continuous_rotation(spark, tiny_segments):
    angles = [0.9 * step for step in [*range(20), *range(20, -20, -1)]]
    rows = [
        sample(n, 0.0, (None,) * 4, math.remainder(angle, math.tau))
        for n, angle in enumerate(angles)
    ]
    orientation_df = make_df(
        spark,
        ORIENTATION_LOG_SCHEMA,
        [*rows, rows[3], sample(99, 0.0, (None,) * 4, NAN)],
    )
    assert [
        yaw
        for (yaw,) in collect_tuples(
            unwrap_yaw(orientation_df).orderBy("sample_no"), "unwrapped_yaw"
        )
    ] == pytest.approx(angles)

"""Test decoding, validation and encoding of truck messages."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from haulmetry.operators.truck_messages import (
    decode_readings,
    encode_readings,
    message_status,
    decode_with_event_time,
)
from haulmetry.schemas import (
    MEASURE_FIELDS,
    TRUCK_HISTORY_SCHEMA,
    TRUCK_MESSAGES_SCHEMA,
)
from tests.builders import (
    DAY,
    INF,
    NAN,
    make_df,
    message,
    make_raw_message,
    collect_tuples,
)

T = "2024-03-01 00:00:00"
EMPTY_ROW = (None, None, None, None, False)
MALFORMED_ROW = (None, None, None, None, True)


def build_truck_payload(distance: str) -> str:
    return f"{{'timestamp': '{T}', 'distance_covered': {distance}, 'engine_speed': 80.5, 'fuel_consumed': 0.25}}"


# All payloads, including the corrupt ones, are synthetic test data.
TRUCK_PAYLOAD_CASES = {
    build_truck_payload("1.5"): (T, 1.5, 80.5, 0.25, False),
    build_truck_payload("1.5")
    .replace("'", '"')
    .replace(": ", ":")
    .replace(", ", ","): (T, 1.5, 80.5, 0.25, False),
    build_truck_payload("np.float64(-1.5)"): (T, -1.5, 80.5, 0.25, False),
    build_truck_payload("np.float64(1e-05)"): (T, 1e-05, 80.5, 0.25, False),
    build_truck_payload("7"): (T, 7.0, 80.5, 0.25, False),
    build_truck_payload("NaN"): (T, NAN, 80.5, 0.25, False),
    build_truck_payload("-Infinity"): (T, -INF, 80.5, 0.25, False),
    build_truck_payload("null"): (T, None, 80.5, 0.25, False),
    build_truck_payload("'1.5'"): (T, None, 80.5, 0.25, True),
    build_truck_payload("'NaN'"): (T, None, 80.5, 0.25, True),
    build_truck_payload("true"): (T, None, 80.5, 0.25, True),
    build_truck_payload("[1.5]"): (T, None, 80.5, 0.25, True),
    build_truck_payload("{'km': 1.5}"): (T, None, 80.5, 0.25, True),
    build_truck_payload("01.5"): MALFORMED_ROW,
    build_truck_payload("np.float64(1.5"): MALFORMED_ROW,
    build_truck_payload("1.5")[:-1]: MALFORMED_ROW,
    build_truck_payload("1.5") + " and more": MALFORMED_ROW,
    build_truck_payload("1.5") + "," + build_truck_payload("2.5"): MALFORMED_ROW,
    f"[{build_truck_payload('1.5')}]": MALFORMED_ROW,
    ' {"engine_speed" :\n\t81 }\n': (None, None, 81.0, None, False),
    '{"engine_speed": "x", "engine_speed": 2}': (None, None, 2.0, None, False),
    '{"engine_speed": 2, "engine_speed": "x"}': (None, None, None, None, True),
    '{"ENGINE_SPEED": 2, "limits": {"engine_speed": 90}}': EMPTY_ROW,
    '{"timestamp": "np.float64(1.5)", "fuel_consumed": np.float64(2)}': (
        "np.float64(1.5)",
        None,
        None,
        2.0,
        False,
    ),
    """{'note': "it's", 'timestamp': '', 'engine_speed': np.float64(3.0)}""": (
        "",
        None,
        3.0,
        None,
        False,
    ),
    '{"timestamp": 17}': ("17", None, None, None, False),
    '{"timestamp":1.50}': ("1.50", None, None, None, False),
    '{"timestamp":[1e2,"x"],"note":"7, NaN]"}': ('[1e2,"x"]', None, None, None, False),
    '{"timestamp":"t","engine_speed":{"a":1,"a":2},"fuel_consumed":1.5}': (
        "t",
        None,
        None,
        1.5,
        True,
    ),
    '{"engine_speed":90},null]} junk': MALFORMED_ROW,
    '{"engine_speed":90},{"_tag":"<0>"}]} junk': MALFORMED_ROW,
    '{}],"items":[{},{"engine_speed":90}': MALFORMED_ROW,
    '{"_tag":"1","engine_speed":"12"}': (None, None, None, None, True),
    '{1: 2, "engine_speed": 3}': MALFORMED_ROW,
    build_truck_payload("+INF"): MALFORMED_ROW,
    build_truck_payload("1."): MALFORMED_ROW,
    build_truck_payload("1" + "0" * 2000 + "e-2000"): (T, 1.0, 80.5, 0.25, False),
    "{}": EMPTY_ROW,
    "": EMPTY_ROW,
    " \n": EMPTY_ROW,
    None: EMPTY_ROW,
    "null": MALFORMED_ROW,
    "42": MALFORMED_ROW,
    "ERR uplink": MALFORMED_ROW,
    b"\xc3(\xff": MALFORMED_ROW,
}


def test_decodes_all_payload_formats_and_flags_corrupt_records(spark):
    payload_rows = [
        (payload.encode() if isinstance(payload, str) else payload,)
        for payload in TRUCK_PAYLOAD_CASES
    ]
    decoded_rows = collect_tuples(
        decode_readings(make_df(spark, "payload binary", payload_rows)),
        "ts_text",
        *MEASURE_FIELDS,
        "corrupt",
    )
    assert dict(zip(TRUCK_PAYLOAD_CASES, map(repr, decoded_rows))) == {
        payload: repr(row) for payload, row in TRUCK_PAYLOAD_CASES.items()
    }


def test_status_reports_first_validation_failure(spark):
    cases = [
        (make_raw_message(0, None, b"junk"), "corrupt"),
        (make_raw_message(1, None, b""), "no_truck"),
        (make_raw_message(2, 1, b""), "no_time"),
        (message(3, 1, 600), "ok"),
        (message(4, 1, 600, arrival=0), "ok"),
        (message(5, 1, 600.000001, arrival=0, speed=None), "wrong_clock"),
        (message(6, 1, 0, arrival=7 * DAY), "ok"),
        (message(7, 1, 0, arrival=7 * DAY + 0.000001), "wrong_clock"),
        (message(8, 1, 0, speed=None, fuel=-1.0), "missing_measure"),
        (message(9, 1, 0, speed=NAN), "bad_measure"),
        (message(10, 1, 0, fuel=-0.01), "bad_measure"),
    ]
    readings_df = decode_with_event_time(
        make_df(spark, TRUCK_MESSAGES_SCHEMA, [row for row, _ in cases])
    )
    assert collect_tuples(readings_df.select(message_status())) == [
        (status,) for _, status in cases
    ]


measures = st.none() | st.floats(allow_nan=False, allow_infinity=False)
timestamps = st.none() | st.datetimes(
    datetime(1, 1, 2), datetime(9999, 12, 30), timezones=st.just(timezone.utc)
)
truck_ids = st.none() | st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(truck_ids, timestamps, measures, measures, measures),
        min_size=20,
        max_size=40,
    )
)
def test_encode_decode_round_trip(spark, readings):
    encoded_df = encode_readings(
        make_df(
            spark, TRUCK_HISTORY_SCHEMA, [(n, *row) for n, row in enumerate(readings)]
        )
    )
    decoded_df = decode_with_event_time(
        encoded_df.withColumnRenamed("value", "payload")
    )
    rows = collect_tuples(decoded_df, "payload", "key", "event_ts", *MEASURE_FIELDS)

    assert [(key and int(key), *rest) for _, key, *rest in rows] == readings
    assert all(
        set(json.loads(payload)) <= {"timestamp", *MEASURE_FIELDS}
        for payload, *_ in rows
    )

"""Decode, timestamp, validate and encode truck messages. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    regexp_replace,
    split,
    when,
)

from haulmetry.functions.columns import (
    evaluate_once,
    first_matching_label,
    all_not_null,
)
from haulmetry.functions.numeric import finite_or_null, is_finite
from haulmetry.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_time,
    format_utc_timestamp,
    parse_utc_timestamp,
    seconds_between,
)
from haulmetry.operators.payloads import (
    encode_message,
    json_number,
    json_text,
    decode_payload,
    with_json_object,
)
from haulmetry.schemas import MEASURE_FIELDS

CLOCK_TOLERANCE_SECONDS = 10 * MINUTE
MAX_DELAY_SECONDS = 7 * DAY

# Fast path: nearly all messages contain just the four fields, in order, with plain decimals. A single regex parses
# these in less than half the time of the JSON parser; for any other input its capture groups are empty.
_DECIMAL_PATTERN = r"-?+(?!0\d)\d++\.\d++"
_FAST_PATH_MEASURES_PATTERN = "".join(
    rf", ?+\1{name}\1: ?+(?:({_DECIMAL_PATTERN})|np\.float64\(({_DECIMAL_PATTERN})\))"
    for name in MEASURE_FIELDS
)
_FAST_PATH_PATTERN = rf"""\A(?:\{{(["'])timestamp\1: ?+\1([\d .:-]++)\1{_FAST_PATH_MEASURES_PATTERN}\}}\z|(?s:.*+))"""
_FAST_PATH_REPLACEMENT = "$2,$3$4,$5$6,$7$8"


def decode_readings(messages: DataFrame) -> DataFrame:
    """Parse each payload into ``ts_text``, the three measures and a ``corrupt`` flag, without dropping rows.

    The payload is a single JSON object; single quotes, unquoted NaN and Infinity, and numbers wrapped in
    ``np.float64(...)`` are also accepted. Missing fields are null. A non-numeric measure becomes null
    and flags the message as corrupt. A blank payload yields nulls; anything else that is not a complete
    object yields nulls and is flagged as corrupt.
    """
    fast_path_values = split(
        regexp_replace(
            col("payload").cast("string"), _FAST_PATH_PATTERN, _FAST_PATH_REPLACEMENT
        ),
        ",",
    )
    extracted = messages.withColumn("_usual", evaluate_once(fast_path_values))

    fallback_text = when(expr("_usual[0] = ''"), decode_payload())
    parsed = with_json_object(
        extracted,
        "_object",
        fallback_text,
        ["timestamp", *MEASURE_FIELDS],
        python_style=True,
    )

    fields = {
        "ts_text": coalesce(
            expr("nullif(_usual[0], '')"), json_text("_object", "timestamp")
        )
    }
    for index, name in enumerate(MEASURE_FIELDS, start=1):
        fast_path_value = expr(f"if(_usual[0] <> '', double(_usual[{index}]), NULL)")
        fields[name] = coalesce(fast_path_value, json_number("_object", name))
    has_type_mismatch = " OR ".join(
        f"(_object.{name} IS NOT NULL AND {name} IS NULL)" for name in MEASURE_FIELDS
    )
    is_malformed = (
        r"payload IS NOT NULL AND _usual[0] = '' AND string(payload) RLIKE r'\S'"
    )
    is_corrupt = expr(f"if(_object IS NULL, {is_malformed}, {has_type_mismatch})")
    return (
        parsed.withColumns(fields)
        .withColumn("corrupt", is_corrupt)
        .drop("_usual", "_object")
    )


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_ts``, the device time parsed from ``ts_text``, and ``event_second``, truncated to the second."""
    timestamped = readings.withColumn(
        "event_ts", evaluate_once(parse_utc_timestamp("ts_text"))
    )
    return timestamped.withColumn("event_second", floor_time("event_ts", SECOND))


def decode_with_event_time(messages: DataFrame) -> DataFrame:
    """Decode messages and add their event time."""
    return with_event_time(decode_readings(messages))


def delivery_delay() -> Column:
    """Return the seconds from event time to broker time; negative if the device clock is ahead."""
    return seconds_between("event_ts", "broker_ts")


def clock_not_ahead() -> Column:
    """Return whether event time is ahead of broker time by no more than the clock skew tolerance."""
    return delivery_delay() >= -CLOCK_TOLERANCE_SECONDS


def is_on_time() -> Column:
    """Return whether a message has a truck ID and an event time within tolerance of its broker time. Never null."""
    return coalesce(
        all_not_null("truck_id") & (F.abs(delivery_delay()) <= CLOCK_TOLERANCE_SECONDS),
        lit(False),
    )


def message_status() -> Column:
    """Return the label of the first validation check that a timestamped reading fails, or ``ok``."""
    error_conditions = {
        "corrupt": col("corrupt"),
        "no_truck": isnull("truck_id"),
        "no_time": isnull("event_ts"),
        "wrong_clock": ~delivery_delay().between(
            -CLOCK_TOLERANCE_SECONDS, MAX_DELAY_SECONDS
        ),
        "missing_measure": ~all_not_null(*MEASURE_FIELDS),
        "bad_measure": ~is_finite(*MEASURE_FIELDS) | (least(*MEASURE_FIELDS) < 0),
    }
    return first_matching_label(error_conditions, otherwise="ok")


def with_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null, since databases reject them and they corrupt averages."""
    return readings.withColumns({name: finite_or_null(name) for name in MEASURE_FIELDS})


def extract_valid_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and keep complete history rows, with event time truncated to the second as ``reading_ts``."""
    valid_readings = decode_with_event_time(messages).filter(
        all_not_null("truck_id", "event_ts") & is_finite(*MEASURE_FIELDS)
    )
    return valid_readings.withColumnRenamed("event_second", "reading_ts")


def encode_readings(readings: DataFrame, time: str = "reading_ts") -> DataFrame:
    """Encode readings as strict JSON messages keyed by truck, using ``reading_id`` as the ``message_id``."""
    message_cols = encode_message(
        "truck_id", format_utc_timestamp(time).alias("timestamp"), *MEASURE_FIELDS
    )
    return readings.select(*message_cols, col("reading_id").alias("message_id"))

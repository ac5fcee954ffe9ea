"""Extract phone sensor values from text dumps, and encode and decode sensor messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
)

from haulmetry.functions.numeric import finite_or_null
from haulmetry.operators.payloads import (
    encode_message,
    json_number,
    decode_payload,
    with_json_object,
)
from haulmetry.schemas import (
    ACCELEROMETER_FIELDS,
    GYROSCOPE_FIELDS,
    ORIENTATION_FIELDS,
    SENSOR_FIELDS,
)

# Maps each section header in a sensor dump to its fields. A field's line is labelled with its
# name, without the "gyro_" prefix.
SECTION_FIELDS = {
    "Accelerometer Sensor:": ACCELEROMETER_FIELDS,
    "Gyroscope Sensor:": GYROSCOPE_FIELDS,
    "Orientation Sensor:": ORIENTATION_FIELDS,
}
MAX_SECTION_LINES = 4

_NON_HEADER_LINE_PATTERN = rf"\n(?![^\n]*?(?:{'|'.join(SECTION_FIELDS)}))[^\n]*+"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def extract_sensor_values(dumps: DataFrame) -> DataFrame:
    """Add the nine sensor fields parsed from the text column ``dump``.

    A line containing a header starts a section of up to four lines, which ends early at the next
    header. A field's value is the last space-separated token of the last line that starts with its
    label, if that token is a finite number. A malformed line nulls only its own field.
    """
    text = replace("dump", lit("\r\n"), lit("\n"))
    sections = {
        f"_body_{index}": _extract_section_lines(text, header)
        for index, header in enumerate(SECTION_FIELDS)
    }
    values = [
        _extract_labelled_number(section_col, field.removeprefix("gyro_")).alias(field)
        for section_col, fields in zip(sections, SECTION_FIELDS.values())
        for field in fields
    ]
    return _with_sensor_fields(dumps.withColumns(sections), values).drop(*sections)


def decode_sensor_values(messages: DataFrame) -> DataFrame:
    """Add the nine sensor fields parsed from each phone message. Anything but a finite JSON number becomes null."""
    values = [json_number("_object", name).alias(name) for name in SENSOR_FIELDS]
    return _with_sensor_fields(
        with_json_object(messages, "_object", decode_payload(), SENSOR_FIELDS), values
    ).drop("_object")


def has_sensor_value() -> Column:
    """Return true where at least one of the nine sensor fields is non-null."""
    return coalesce(*SENSOR_FIELDS).isNotNull()


def encode_sensor_records(records: DataFrame) -> DataFrame:
    """Serialize non-empty records as JSON messages keyed by device, omitting null fields."""
    return records.filter(has_sensor_value()).select(
        *encode_message("device_id", *SENSOR_FIELDS),
        monotonically_increasing_id().alias("message_id"),
        "captured_at",
    )


def _extract_section_lines(text: Column, header: str) -> Column:
    """Concatenate the lines of all sections under ``header``, each preceded by a newline."""
    section_pattern = (
        rf"{header}[^\n]*+((?:{_NON_HEADER_LINE_PATTERN}){{0,{MAX_SECTION_LINES}}})"
    )
    return array_join(regexp_extract_all(text, lit(section_pattern), 1), "")


def _extract_labelled_number(section_col: str, label: str) -> Column:
    """Extract the trailing number from the last line that starts with ``label``.

    The number is optional in the pattern, so a malformed line yields null instead of matching an earlier line.
    """
    last_line_pattern = (
        rf"(?s)\A.*\n[ \t]*+{label}:(?:[^\n]* ({_DECIMAL_PATTERN})[ \t]*+(?:\n|\z))?"
    )
    return regexp_extract(section_col, last_line_pattern, 1).try_cast("double")


def _with_sensor_fields(df: DataFrame, values: list[Column]) -> DataFrame:
    """Add the nine sensor fields, replacing non-finite values with null.

    The fields come from a generator (``inline``), so downstream filters do not repeat the parsing.
    """
    records = df.select("*", inline(array(struct(*values))))
    return records.withColumns({name: finite_or_null(name) for name in SENSOR_FIELDS})

"""Strict parsing and serialization of message payloads that contain a single JSON object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    struct,
    substr,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)

from haulmetry.functions.columns import ColumnOrName, evaluate_once

_TAG_FIELD = "_tag"

# Each match runs from the end of the previous match to the next number outside a string literal. Group 1 captures
# the preceding text. The number is in group 2, or in group 3 if it is wrapped in np.float64(...).
_STRING_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_NUMBER_PATTERN = (
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|NaN|-?+Infinity)"
)
_NUMBER_PREFIX_PATTERN = rf"""\G((?:{_STRING_PATTERN}|[^"'\dNIn-]++|null)*+)"""
_NUMBER_LOOKAHEAD_PATTERN = r"(?=\s*+[,\]}])"
_NEXT_NUMBER_PATTERN = (
    f"{_NUMBER_PREFIX_PATTERN}{_NUMBER_PATTERN}(){_NUMBER_LOOKAHEAD_PATTERN}"
)
_NEXT_WRAPPED_NUMBER_PATTERN = rf"{_NUMBER_PREFIX_PATTERN}(?:{_NUMBER_PATTERN}|np\.float64\(\s*+{_NUMBER_PATTERN}\s*+\)){_NUMBER_LOOKAHEAD_PATTERN}"


def decode_payload(payload_col: str = "payload") -> Column:
    """Decode the payload bytes to a string, or null if they are not valid UTF-8."""
    return try_validate_utf8(col(payload_col).cast("string"))


def with_json_object(
    df: DataFrame,
    output_col: str,
    text: Column,
    fields: Sequence[str],
    python_style: bool = False,
) -> DataFrame:
    """Parse the top-level ``fields`` of ``text`` into the struct ``output_col``.

    The struct is null unless the text is exactly one JSON object. Read its fields with ``json_number`` and
    ``json_text``. ``python_style`` also accepts single quotes and numbers written as ``np.float64(1.5)``.

    All fields are parsed as strings, so a type mismatch in one cannot affect the others. To distinguish numbers from
    strings and preserve their digits, they are first quoted and prefixed with a tag that a payload cannot contain:
    its own hash. ``from_json`` ignores anything after the closing brace, so the text is parsed inside an array,
    between two sentinel objects that hold the same tag.
    """
    tag = concat(lit("<"), F.hex(xxhash64("_text")), lit(">"))
    pattern = _NEXT_WRAPPED_NUMBER_PATTERN if python_style else _NEXT_NUMBER_PATTERN
    quoted = regexp_replace(
        "_text", lit(pattern), concat(lit('$1"'), tag, lit('$2$3"'))
    )
    sentinel = concat(lit(f'{{"{_TAG_FIELD}":"'), tag, lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), quoted, lit(","), sentinel, lit("]}")
    )

    item_ddl = ", ".join(f"`{field}` string" for field in (*fields, _TAG_FIELD))
    options = {
        "allowSingleQuotes": str(python_style).lower(),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "unreadable",
    }
    parsed = from_json(
        wrapped, f"items array<struct<{item_ddl}>>, unreadable string", options
    )
    start_sentinel, record, end_sentinel = (
        get("_parsed.items", index) for index in range(3)
    )
    has_sentinels = (start_sentinel[_TAG_FIELD] == tag) & (
        end_sentinel[_TAG_FIELD] == start_sentinel[_TAG_FIELD]
    )
    is_valid = (
        expr("_parsed.unreadable IS NULL AND array_size(_parsed.items) = 3")
        & has_sentinels
    )
    parsed_df = df.withColumn("_text", text).withColumn(
        "_parsed", evaluate_once(parsed)
    )
    return parsed_df.withColumn(
        output_col,
        when(is_valid, record.withField(_TAG_FIELD, end_sentinel[_TAG_FIELD])),
    ).drop("_text", "_parsed")


def json_number(struct_col: str, field: str) -> Column:
    """Return a field as a double if it is a JSON number. Quoted numbers and all other types yield null."""
    value = col(struct_col)[field]
    tag = col(struct_col)[_TAG_FIELD]
    return when(
        value.startswith(tag), substr(value, length(tag) + 1).try_cast("double")
    )


def json_text(struct_col: str, field: str) -> Column:
    """Return a field as text: strings unquoted, numbers as originally written, and anything else as JSON."""
    value = col(struct_col)[field]
    tag = col(struct_col)[_TAG_FIELD]
    untagged = regexp_replace(
        value, concat(lit('"?'), tag, lit('([^"]*+)"?')), lit("$1")
    )
    return when(value.contains(tag), untagged).otherwise(value)


def encode_message(key: str, *fields: ColumnOrName) -> list[Column]:
    """Build a message's binary ``key`` (decimal digits) and ``value`` (non-null fields as JSON) columns."""
    value = to_json(struct(*fields), {"ignoreNullFields": "true"})
    return [
        col(key).cast("string").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    ]

"""Assign rows to buckets by value range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, when

from haulmetry.functions.columns import evaluate_once

# Timestamp format for JSON-encoded bounds.
BOUND_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, bounds: Sequence[str]
) -> DataFrame:
    """Add ``output_col``: the number of ascending, JSON-encoded ``bounds`` less than or equal to ``value``.

    Unlike ``Bucketizer``, this supports 64-bit ids and structs. It is a binary search with one projection
    per level, so it stays within generated code regardless of the number of bounds.
    """
    df = df.withColumns({"_sought": value, output_col: lit(0)})
    bounds_ddl = f"array<{df.schema['_sought'].dataType.simpleString()}>"
    for level in reversed(range(max(len(bounds), 1).bit_length())):
        midpoints = bounds[2**level - 1 :: 2 ** (level + 1)]
        midpoint = get(
            from_json(lit(f"[{','.join(midpoints)}]"), bounds_ddl, BOUND_JSON_OPTIONS),
            output_col,
        )
        df = df.withColumn(
            output_col,
            col(output_col) * 2 + when(midpoint <= col("_sought"), 1).otherwise(0),
        )
    # Block predicate pushdown: each level references the previous one twice, so a pushed filter would grow exponentially.
    return df.drop("_sought").withColumn(output_col, evaluate_once(col(output_col)))

"""As-of join: match each row with the latest row at or before it in another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from haulmetry.functions.columns import all_not_null
from haulmetry.operators.series import Series


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_on: str, right_on: str
) -> DataFrame:
    """Add a ``match`` struct column to ``left``, which is null for unmatched rows.

    The match is the ``right`` row with equal non-null ``keys`` and the greatest ``right_on`` at or
    below ``left_on``. Ties are broken by the greatest values of the remaining ``right`` columns, in column order.

    Both tables are unioned into one ordered series per key, and the latest right row is forward-filled.
    This costs a single sort of both tables, regardless of how many candidates a row has.
    """
    value_columns = [
        right_on,
        *(name for name in right.columns if name not in (*keys, right_on)),
    ]
    tagged_right = right.filter(all_not_null(*keys, right_on)).select(
        *keys,
        col(right_on).alias("_at"),
        lit(False).alias("_asks"),
        xxhash64(*value_columns).alias("_spread"),
        struct(*value_columns).alias("_candidate"),
    )
    # The hash lets many rows with the same timestamp be split across segments; their order does not affect matches.
    tagged_left = left.withColumns(
        {"_at": col(left_on), "_asks": lit(True), "_spread": xxhash64(*left.columns)}
    )
    merged = Series.of(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True),
        keys,
        ["_at", "_asks", "_spread"],
    )
    return (
        merged.with_running_max(match="_candidate")
        .rows.filter("_asks")
        .select(*left.columns, "match")
    )

"""Salting for a pattern that most operators share: aggregate rows by key, then join the result back to the rows.

Each row is hashed to one of ``NUM_SALT_BUCKETS`` salt buckets. The aggregation records a key's buckets in a bitmask,
with no extra shuffle, and the key's result is replicated only to those buckets. A hot key with a third of all rows is
then joined by 64 tasks, which Spark's skew handling can split further, while a key that occurs once is not replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, getbit, lit, pmod, sequence, xxhash64

from haulmetry.functions.columns import ColumnOrName

NUM_SALT_BUCKETS = 64


def salt_bucket(*columns: ColumnOrName) -> Column:
    """Return the salt column ``lane``, hashed from ``columns``, which should vary among rows with the same key."""
    return pmod(xxhash64(*columns), lit(NUM_SALT_BUCKETS)).cast("int").alias("lane")


def salt_bitmask() -> Column:
    """Return the aggregate ``lanes``, a bitmask with one bit set for each salt value (``lane``) in the group."""
    return expr("bit_or(shiftleft(1L, lane))").alias("lanes")


def salted_join(
    salted_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``salted_df``, salted by ``lane``, to ``lookup_df``, which has one row per key with a ``lanes`` bitmask."""
    salts = F.filter(
        sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)),
        lambda salt: getbit("lanes", salt) == 1,
    )
    return salted_df.join(
        lookup_df.withColumn("lane", explode(salts)).drop("lanes"),
        [*join_keys, "lane"],
        how,
    )

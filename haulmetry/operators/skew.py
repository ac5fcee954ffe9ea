"""Hot key detection and skew-aware joins.

One truck can send a third of all readings. A key is *hot* when it has more rows than fit in one
*segment*, the portion of a table that a single task should process. Hot keys are detected from
a sample. The sample only affects how rows are partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import IntegralType

MIN_ROWS_SETTING = "spark.haulmetry.segment.minRows"
DEFAULT_MIN_ROWS = 25_000
TARGET_SEGMENT_ROWS = 2_000_000
SEGMENTS_PER_PARTITION = 4
SAMPLES_PER_SEGMENT = 32

# Maximum number of segments per table, regardless of its size. This bounds the sample size, the
# number of hot keys, and every collected or broadcast table that has one row per segment or hot key.
MAX_SEGMENTS = 65_536


def segment_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the rows per segment for a table of ``total_rows``: a fraction of an average shuffle partition."""
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_rows = min(
        total_rows // (SEGMENTS_PER_PARTITION * num_partitions), TARGET_SEGMENT_ROWS
    )
    return max(min_rows, target_rows, math.ceil(total_rows / MAX_SEGMENTS))


@dataclass(frozen=True)
class SkewSample:
    """A uniform sample of a table, in which ``per_segment`` rows represent one segment."""

    rows: DataFrame
    per_segment: int


def sample_for_skew(df: DataFrame, columns: Sequence[str]) -> SkewSample | None:
    """Sample ``columns`` from ``df``, or return ``None`` if the whole table fits in one segment."""
    total_rows = df.count()
    segment_size = segment_rows(df.sparkSession, total_rows)
    if total_rows <= segment_size:
        return None
    samples_per_segment = min(SAMPLES_PER_SEGMENT, segment_size)
    return SkewSample(
        df.select(*columns).sample(samples_per_segment / segment_size, seed=0),
        samples_per_segment,
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which may be of any type and may contain nulls."""
    return expr(_key_hash_sql(keys))


def key_fingerprint(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a struct of a key's hash and integral columns, for use with ``matches_key_fingerprints``."""
    integral_keys = [
        key for key in keys if isinstance(df.schema[key].dataType, IntegralType)
    ]
    return struct(key_hash(keys).alias("_hash"), *integral_keys)


def matches_key_fingerprints(
    keys: Sequence[str], fingerprints: Collection[Row]
) -> Column:
    """Return true for rows whose ``key_fingerprint`` is in ``fingerprints``, and false (never null) otherwise.

    Predicates on the raw key columns are pushed down to the file scan. The condition is built as SQL text, so
    thousands of values need only one JVM call.
    """

    def build_predicate(name: str) -> str:
        column_sql = _key_hash_sql(keys) if name == "_hash" else f"`{name}`"
        values = {fingerprint[name] for fingerprint in fingerprints}
        literals = ", ".join(f"{value}L" for value in sorted(values - {None}))
        in_clause = f"{column_sql} IN ({literals})" if literals else "false"
        return (
            f"({column_sql} IS NULL OR {in_clause})"
            if None in values
            else f"{column_sql} IS NOT NULL AND {in_clause}"
        )

    return expr(" AND ".join(map(build_predicate, next(iter(fingerprints)).asDict())))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches the hot keys of ``df``, or ``None`` if there are none."""
    sample = sample_for_skew(df, keys)
    if sample is None:
        return None
    hot_key_counts = (
        sample.rows.groupBy(key_fingerprint(df, keys))
        .count()
        .filter(f"count >= {sample.per_segment}")
    )
    fingerprints = [fingerprint for fingerprint, _ in hot_key_counts.collect()]
    return matches_key_fingerprints(keys, fingerprints) if fingerprints else None


def skew_aware_left_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``facts`` to ``table``, which has at most one row per key and may be of any size.

    Facts with hot keys avoid a shuffle by joining to a broadcast of just those keys' rows in ``table``, at
    most ``MAX_SEGMENTS``. The remaining facts use a regular join. ``like`` is a cheaper table to sample,
    with the same key distribution as ``facts``.
    """
    join_keys = list(keys)
    is_hot = detect_hot_keys(facts if like is None else like, join_keys)
    if is_hot is None:
        return facts.join(table, join_keys, "left")
    hot_joined_df = facts.filter(is_hot).join(
        broadcast(table.filter(is_hot)), join_keys, "left"
    )
    return hot_joined_df.unionByName(
        facts.filter(~is_hot).join(table, join_keys, "left")
    )


def salted_join(
    few: DataFrame, many: DataFrame, keys: Sequence[str], lanes: int
) -> DataFrame:
    """Inner-join with each key salted into ``lanes`` buckets. Intended for streams, which cannot be sampled up front.

    Each row of ``many`` is hashed to one salt bucket, and each row of ``few`` is replicated to all of them.
    """
    if lanes == 1:
        return few.join(many, list(keys))
    replicated_df = few.withColumn("_lane", expr(f"explode(sequence(0L, {lanes - 1}))"))
    salted_df = many.withColumn("_lane", pmod(xxhash64(*many.columns), lit(lanes)))
    return replicated_df.join(salted_df, [*keys, "_lane"]).drop("_lane")


def partly_salted_join(
    few: DataFrame, many: DataFrame, keys: Sequence[str], lanes: int, crowded: DataFrame
) -> DataFrame:
    """Batch variant of ``salted_join`` that replicates rows of ``few`` only for the hot keys listed in ``crowded``."""
    if crowded.isEmpty():
        return few.join(many, list(keys))
    salt_counts = crowded.select(*keys, lit(lanes).alias("_lanes"))
    few, many = (
        skew_aware_left_join(df, salt_counts, keys).fillna({"_lanes": 1})
        for df in (few, many)
    )
    replicated_df = few.withColumn(
        "_lane", expr("explode(sequence(0L, _lanes - 1))")
    ).drop("_lanes")
    salted_df = many.withColumn("_lane", pmod(xxhash64(*many.columns), "_lanes")).drop(
        "_lanes"
    )
    # An explicit partition count stops AQE from coalescing the salted partitions because their input looks small.
    num_partitions = int(few.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "_lane"]
    return (
        replicated_df.repartition(num_partitions, *join_keys)
        .join(
            salted_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        .drop("_lane")
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return "xxhash64(0" + "".join(f", `{key}`" for key in keys) + ")"

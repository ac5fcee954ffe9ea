"""Self-join of speeding readings with all readings that have the same timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.driving import SPEED_LIMIT_KMH, is_speeding
from haulmetry.operators.metrics import filter_speeding
from haulmetry.operators.skew import (
    skew_aware_left_join,
    partly_salted_join,
    salted_join,
    segment_rows,
)
from haulmetry.sources.scratch import materialize

PAIRS_PER_BLOCK = 1_000_000

# Salt buckets per key in a streaming join. A stream cannot be sampled and its state cannot be repartitioned,
# so the bucket count is fixed up front.
STREAM_SALT_BUCKETS = 8

# In a batch join, keys with at most this many readings are not salted.
READINGS_PER_SALT_BUCKET = 64


def join_speeding(
    readings: DataFrame,
    on: Sequence[str],
    limit: float = SPEED_LIMIT_KMH,
    lanes: int = 1,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Join each speeding reading to every reading, including itself, with the same non-null join key ``on``.

    The speeding side keeps its column names; right-side columns are prefixed with ``other_``. On a stream,
    rows match across micro-batches, and state is evicted only if ``on`` includes a watermarked column.
    A timestamp in ``on`` already distributes a high-volume truck; raising ``lanes``, the number of salt buckets,
    also handles skew within one timestamp. Salting replicates speeding readings once per bucket: all of them
    in a streaming join, but only those with skewed keys in a batch join.

    ``earlier`` holds readings that have already been joined to each other; they are joined only to ``readings``.
    """
    all_readings = readings if earlier is None else readings.unionByName(earlier)
    join_fn = salted_join
    if lanes > 1 and not readings.isStreaming:
        skewed_keys = (
            all_readings.filter(all_not_null(*on))
            .groupBy(*on)
            .count()
            .filter(col("count") > READINGS_PER_SALT_BUCKET)
        )
        join_fn = partial(partly_salted_join, crowded=materialize(skewed_keys))

    def build_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        return join_fn(
            filter_speeding(left, limit), _prefix_right_columns(right, on), on, lanes
        )

    new_pairs = build_pairs(readings, all_readings)
    return (
        new_pairs
        if earlier is None
        else new_pairs.unionByName(build_pairs(earlier, readings))
    )


def join_speeding_in_blocks(
    readings: DataFrame,
    on: Sequence[str],
    limit: float = SPEED_LIMIT_KMH,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """Run ``join_speeding`` on a batch DataFrame, splitting skewed keys across tasks.

    A key with n readings, s of them speeding, yields s * n pairs, so a stuck clock can turn a small input
    into a huge output. When a key has too many pairs or readings for one task, its right side is hashed
    into blocks, and its speeding side, which is never larger, is replicated to each block.
    """
    spark = readings.sparkSession
    keyed = readings.filter(all_not_null(*on))
    reading_count = count("*")
    speeding_count = count_if(is_speeding(limit=limit))
    blocks_needed = greatest(
        speeding_count * (reading_count / pairs_per_block),
        reading_count / segment_rows(spark, readings.count()),
    )
    skewed_keys = (
        keyed.groupBy(*on)
        .agg(least(reading_count, ceil(blocks_needed)).alias("_blocks"))
        .filter("_blocks > 1")
    )
    if skewed_keys.isEmpty():
        return join_speeding(readings, on, limit)

    with_block_counts = skew_aware_left_join(
        keyed, materialize(skewed_keys), on
    ).fillna({"_blocks": 1})
    replicated = filter_speeding(with_block_counts, limit).withColumn(
        "_block", expr("explode(sequence(0, _blocks - 1))")
    )
    salted = with_block_counts.withColumn(
        "_block", pmod(xxhash64(*readings.columns), "_blocks")
    ).drop("_blocks")
    join_keys = [*on, "_block"]
    # An explicit partition count stops Spark from coalescing the blocks based on their small input size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    right = _prefix_right_columns(salted, join_keys).repartition(
        num_partitions, *join_keys
    )
    return (
        replicated.repartition(num_partitions, *join_keys)
        .join(right.hint("merge"), join_keys)
        .drop("_block", "_blocks")
    )


def _prefix_right_columns(readings: DataFrame, on: Sequence[str]) -> DataFrame:
    return readings.withColumnsRenamed(
        {name: f"other_{name}" for name in readings.columns if name not in on}
    )

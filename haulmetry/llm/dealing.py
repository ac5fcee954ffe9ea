"""Balanced partitioning for tasks that hold their whole partition in memory.

Rows are partitioned by ``draw``, a content hash, so that a retried task receives the same rows. Duplicate rows
share a hash, so without salting they would all land in one partition and cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    monotonically_increasing_id,
    xxhash64,
)

from haulmetry.llm.sieve import build_bitmap_filter
from haulmetry.sources.scratch import materialize

# Duplicates of a row are salted once they exceed this fraction of a task's target weight.
_SKEW_SHARE_THRESHOLD = 0.125


def salt_frequent_duplicates(
    df: DataFrame, weight: Column, task_weight: int
) -> tuple[DataFrame, int]:
    """Salt the ``draw`` of each copy of a heavily duplicated row. Return all rows and their total weight.

    Only those rows and a few bitmap filter false positives are salted. They are materialized so that their salted
    keys stay the same if an executor is lost.
    """
    key_stats_df = df.groupBy("draw").agg(
        F.sum(weight).alias("total"), count("*").alias("copies")
    )
    is_skewed = (col("copies") > 1) & (
        col("total") > _SKEW_SHARE_THRESHOLD * task_weight
    )
    total_weight, has_skew = key_stats_df.agg(
        F.sum("total"), bool_or(is_skewed)
    ).first()
    if not has_skew:
        return df, total_weight or 0

    needs_salt = build_bitmap_filter(
        materialize(key_stats_df.filter(is_skewed)), "draw"
    )(col("draw"))
    salted_df = df.filter(needs_salt).withColumn(
        "draw", xxhash64("draw", monotonically_increasing_id())
    )
    return df.filter(~needs_salt).unionByName(materialize(salted_df)), total_weight

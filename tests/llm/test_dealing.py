"""Tests for salting frequently duplicated rows to spread them across tasks."""

from __future__ import annotations

from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from haulmetry.llm.dealing import salt_frequent_duplicates
from tests.llm.corpus import collect_multiset


def test_skewed_duplicates_are_distributed_evenly_without_row_loss(spark):
    values_df = spark.range(3000).select(
        when(col("id") % 3 > 0, col("id")).alias("value")
    )
    salted_df, total_weight = salt_frequent_duplicates(
        values_df.withColumn("draw", xxhash64("value")), lit(2), task_weight=200
    )
    assert total_weight == 6000
    assert collect_multiset(salted_df, "value") == collect_multiset(values_df, "value")
    assert (
        max(
            collect_multiset(
                salted_df.select(pmod("draw", lit(30)).alias("task")), "task"
            ).values()
        )
        < 150
    )


def test_low_weight_duplicates_and_high_weight_unique_rows_are_not_salted(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1L, 5), (1L, 5), (2L, 900) AS rows(draw, weight)"
    )
    assert salt_frequent_duplicates(df, col("weight"), task_weight=200) == (df, 910)
    assert salt_frequent_duplicates(df.limit(0), col("weight"), task_weight=200)[1] == 0

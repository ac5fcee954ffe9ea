"""Exact row numbers, ranks and percentiles without sorting a table or a group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from haulmetry.operators.series import Series
from haulmetry.sources.scratch import materialize


def get_max_id(df: DataFrame, id_col: str = "reading_id") -> int:
    """Return the maximum value of ``id_col``, or 0 for an empty table."""
    return df.agg(F.max(id_col)).first()[0] or 0


def with_sequential_ids(
    df: DataFrame,
    id_col: str,
    order_cols: Sequence[str],
    after: int,
    only: Column | None = None,
) -> DataFrame:
    """Add consecutive ids ``after + 1, after + 2, ...`` ordered by the unique sort key ``order_cols``.

    Rows that do not match the predicate ``only`` are kept with a null id. The input is materialized
    first, so the ids are deterministic across repeated reads and task retries.
    """
    needs_id = lit(True) if only is None else only
    numbered = Series.of(materialize(df), [], order_cols).with_running_sum(
        **{id_col: needs_id.cast("long")}
    )
    return numbered.to_frame().withColumn(id_col, when(needs_id, col(id_col) + after))


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact distribution of ``value_col`` per key, with one row per distinct non-null value.

    ``tied`` is the row count for the value, ``at_most`` is the cumulative count up to and including it,
    and ``total`` is the count over all of the key's values.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("tied"))
    )
    return (
        Series.of(materialize(counts), keys, [value_col])
        .with_tally("tied", "at_most", "total")
        .to_frame()
    )


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Aggregate ``compute_distribution`` output to the value at ascending rank ``ceil(percentile * total / 100)``."""
    return expr(
        f"min(`{value_col}`) FILTER (WHERE at_most * 100 >= total * {percentile})"
    )


def median(value_col: str) -> Column:
    """Aggregate ``compute_distribution`` output to its median, averaging the two middle values for even counts."""
    return (
        nearest_rank(value_col, 50)
        + expr(f"min(`{value_col}`) FILTER (WHERE at_most * 2 > total)")
    ) / 2


def mean_rank() -> Column:
    """Return the average rank of the tied values for each row of ``compute_distribution`` output."""
    return expr("at_most - (tied - 1) / 2")

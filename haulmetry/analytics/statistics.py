"""Exact summary statistics and correlations for the measure columns."""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.numeric import power_of_two_scale, pearson
from haulmetry.operators.ranks import compute_distribution, mean_rank, median
from haulmetry.operators.series import Series
from haulmetry.operators.skew import skew_aware_left_join
from haulmetry.operators.steps import with_running_totals, build_step_series
from haulmetry.schemas import MEASURE_FIELDS
from haulmetry.sources.scratch import materialize


def profile_measures(history: DataFrame) -> DataFrame:
    """Profile each measure: non-null, null, negative and distinct counts, min, max, mean, stddev and exact median."""
    summary_sql = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS filled, count_if({name} IS NULL) AS missing,
                   count_if({name} < 0) AS negative, min({name}) AS min_value, max({name}) AS max_value,
                   avg({name}) AS mean_value, stddev_pop({name}) AS std_value)"""
        for name in MEASURE_FIELDS
    )
    order_statistics_df = (
        _measure_distributions(history)
        .groupBy("measure")
        .agg(count("*").alias("distinct_values"), median("value").alias("median_value"))
    )
    return (
        history.selectExpr(f"inline(array({summary_sql}))")
        .join(order_statistics_df, "measure", "left")
        .fillna({"distinct_values": 0})
        .select(
            *("measure", "filled", "missing", "negative", "distinct_values"),
            *("min_value", "max_value", "mean_value", "std_value", "median_value"),
        )
    )


def correlate_measures(history: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of measures, over readings with all three non-null."""
    complete_df = history.filter(all_not_null(*MEASURE_FIELDS))
    ranks_df = materialize(
        _measure_distributions(complete_df).select(
            "measure", "value", mean_rank().alias("rank")
        )
    )
    scales = dict(
        ranks_df.groupBy("measure").agg(power_of_two_scale("value")).collect()
    )
    unpivoted_df = skew_aware_left_join(
        complete_df.unpivot("reading_id", list(MEASURE_FIELDS), "measure", "value"),
        ranks_df,
        ["measure", "value"],
    )

    def pivot_measure(name: str, column: str) -> Column:
        return F.max(when(col("measure") == name, col(column)))

    pivoted_df = unpivoted_df.groupBy("reading_id").agg(
        *(
            (pivot_measure(name, "value") / scales.get(name, 1.0)).alias(name)
            for name in MEASURE_FIELDS
        ),
        *(pivot_measure(name, "rank").alias(f"{name}_rank") for name in MEASURE_FIELDS),
    )
    correlation_structs = [
        struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            count("*").alias("readings"),
            pearson(a, b).alias("pearson"),
            pearson(f"{a}_rank", f"{b}_rank").alias("spearman"),
        )
        for a, b in combinations(sorted(MEASURE_FIELDS), 2)
    ]
    return pivoted_df.agg(array(*correlation_structs).alias("pairs")).select(
        inline("pairs")
    )


def distance_correlations(steps: DataFrame) -> DataFrame:
    """Return each step's duration and cumulative distance, with their per-truck Pearson correlation."""
    return _with_correlation(
        with_running_totals(build_step_series(steps)),
        "distance_covered",
        "time_elapsed",
    )


def speed_correlations(steps: DataFrame) -> DataFrame:
    """Return each step's speed and duration, with their per-truck Pearson correlation."""
    return _with_correlation(build_step_series(steps), "engine_speed", "time_elapsed")


def _with_correlation(steps: Series, *columns: str) -> DataFrame:
    with_scales = steps.with_overall(
        "scales",
        lambda window: array(*(power_of_two_scale(name, window) for name in columns)),
    )
    scaled_columns = (
        col(name) / col("scales")[index] for index, name in enumerate(columns)
    )
    correlated = with_scales.with_overall(
        "correlation", partial(pearson, *scaled_columns)
    )
    return correlated.rows.select("step_id", "truck_id", *columns, "correlation")


def _measure_distributions(readings: DataFrame) -> DataFrame:
    return compute_distribution(
        readings.unpivot([], list(MEASURE_FIELDS), "measure", "value"),
        ["measure"],
        "value",
    )

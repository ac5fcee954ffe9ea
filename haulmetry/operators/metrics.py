"""Per-reading metrics and their stacked views. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from haulmetry.functions.driving import SPEED_FACTOR, SPEED_LIMIT_KMH, is_speeding
from haulmetry.functions.numeric import round_half_even
from haulmetry.schemas import MEASURE_FIELDS


def scale_speed(readings: DataFrame, factor: float = SPEED_FACTOR) -> DataFrame:
    """Add ``speed_doubled``, the speed times ``factor``. Consumers rely on that name even though the factor is 1.2."""
    return readings.withColumn("speed_doubled", col("engine_speed") * factor)


def with_distance_speed_ratio(readings: DataFrame) -> DataFrame:
    """Add ``distance_engine_ratio``, distance divided by speed; null when the speed is zero."""
    return readings.withColumn(
        "distance_engine_ratio", try_divide("distance_covered", "engine_speed")
    )


def filter_speeding(readings: DataFrame, limit: float = SPEED_LIMIT_KMH) -> DataFrame:
    """Return the readings whose speed is strictly above ``limit``."""
    return readings.filter(is_speeding(limit=limit))


def round_measures(readings: DataFrame, digits: int = 2) -> DataFrame:
    """Round the three measures to their published precision."""
    return readings.withColumns(
        {name: round_half_even(name, digits) for name in MEASURE_FIELDS}
    )


def combine_metrics(readings: DataFrame, by_name: bool = False) -> DataFrame:
    """Union the scaled-speed and ratio views, producing two rows per reading distinguished by ``branch``.

    Both rows include ``distance_engine_ratio``. In a union by position, which is the layout of the
    ``combined`` export, the ratio row repeats its ratio in ``speed_doubled``; in a union by name it
    has null there. Both rows are generated with ``stack``, so the input is scanned only once.
    """
    ratio_speed_sql = "NULL" if by_name else "distance_engine_ratio"
    stack_sql = f"stack(2, 'speed', speed_doubled, 'ratio', {ratio_speed_sql}) AS (branch, speed_doubled)"
    return with_distance_speed_ratio(scale_speed(readings)).selectExpr(
        *readings.columns, stack_sql, "distance_engine_ratio"
    )

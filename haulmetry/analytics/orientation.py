"""Orientation analytics: sample validation, turn rates and yaw unwrapping."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    count,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from haulmetry.functions.columns import first_matching_label, all_not_null
from haulmetry.functions.numeric import is_finite, vector_length
from haulmetry.operators.series import Series
from haulmetry.schemas import QUATERNION_FIELDS

SAMPLE_KEY = ("recording_id", "sample_no")
UNIT_TOLERANCE = 0.01


def sample_status() -> Column:
    """Return ``incomplete`` for a null or non-finite value, ``not_unit`` for a non-unit quaternion, else ``loaded``."""
    is_complete = all_not_null("logged_at") & is_finite(
        "seconds_elapsed", *QUATERNION_FIELDS, "roll", "pitch", "yaw"
    )
    return first_matching_label(
        {
            "incomplete": ~coalesce(is_complete, lit(False)),
            "not_unit": ~_is_unit_quaternion(),
        },
        "loaded",
    )


def compute_turn_rates(orientation_log: DataFrame) -> DataFrame:
    """Compute each recording's total rotation (rad) and peak turn rate (rad/s) from consecutive valid samples."""
    valid_df = orientation_log.filter(
        is_finite("seconds_elapsed") & _is_unit_quaternion()
    ).select(*SAMPLE_KEY, "seconds_elapsed", *QUATERNION_FIELDS)
    with_norm_df = valid_df.distinct().withColumn(
        "length", vector_length(*QUATERNION_FIELDS)
    )
    normalised_df = with_norm_df.withColumns(
        {name: try_divide(name, "length") for name in QUATERNION_FIELDS}
    )
    lagged_df = (
        _build_sample_series(normalised_df, orientation_log)
        .with_previous("seconds_elapsed", *QUATERNION_FIELDS)
        .rows
    )

    # Equivalent to 2 * acos(|p . q|), but exact for equal or opposite quaternions and accurate for small angles.
    diff_norm = vector_length(
        *(expr(f"{name} - previous.{name}") for name in QUATERNION_FIELDS)
    )
    sum_norm = vector_length(
        *(expr(f"{name} + previous.{name}") for name in QUATERNION_FIELDS)
    )
    angle = atan2(least(diff_norm, sum_norm), greatest(diff_norm, sum_norm)) * 4
    return (
        lagged_df.withColumns(
            {
                "angle": angle,
                "seconds": expr("seconds_elapsed - previous.seconds_elapsed"),
            }
        )
        .groupBy("recording_id")
        .agg(
            count("*").alias("samples"),
            expr("coalesce(sum(angle), 0) AS total_turn"),
            expr("max(if(seconds > 0, angle / seconds, NULL)) AS peak_rate"),
        )
    )


def unwrap_yaw(orientation_log: DataFrame) -> DataFrame:
    """Unwrap each recording's yaw at +/- pi, adding the net wraparound count ``wraps`` and ``unwrapped_yaw``."""
    samples_df = (
        orientation_log.filter(is_finite("yaw")).select(*SAMPLE_KEY, "yaw").distinct()
    )
    yaw_delta = expr("yaw - previous.yaw")
    wrap_increment = (
        when(yaw_delta < -math.pi, 1).when(yaw_delta > math.pi, -1).otherwise(0)
    )
    series = (
        _build_sample_series(samples_df, orientation_log)
        .with_previous("yaw")
        .with_running_sum(wraps=wrap_increment)
    )
    return series.rows.selectExpr(
        *SAMPLE_KEY, "yaw", "wraps", "yaw + 2 * pi() * wraps AS unwrapped_yaw"
    )


def _is_unit_quaternion() -> Column:
    return F.abs(vector_length(*QUATERNION_FIELDS) - 1) <= UNIT_TOLERANCE


def _build_sample_series(samples: DataFrame, orientation_log: DataFrame) -> Series:
    return Series.of(samples, ["recording_id"], ["sample_no"], like=orientation_log)

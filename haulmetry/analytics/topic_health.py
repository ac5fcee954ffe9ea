"""Topic health metrics: throughput, offset gaps, delivery lag, out-of-order messages and history reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    utc_date,
)
from haulmetry.operators.history import READING_KEY
from haulmetry.operators.ranks import compute_distribution, nearest_rank
from haulmetry.operators.series import Series
from haulmetry.operators.truck_messages import (
    CLOCK_TOLERANCE_SECONDS,
    clock_not_ahead,
    extract_valid_readings,
    decode_with_event_time,
)
from haulmetry.schemas import LOG_POSITION, MEASURE_FIELDS
from haulmetry.sources.scratch import materialize

# 2 ** 14 entries per sketch: exact up to that many trucks, and a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def summarise_throughput(messages: DataFrame) -> DataFrame:
    """Return message counts and payload bytes per arrival minute, with a running message total."""
    per_minute = messages.groupBy(
        floor_time("broker_ts", MINUTE).alias("minute_start")
    ).agg(
        count("*").alias("messages"),
        expr("coalesce(sum(octet_length(payload)), 0) AS payload_bytes"),
    )
    return (
        Series.of(materialize(per_minute), [], ["minute_start"])
        .with_running_sum(total_messages="messages")
        .to_frame()
    )


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the missing offset ranges in each topic partition, with the broker timestamps before and after each gap."""
    offsets = reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("source_table"), *LOG_POSITION, "broker_ts")
            for name, df in topics.items()
        ),
    )
    series = Series.of(offsets, ["source_table", "log_partition"], ["log_offset"])
    return (
        series.with_previous("log_offset", "broker_ts")
        .rows.filter("log_offset - 1 > previous.log_offset")
        .selectExpr(
            "source_table",
            "log_partition",
            "previous.log_offset + 1 AS first_missing",
            "log_offset - 1 AS last_missing",
            "log_offset - 1 - previous.log_offset AS missing",
            "previous.broker_ts AS before_ts",
            "broker_ts AS after_ts",
        )
    )


def summarise_delivery_lag(messages: DataFrame) -> DataFrame:
    """Return early and late message counts and exact lag percentiles (in microseconds) per arrival hour."""
    lags = decode_with_event_time(messages).select(
        floor_time("broker_ts", HOUR).alias("hour_start"),
        micros_between("event_ts", "broker_ts").alias("lag"),
    )
    return (
        compute_distribution(lags, ["hour_start"], "lag")
        .groupBy("hour_start")
        .agg(
            F.sum("tied").alias("messages"),
            expr("sum(if(lag < 0, tied, 0)) AS early"),
            expr(
                f"sum(if(lag > {CLOCK_TOLERANCE_SECONDS * MICROS_PER_SECOND}, tied, 0)) AS late"
            ),
            *(
                nearest_rank("lag", percentile).alias(f"p{percentile}_us")
                for percentile in (50, 95, 99)
            ),
            F.max("lag").alias("max_us"),
        )
    )


def find_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Return messages that arrived after a newer reading from the same truck, with their event-time lag behind it.

    Messages whose clock runs ahead of the broker are excluded, since one would make all later messages look late.
    """
    arrival_order = ["broker_ts", *LOG_POSITION]
    events = decode_with_event_time(messages).filter(
        all_not_null("truck_id") & clock_not_ahead()
    )
    series = Series.of(
        events.select("truck_id", *arrival_order, "event_ts"),
        ["truck_id"],
        arrival_order,
        like=messages,
    )
    return (
        series.with_running_max(newest_ts="event_ts")
        .rows.filter("event_ts < newest_ts")
        .withColumn("behind_us", micros_between("event_ts", "newest_ts"))
        .select(*LOG_POSITION, "truck_id", "event_ts", "newest_ts", "behind_us")
    )


def reconcile(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Count distinct complete readings found only in the topic, only in history, or in both, per truck and UTC day."""
    reading_cols = [*READING_KEY, *MEASURE_FIELDS]
    published = extract_valid_readings(messages).selectExpr(
        *reading_cols, "true AS published"
    )
    stored = history.filter(all_not_null(*reading_cols)).selectExpr(
        *reading_cols, "false AS published"
    )
    return (
        published.union(stored)
        .groupBy(*reading_cols)
        .agg(
            expr("bool_or(published) AS in_topic"),
            expr("bool_or(NOT published) AS in_history"),
        )
        .groupBy("truck_id", utc_date("reading_ts").alias("reading_day"))
        .agg(
            expr("count_if(in_topic AND in_history) AS in_both"),
            expr("count_if(NOT in_history) AS topic_only"),
            expr("count_if(NOT in_topic) AS history_only"),
        )
    )


def estimate_active_trucks(messages: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct active trucks per UTC day and over the trailing ``window_days``, including that day.

    Messages are scanned once into daily sketches, which are unioned for each window. A theta sketch keeps
    the smallest hashes, so duplicates and message order do not affect the estimates.
    """
    daily_sketches = (
        messages.filter(all_not_null("truck_id"))
        .groupBy(utc_date("broker_ts").alias("day"))
        .agg(
            count("*").alias("messages"),
            theta_sketch_agg("truck_id", _SKETCH_BITS).alias("trucks"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", "age").alias("broker_day"))
        .agg(
            expr("max(messages) FILTER (WHERE age = 0) AS messages"),
            expr(
                "max(theta_sketch_estimate(trucks)) FILTER (WHERE age = 0) AS day_trucks"
            ),
            theta_sketch_estimate(theta_union_agg("trucks", _SKETCH_BITS)).alias(
                "week_trucks"
            ),
        )
        .filter(all_not_null("messages"))
    )


def find_heavy_hitters(
    messages: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Return the trucks that sent at least ``1 / share_denominator`` of all keyed messages.

    Counts are exact: partial aggregation before the shuffle costs no more than a sketch would.
    """
    keyed_messages = messages.filter(all_not_null("truck_id"))
    counts = keyed_messages.groupBy("truck_id").agg(count("*").alias("messages"))
    with_total = counts.withColumn(
        "total_messages", keyed_messages.agg(count("*")).scalar()
    )
    return with_total.filter(
        col("messages") * share_denominator >= col("total_messages")
    )

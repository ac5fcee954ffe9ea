"""Jobs that keep the history table, the truck topic and the hourly dashboard in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from haulmetry.analytics.dashboards import hourly_speeds
from haulmetry.functions.columns import all_not_null
from haulmetry.functions.times import HOUR, floor_time
from haulmetry.operators.history import (
    HISTORY_COLUMNS,
    READING_KEY,
    merge_updates,
    get_rejected_updates,
)
from haulmetry.operators.ranks import get_max_id, with_sequential_ids
from haulmetry.operators.skew import skew_aware_left_join
from haulmetry.operators.truck_messages import (
    decode_readings,
    encode_readings,
    extract_valid_readings,
)
from haulmetry.schemas import LOG_POSITION, MEASURE_FIELDS, TRUCK_HISTORY_SCHEMA
from haulmetry.sources.scratch import materialize
from haulmetry.sources.tables import Table
from haulmetry.sources.topics import Topic

HOUR_KEY = ["truck_id", "hour_start"]


def upsert_history(
    history: DataFrame, updates: DataFrame, merged: Table, rejected: Table
) -> None:
    """Overwrite ``merged`` with the result of upserting ``updates`` into ``history``, adding a ``change_type`` per row.

    ``history`` may be read from ``merged`` itself: the old version stays readable until the new one is
    complete. Updates missing a truck id or timestamp are written to ``rejected``.
    """
    rejected.append_missing(get_rejected_updates(updates), ["update_id"])
    merged.replace(
        merge_updates(
            history.select(*HISTORY_COLUMNS), updates, get_max_id(history)
        ).drop("update_id")
    )


def backfill_history(messages: DataFrame, history: Table) -> DataFrame:
    """Append and return the topic's readings that are missing from ``history``, assigning ids in arrival order."""
    stored = history.read_or_empty(TRUCK_HISTORY_SCHEMA)
    max_id = get_max_id(stored)
    reading_cols = [*READING_KEY, *MEASURE_FIELDS]
    arrival_order = ["broker_ts", *LOG_POSITION]
    published = extract_valid_readings(messages).select(
        *reading_cols, struct(*arrival_order).alias("arrival")
    )
    # A single aggregation over the union replaces an anti-join and deduplicates before the shuffle.
    missing = (
        published.unionByName(stored.select(*reading_cols), allowMissingColumns=True)
        .groupBy(*reading_cols)
        .agg(
            F.min("arrival").alias("arrival"),
            expr("bool_or(arrival IS NULL) AS is_stored"),
        )
        .filter("NOT is_stored")
        .select(*reading_cols, "arrival.*")
    )
    history.append(
        with_sequential_ids(missing, "reading_id", arrival_order, after=max_id).select(
            *HISTORY_COLUMNS
        )
    )
    return history.read().filter(col("reading_id") > max_id)


def republish_history(history: DataFrame, topic: Topic) -> None:
    """Publish one message per stored reading to a topic, keyed by truck and in ``reading_id`` order."""
    topic.publish(encode_readings(history))


def read_republished_readings(topic: Topic) -> DataFrame:
    """Read republished messages, returning each key and payload as strings alongside the decoded fields."""
    messages = topic.read("message_id bigint, key binary, payload binary")
    return decode_readings(messages).selectExpr(
        "message_id AS reading_id",
        "string(key) AS message_key",
        "string(payload) AS payload",
        "ts_text",
        *MEASURE_FIELDS,
    )


def refresh_hours(history: Table, updates: DataFrame, hourly: Table) -> DataFrame:
    """Upsert ``updates`` into ``history``, then recompute and return the affected truck-hour aggregates in ``hourly``.

    The returned rows include their previous values. If ``hourly`` does not exist, it is first built from ``history``.
    The merge is idempotent, so a run that fails between the two table writes can be recovered by rerunning it.
    """
    stored = history.read()
    if not hourly.exists():
        hourly.replace(hourly_speeds(stored))
    hour = floor_time("reading_ts", HOUR)
    affected_keys = (
        updates.filter(all_not_null(*READING_KEY))
        .select("truck_id", hour.alias("hour_start"))
        .distinct()
    )
    flagged = skew_aware_left_join(
        stored.withColumn("hour_start", hour),
        affected_keys.withColumn("touched", lit(True)),
        HOUR_KEY,
    )
    affected_readings = materialize(flagged.filter("touched").select(*stored.columns))
    merged = materialize(merge_updates(affected_readings, updates, get_max_id(stored)))
    history.upsert(
        merged.filter("change_type <> 'kept'").select(*stored.columns), ["reading_id"]
    )

    new_aggregates = materialize(hourly_speeds(merged))
    old_aggregates = hourly.read().selectExpr(
        *HOUR_KEY, "readings AS old_readings", "avg_speed AS old_avg_speed"
    )
    changes = materialize(
        old_aggregates.join(new_aggregates, HOUR_KEY, "right").fillna(
            {"old_readings": 0}
        )
    )
    hourly.upsert(new_aggregates, HOUR_KEY)
    return changes

"""Queries and upserts on the history table of stored readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, max_by, struct

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.driving import TRIP_PAUSE_SECONDS
from haulmetry.functions.times import seconds_between
from haulmetry.operators.ranks import with_sequential_ids
from haulmetry.operators.series import Series
from haulmetry.operators.skew import skew_aware_left_join
from haulmetry.schemas import MEASURE_FIELDS
from haulmetry.sources.scratch import materialize

READING_KEY = ("truck_id", "reading_ts")
TIME_ORDER = ("reading_ts", "reading_id")
HISTORY_COLUMNS = ("reading_id", *READING_KEY, *MEASURE_FIELDS)


def build_reading_series(
    history: DataFrame, *measures: str, only: Column | None = None
) -> Series:
    """Build a per-truck series of readings with a non-null key and ``measures``, ordered by timestamp and then id."""
    readings = history.filter(all_not_null(*READING_KEY, *measures))
    return Series.of(
        readings if only is None else readings.filter(only),
        ["truck_id"],
        TIME_ORDER,
        like=history,
    )


def is_same_trip(max_gap_seconds: int = TRIP_PAUSE_SECONDS) -> Column:
    """Return whether ``previous.reading_ts`` is at most ``max_gap_seconds`` before this reading, or false if null."""
    return coalesce(
        seconds_between("previous.reading_ts", "reading_ts") <= max_gap_seconds,
        lit(False),
    )


def get_latest_readings(history: DataFrame) -> DataFrame:
    """Return each truck's latest row by insertion order, which may be a late-arriving row with an older timestamp."""
    latest = max_by(struct("reading_id", "reading_ts", *MEASURE_FIELDS), "reading_id")
    return (
        history.filter(all_not_null("truck_id"))
        .groupBy("truck_id")
        .agg(latest.alias("last"))
        .select("truck_id", "last.*")
    )


def get_last_inserted_reading(history: DataFrame) -> DataFrame:
    """Return the most recently inserted row across all trucks."""
    return history.orderBy(desc("reading_id")).limit(1)


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates that cannot be merged because their truck id or timestamp is null."""
    return updates.filter(~all_not_null(*READING_KEY)).distinct()


def merge_updates(history: DataFrame, updates: DataFrame, last_id: int) -> DataFrame:
    """Upsert ``updates`` into ``history`` on truck id and timestamp, and return all rows.

    For each key, the update with the highest ``update_id`` overwrites the measures, including with nulls, in every
    matching row. New keys are inserted with sequential ids after ``last_id``, ordered by each key's first update.
    ``change_type`` is ``updated``, ``inserted`` or ``kept``, and ``update_id`` identifies the last update applied
    to the row. If ``history`` already has that column, updates that are not newer are ignored.
    """
    if "update_id" not in history.columns:
        history = history.withColumn("update_id", lit(None).cast("bigint"))
    latest_updates = materialize(
        updates.filter(all_not_null(*READING_KEY))
        .groupBy(*READING_KEY)
        .agg(
            max_by(struct(*MEASURE_FIELDS, "update_id"), "update_id").alias("winner"),
            F.min("update_id").alias("first_update_id"),
        )
    )
    is_newer = (
        "winner IS NOT NULL AND (update_id IS NULL OR winner.update_id > update_id)"
    )
    existing = skew_aware_left_join(history, latest_updates, READING_KEY).selectExpr(
        "reading_id",
        *READING_KEY,
        *(
            f"if({is_newer}, winner.{name}, {name}) AS {name}"
            for name in (*MEASURE_FIELDS, "update_id")
        ),
        f"if({is_newer}, 'updated', 'kept') AS change_type",
    )
    # The semi-join lets Spark match a small set of updates without shuffling the history table.
    matched_keys = (
        history.select(*READING_KEY)
        .distinct()
        .join(latest_updates, list(READING_KEY), "left_semi")
    )
    unmatched_updates = latest_updates.join(
        matched_keys, list(READING_KEY), "left_anti"
    )
    inserted = with_sequential_ids(
        unmatched_updates, "reading_id", ["first_update_id"], after=last_id
    )
    return existing.unionByName(
        inserted.selectExpr(
            "reading_id", *READING_KEY, "winner.*", "'inserted' AS change_type"
        )
    )

"""Streaming jobs that upsert into a table.

The target table holds the state and is committed together with the batch number. Each micro-batch is a static
DataFrame, so the skew-handling operators apply here too; a keyed state function would
send all of a truck's rows to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.driving import TANK_LITRES, is_speeding
from haulmetry.functions.numeric import is_finite
from haulmetry.functions.times import HOUR, floor_time
from haulmetry.operators.history import READING_KEY, merge_updates, get_rejected_updates
from haulmetry.operators.ranks import get_max_id
from haulmetry.operators.skew import skew_aware_left_join
from haulmetry.operators.steps import (
    with_running_totals,
    build_step_series,
    filter_until_tank_empty,
    clean_steps,
)
from haulmetry.operators.truck_messages import (
    clock_not_ahead,
    decode_with_event_time,
    with_finite_measures,
)
from haulmetry.schemas import LOG_POSITION, MEASURE_FIELDS
from haulmetry.sources.scratch import materialize
from haulmetry.sources.tables import BatchId, Table
from haulmetry.streaming.outputs import StreamOutput, to_handler
from haulmetry.streaming.runner import StreamRunner

TRIP_STATE_SCHEMA = "step_id bigint, truck_id bigint, distance_covered double, fuel_consumed double, fuel_remaining double"
TRUCK_STATUS_SCHEMA = (
    "truck_id bigint, event_ts timestamp, log_partition bigint, log_offset bigint, "
    "distance_covered double, engine_speed double, fuel_consumed double, messages bigint"
)
HOURLY_TOTALS_SCHEMA = (
    "truck_id bigint, hour_start timestamp, readings bigint, speeding bigint, speeds bigint, speed_sum double, "
    "distance_covered double, fuel_consumed double"
)


def track_trips(
    steps: DataFrame,
    readings: Table,
    totals: Table,
    runner: StreamRunner,
    tank: float = TANK_LITRES,
) -> None:
    """Append each truck's running distance, fuel and tank level to ``readings`` until its tank is empty.

    ``totals`` stores each truck's latest step, even after the tank is empty, so a restart neither resets its fuel
    nor resumes its readings. New steps must arrive in ``step_id`` order per truck; duplicates may arrive at any time.
    """

    def update_totals(batch_df: DataFrame, batch_id: BatchId) -> None:
        if totals.holds(batch_id):
            return
        state = totals.read_or_empty(TRIP_STATE_SCHEMA).select(
            "truck_id", struct("*").alias("saved")
        )
        with_state = skew_aware_left_join(
            clean_steps(batch_df), state, ["truck_id"], like=batch_df
        )
        series = build_step_series(
            batch_df, with_state.filter("saved IS NULL OR step_id > saved.step_id")
        )
        cumulative = with_running_totals(series).rows.selectExpr(
            "step_id",
            "truck_id",
            *(
                f"coalesce(saved.{name}, 0) + {name} AS {name}"
                for name in ("distance_covered", "fuel_consumed")
            ),
        )
        with_fuel = materialize(
            cumulative.withColumn("fuel_remaining", lit(tank) - col("fuel_consumed"))
        )
        readings.append(filter_until_tank_empty(with_fuel), batch_id)
        latest = (
            with_fuel.groupBy("truck_id")
            .agg(max_by(struct("*"), "step_id").alias("last"))
            .select("last.*")
        )
        totals.upsert(latest, ["truck_id"], batch_id)

    runner.run(to_handler("trip_state", steps, update_totals))


def track_status(messages: DataFrame, status: Table, runner: StreamRunner) -> None:
    """Upsert each truck's latest complete reading and message count. Late messages only increment the count."""
    sort_cols = ["event_ts", *LOG_POSITION, *MEASURE_FIELDS]
    readings = decode_with_event_time(messages).filter(
        all_not_null("truck_id") & is_finite(*MEASURE_FIELDS) & clock_not_ahead()
    )

    def aggregate_status(df: DataFrame) -> DataFrame:
        latest = F.max(struct(*sort_cols)).alias("newest")
        aggregated = df.groupBy("truck_id").agg(
            latest, F.sum("messages").alias("messages")
        )
        return aggregated.select("truck_id", "newest.*", "messages")

    changes = readings.selectExpr("truck_id", *sort_cols, "1L AS messages")
    runner.run(
        _build_upsert_output("status", changes, status, ["truck_id"], aggregate_status)
    )


def read_status(status: Table) -> DataFrame:
    """Read the table written by ``track_status``, without the partition and offset columns."""
    return status.read_or_empty(TRUCK_STATUS_SCHEMA).drop(*LOG_POSITION)


def track_hours(messages: DataFrame, hourly: Table, runner: StreamRunner) -> None:
    """Upsert totals per truck and UTC hour into ``hourly``. Messages are included no matter how late they arrive."""
    keys = ["truck_id", "hour_start"]
    readings = with_finite_measures(
        decode_with_event_time(messages).filter(all_not_null("truck_id", "event_ts"))
    )
    changes = readings.select(
        "truck_id",
        floor_time("event_ts", HOUR).alias("hour_start"),
        expr("1L AS readings"),
        when(is_speeding(), 1).otherwise(0).alias("speeding"),
        all_not_null("engine_speed").cast("long").alias("speeds"),
        col("engine_speed").alias("speed_sum"),
        "distance_covered",
        "fuel_consumed",
    )
    aggregations: Mapping[str, Callable[[str], Column]] = {
        **dict.fromkeys(["readings", "speeding", "speeds", "speed_sum"], F.sum),
        **dict.fromkeys(["distance_covered", "fuel_consumed"], F.max),
    }

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )

    runner.run(_build_upsert_output("hours", changes, hourly, keys, aggregate_hourly))


def read_hourly_metrics(hourly: Table) -> DataFrame:
    """Return dashboard metrics, including average speed, from the table written by ``track_hours``."""
    return hourly.read_or_empty(HOURLY_TOTALS_SCHEMA).selectExpr(
        "truck_id",
        "hour_start",
        "readings",
        "speeding",
        "try_divide(speed_sum, speeds) AS avg_speed",
        "distance_covered",
        "fuel_consumed",
    )


def apply_corrections(
    updates: DataFrame,
    stored: DataFrame,
    history: Table,
    rejected: Table,
    runner: StreamRunner,
) -> None:
    """Merge a stream of updates, in any order, into ``history``, which is initialized from ``stored`` if absent.

    Each row stores the last ``update_id`` applied to it, so duplicate or stale updates have no
    effect. A table partitioned by day is read and rewritten only for the days that a batch touches.
    """
    if not history.exists():
        history.replace(stored.withColumn("update_id", lit(None).cast("bigint")))
    max_id = get_max_id(history.read())

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        nonlocal max_id
        if history.holds(batch_id):
            return
        rejected.append_missing(get_rejected_updates(batch_df), ["update_id"])
        # The filter enables data skipping: only files with ids assigned since the last check are scanned.
        max_id = max(
            max_id, get_max_id(history.read().filter(col("reading_id") > max_id))
        )
        merged = merge_updates(history.read_near(batch_df), batch_df, max_id)
        history.upsert(
            merged.filter("change_type <> 'kept'").drop("change_type"),
            ["reading_id"],
            batch_id,
        )

    runner.run(to_handler("corrections", updates, merge_batch))


def read_corrected_readings(history: Table) -> DataFrame:
    """Return one row per truck and timestamp changed by ``apply_corrections``, with its stored row count."""
    corrected = history.read().filter(all_not_null("update_id"))
    return corrected.groupBy(*READING_KEY, "update_id", *MEASURE_FIELDS).agg(
        count("*").alias("stored_rows")
    )


def _build_upsert_output(
    name: str,
    changes: DataFrame,
    table: Table,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamOutput:
    """Build an output that upserts each batch into ``table``. ``aggregate`` reduces new and stored rows to one per key."""

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.exists():
            batch_df = aggregate(
                batch_df.unionByName(
                    table.read_near(batch_df).join(batch_df, list(keys), "left_semi")
                )
            )
        table.upsert(batch_df, keys, batch_id)

    return to_handler(name, changes, upsert_batch, condense=aggregate)

"""Streaming time-window aggregations: window averages, trip sessions and silence alerts.

Each query emits a group once, when the watermark finalises it, and then evicts its state. For a stopped
job, the readers also include the open groups in its checkpoint. State is not flushed, so the job can resume.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haulmetry.analytics.dashboards import averages_from_totals, measure_totals
from haulmetry.functions.driving import TRIP_PAUSE_SECONDS
from haulmetry.functions.times import DAY, MINUTE
from haulmetry.operators.truck_messages import with_finite_measures
from haulmetry.sources.formats import PARQUET
from haulmetry.sources.tables import Table
from haulmetry.streaming.lateness import (
    ARRIVAL_WATERMARK_DELAY,
    EVENT_WATERMARK_DELAY,
    split_on_time_messages,
)
from haulmetry.streaming.outputs import to_files
from haulmetry.streaming.runner import StreamRunner

WINDOW_AVERAGES_SCHEMA = "truck_id bigint, window_start timestamp, readings bigint, avg_distance double, avg_speed double, avg_fuel double"
TRIPS_SCHEMA = "truck_id bigint, start_ts timestamp, end_ts timestamp, readings bigint, avg_speed double, max_speed double"
SILENCE_ALERTS_SCHEMA = "truck_id bigint, last_seen timestamp, alert_ts timestamp"

# Session window state also stores the grouping key columns in its value row.
_SESSION_KEY = {"truck_id": "truck_id", "session_window": "session_window"}


def average_windows(
    messages: DataFrame,
    folder: str,
    runner: StreamRunner,
    length: int = 5 * MINUTE,
    slide: int | None = None,
) -> None:
    """Write the message count and the averages of finite measures per truck and time window.

    Windows last ``length`` seconds and start every ``slide`` seconds; the default is tumbling windows.
    """
    runner.pin("windows", (length, slide or length))
    runner.pin_values("averages", measure_totals())
    window = F.window("event_ts", f"{length} seconds", f"{slide or length} seconds")
    readings, side_output = split_on_time_messages(messages, f"{folder}/aside")
    averages = _select_window_averages(
        _aggregate_per_truck(readings, window, measure_totals())
    )
    runner.run(to_files("averages", averages, f"{folder}/averages"), side_output)


def read_window_averages(folder: str, runner: StreamRunner) -> DataFrame:
    """Return the windows written by ``average_windows`` plus the open windows in its checkpoint."""
    written = PARQUET.read(runner.spark, f"{folder}/averages", WINDOW_AVERAGES_SCHEMA)
    open_windows = runner.open_groups(
        "averages", _get_aggregate_function_names(measure_totals())
    )
    return (
        written
        if open_windows is None
        else written.union(_select_window_averages(open_windows.select("key.*", "*")))
    )


def summarise_live_trips(
    messages: DataFrame,
    folder: str,
    runner: StreamRunner,
    pause: int = TRIP_PAUSE_SECONDS,
) -> None:
    """Write a summary of each trip once its truck has paused for more than ``pause`` seconds."""
    runner.pin_values("trips", _SESSION_KEY | _trip_aggregates())
    session_window = F.session_window("event_ts", f"{pause} seconds")
    readings, side_output = split_on_time_messages(messages, f"{folder}/aside")
    trips = _select_trip_summaries(
        _aggregate_per_truck(readings, session_window, _trip_aggregates())
    )
    runner.run(to_files("trips", trips, f"{folder}/trips"), side_output)


def read_live_trips(folder: str, runner: StreamRunner) -> DataFrame:
    """Return the trips written by ``summarise_live_trips`` plus the in-progress trips in its checkpoint."""
    written = PARQUET.read(runner.spark, f"{folder}/trips", TRIPS_SCHEMA)
    open_sessions = runner.open_groups(
        "trips", _SESSION_KEY | _get_aggregate_function_names(_trip_aggregates())
    )
    return (
        written
        if open_sessions is None
        else written.union(_select_trip_summaries(open_sessions))
    )


def alert_on_silence(
    messages: DataFrame, folder: str, runner: StreamRunner, silence: int = DAY
) -> None:
    """Write an alert once the topic's broker time is more than ``silence`` seconds past a truck's last message.

    The alert fires when a session window closes, so it needs no further message from that truck.
    Messages with a null key raise no alert but still advance the watermark.
    """
    runner.pin_values("silences", _SESSION_KEY | _silence_aggregates())
    sessions = (
        messages.select("truck_id", "broker_ts")
        .withWatermark("broker_ts", ARRIVAL_WATERMARK_DELAY)
        .groupBy("truck_id", F.session_window("broker_ts", f"{silence} seconds"))
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in _silence_aggregates().items())
        )
    )
    runner.run(
        to_files("silences", _select_silence_alerts(sessions), f"{folder}/silences")
    )


def read_silence_alerts(folder: str, runner: StreamRunner) -> DataFrame:
    """Return the alerts written by ``alert_on_silence`` plus those due but still within the watermark delay."""
    written = PARQUET.read(runner.spark, f"{folder}/silences", SILENCE_ALERTS_SCHEMA)
    open_sessions = runner.open_groups(
        "silences", _SESSION_KEY | _get_aggregate_function_names(_silence_aggregates())
    )
    if open_sessions is None:
        return written
    max_broker_ts = open_sessions.agg(F.max("last_seen")).scalar()
    return written.union(
        _select_silence_alerts(
            open_sessions.filter(col("session_window.end") < max_broker_ts)
        )
    )


OUTPUT_READERS = {
    "window-averages": read_window_averages,
    "live-trips": read_live_trips,
    "silence-alerts": read_silence_alerts,
}


def export_with_open_groups(
    job: str, folder: str, checkpoint: StreamRunner, table: Table
) -> None:
    """Overwrite ``table`` with a window job's output plus the windows, trips or alerts still in its state store."""
    table.replace(OUTPUT_READERS[job](folder, checkpoint))


def _get_aggregate_function_names(totals: dict[str, Column]) -> dict[str, str]:
    """Map each aggregate's alias to the name of its aggregate function."""
    return {
        name: re.search(r"(\w+)\(", str(agg_expr))[1]
        for name, agg_expr in totals.items()
    }


def _silence_aggregates() -> dict[str, Column]:
    return {"last_seen": F.max("broker_ts"), "keyed": count("truck_id")}


def _aggregate_per_truck(
    readings: DataFrame, window: Column, totals: dict[str, Column]
) -> DataFrame:
    watermarked = with_finite_measures(readings).withWatermark(
        "event_ts", EVENT_WATERMARK_DELAY
    )
    return watermarked.groupBy("truck_id", window).agg(
        *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )


def _trip_aggregates() -> dict[str, Column]:
    return {
        "start_ts": F.min("event_ts"),
        "end_ts": F.max("event_ts"),
        "readings": count("*"),
        "speed_sum": F.sum("engine_speed"),
        "speeds": count("engine_speed"),
        "max_speed": F.max("engine_speed"),
    }


def _select_window_averages(totals: DataFrame) -> DataFrame:
    return totals.select(
        "truck_id",
        col("window.start").alias("window_start"),
        "readings",
        *averages_from_totals(),
    )


def _select_trip_summaries(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "truck_id",
        "start_ts",
        "end_ts",
        "readings",
        "try_divide(speed_sum, speeds) AS avg_speed",
        "max_speed",
    )


def _select_silence_alerts(sessions: DataFrame) -> DataFrame:
    return sessions.filter("keyed > 0").selectExpr(
        "truck_id", "last_seen", "session_window.end AS alert_ts"
    )

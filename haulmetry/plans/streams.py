"""Queries that run a streaming job over the dataset's tables and return its final output.

Jobs that do not depend on arrival order read the tables directly. Order-dependent jobs consume an ordered
replay, during which they stop and resume from their checkpoint.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulmetry.plans.workspace import Workspace
from haulmetry.sources.dataset import load, load_stream
from haulmetry.sources.replay import replay
from haulmetry.sources.tables import Partitioning
from haulmetry.streaming import backlog, joins, loads, merges, truck_etl, windows
from haulmetry.streaming.dashboard_chain import run_dashboard_chain
from haulmetry.streaming.monitoring import monitor_topic


def truck_stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the truck stream into five CSV folders and one table, then read back all six outputs."""
    workspace = Workspace(spark)
    table = workspace.table("table")
    truck_etl.run_truck_etl(
        load_stream(spark, data_dir, "truck_messages"),
        workspace.folder,
        table,
        workspace.runner(),
    )
    return truck_etl.read_etl_outputs(workspace.folder, table)


def steps_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings from driving steps to a topic, then consume it to maintain an hourly metrics table."""
    workspace = Workspace(spark)
    steps = load(spark, data_dir, "trip_steps")
    topic = workspace.topic("truck-readings")
    history = workspace.copy("history", load(spark, data_dir, "truck_history"))
    hourly = workspace.table("hourly", Partitioning.by_day("hour_start"))
    run_dashboard_chain(
        steps, topic, history, workspace.table("outbox"), hourly, workspace.runner()
    )
    return merges.read_hourly_metrics(hourly)


def phone_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the phone topic into a typed table of sensor values."""
    workspace = Workspace(spark)
    messages = load_stream(spark, data_dir, "phone_messages")
    table = workspace.table("sensors")
    loads.load_phone_messages(
        messages, table, workspace.table("quarantine"), workspace.runner()
    )
    return table.read()


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the truck stream, dropping messages repeated by producer retries."""
    workspace = Workspace(spark)
    loads.drop_retries(
        load_stream(spark, data_dir, "truck_messages"),
        workspace.table("readings"),
        workspace.runner(),
    )
    return workspace.table("readings").read()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each truck's latest reading."""
    workspace = Workspace(spark)
    merges.track_status(
        load_stream(spark, data_dir, "truck_messages"),
        workspace.table("status"),
        workspace.runner(),
    )
    return merges.read_status(workspace.table("status"))


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of corrections into a copy of the history table."""
    workspace = Workspace(spark)
    updates = load_stream(spark, data_dir, "reading_updates")
    initial_history = load(spark, data_dir, "truck_history")
    history = workspace.table("history", Partitioning.by_day("reading_ts"))
    merges.apply_corrections(
        updates,
        initial_history,
        history,
        workspace.table("rejected"),
        workspace.runner(),
    )
    return merges.read_corrected_readings(history)


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streaming readings whose speed exceeds a high percentile of their truck's historical speeds."""
    workspace = Workspace(spark)
    messages = load_stream(spark, data_dir, "truck_messages")
    history = load(spark, data_dir, "truck_history")
    joins.alert_above_baseline(
        messages,
        history,
        workspace.table("baselines"),
        workspace.table("alerts"),
        workspace.runner(),
    )
    return workspace.table("alerts").read_or_empty(joins.BASELINE_ALERTS_SCHEMA)


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three streaming queries concurrently and aggregate their micro-batch progress metrics."""
    workspace = Workspace(spark)
    return monitor_topic(
        load_stream(spark, data_dir, "truck_messages"),
        workspace.folder,
        workspace.runner(),
    )


def stream_backlog_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole truck topic in about five micro-batches and report the remaining backlog after each."""
    workspace = Workspace(spark)
    messages = load(spark, data_dir, "truck_messages")
    table = workspace.table("table")
    positions = workspace.table("positions")
    batch_limit = max(math.ceil(messages.count() / 5), 1000)
    backlog.catch_up(messages, table, positions, workspace.runner(), batch_limit)
    report = backlog.report_catch_up(table, positions)
    return report.select(
        *report.columns[:-1],
        lit(batch_limit).cast("long").alias("batch_limit"),
        "waiting",
    )


def stream_trip_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each truck's distance, fuel and tank level as state across micro-batches and restarts."""
    workspace = Workspace(spark)
    readings = workspace.table("readings")
    job = partial(
        merges.track_trips,
        readings=readings,
        totals=workspace.table("totals"),
        runner=workspace.runner(),
    )
    replay(job, load(spark, data_dir, "trip_steps"), order="step_id")
    return readings.read_or_empty(merges.TRIP_STATE_SCHEMA)


def stream_speeding_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speeding self-join on the stream with bounded state."""
    workspace = Workspace(spark)
    job = partial(
        joins.pair_speeding, folder=workspace.folder, runner=workspace.runner()
    )
    replay(job, load(spark, data_dir, "truck_messages"))
    return joins.read_speeding_pairs(spark, workspace.folder)


def stream_jolt_while_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the truck and phone streams to detect phone jolts that occur while the truck is speeding."""
    workspace = Workspace(spark)
    job = partial(joins.pair_jolts, folder=workspace.folder, runner=workspace.runner())
    replay(
        job,
        load(spark, data_dir, "truck_messages"),
        load(spark, data_dir, "phone_messages"),
    )
    return joins.read_jolt_pairs(spark, workspace.folder)


def stream_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each truck's averages over five-minute windows of the stream."""
    workspace = Workspace(spark)
    job = partial(
        windows.average_windows, folder=workspace.folder, runner=workspace.runner()
    )
    replay(job, load(spark, data_dir, "truck_messages"))
    return windows.read_window_averages(workspace.folder, workspace.runner())


def stream_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trip in the truck stream."""
    workspace = Workspace(spark)
    job = partial(
        windows.summarise_live_trips, folder=workspace.folder, runner=workspace.runner()
    )
    replay(job, load(spark, data_dir, "truck_messages"))
    return windows.read_live_trips(workspace.folder, workspace.runner())


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a truck sends no messages for a day."""
    workspace = Workspace(spark)
    job = partial(
        windows.alert_on_silence, folder=workspace.folder, runner=workspace.runner()
    )
    replay(job, load(spark, data_dir, "truck_messages").select("truck_id", "broker_ts"))
    return windows.read_silence_alerts(workspace.folder, workspace.runner())

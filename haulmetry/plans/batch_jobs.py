"""Queries that run a batch job over the dataset and return its output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulmetry.analytics import dashboards, statistics
from haulmetry.jobs import (
    history_upkeep,
    phone_ingest,
    retention,
    truck_ingest,
    validation,
)
from haulmetry.plans.workspace import Workspace
from haulmetry.schemas import LOG_POSITION
from haulmetry.sources.dataset import load, table_path
from haulmetry.sources.tables import Partitioning

RETENTION_CUTOFFS = (
    datetime(2024, 2, 23),
    datetime(2024, 2, 26),
    datetime(2024, 2, 26),
)


def truck_reading_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert driving steps to readings that resume from the stored counters, then publish and store them."""
    workspace = Workspace(spark)
    history = workspace.copy("history", load(spark, data_dir, "truck_history"))
    outbox = workspace.table("outbox")
    truck_ingest.ingest_steps(
        load(spark, data_dir, "trip_steps"),
        workspace.topic("truck-readings"),
        history,
        outbox,
    )
    return truck_ingest.read_ingested_readings(outbox)


def phone_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sensor values from the captured dumps and publish each non-empty record."""
    topic = Workspace(spark).topic("phone-sensors")
    phone_ingest.ingest_dumps(load(spark, data_dir, "sensor_dumps"), topic)
    return phone_ingest.read_published_records(topic)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and new readings into the history table."""
    workspace = Workspace(spark)
    history = load(spark, data_dir, "truck_history")
    updates = load(spark, data_dir, "reading_updates")
    history_upkeep.upsert_history(
        history, updates, workspace.table("merged"), workspace.table("rejected")
    )
    return workspace.table("merged").read()


def history_backfill_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill readings that are in the topic but missing from the history table."""
    history = Workspace(spark).copy("history", load(spark, data_dir, "truck_history"))
    return history_upkeep.backfill_history(
        load(spark, data_dir, "truck_messages"), history
    )


def history_replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored readings, keyed by truck, to repopulate a topic."""
    topic = Workspace(spark).topic("truck-readings")
    history_upkeep.republish_history(load(spark, data_dir, "truck_history"), topic)
    return history_upkeep.read_republished_readings(topic)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split truck messages into clean readings and a quarantine table that records each rejection reason."""
    workspace = Workspace(spark)
    clean = workspace.table("clean")
    quarantine = workspace.table("quarantine")
    validation.split_messages(
        load(spark, data_dir, "truck_messages"), clean, quarantine
    )
    return validation.read_clean_and_quarantine(clean, quarantine, "ok").select(
        *LOG_POSITION, "truck_id", "event_ts", "status"
    )


def orientation_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load uploaded orientation recordings, quarantining invalid samples."""
    workspace = Workspace(spark)
    samples = workspace.table("orientation")
    quarantine = workspace.table("quarantine")
    validation.load_orientation(
        spark.read.parquet(table_path(data_dir, "orientation_log")), samples, quarantine
    )
    return validation.read_clean_and_quarantine(samples, quarantine, "loaded")


def distance_correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of each step's cumulative distance and duration, with their correlation per truck."""
    correlations = statistics.distance_correlations(load(spark, data_dir, "trip_steps"))
    return Workspace(spark).copy("distance_correlation", correlations).read()


def speed_correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of each step's speed and duration, with their correlation per truck."""
    correlations = statistics.speed_correlations(load(spark, data_dir, "trip_steps"))
    return Workspace(spark).copy("speed_correlation", correlations).read()


def dashboard_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write speed rollups by minute, hour and day, per truck and fleet-wide."""
    rollups = dashboards.rollup_speeds(load(spark, data_dir, "truck_history"))
    return (
        Workspace(spark)
        .copy("rollups", rollups, Partitioning.by_column("grain"))
        .read()
    )


def dashboard_refresh_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the hourly dashboard table, recomputing only the hours affected by corrections."""
    workspace = Workspace(spark)
    history = workspace.copy("history", load(spark, data_dir, "truck_history"))
    hourly = workspace.table("hourly", Partitioning.by_day("hour_start"))
    return history_upkeep.refresh_hours(
        history, load(spark, data_dir, "reading_updates"), hourly
    )


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old readings in three runs (the last repeats a cutoff) and return each reading with its location."""
    workspace = Workspace(spark)
    daily_partitioning = Partitioning.by_day("reading_ts")
    live = workspace.copy(
        "live", load(spark, data_dir, "truck_history"), daily_partitioning
    )
    archive = workspace.table("archive", daily_partitioning)
    for cutoff in RETENTION_CUTOFFS:
        retention.archive_old_readings(live, archive, cutoff)
    return retention.read_live_and_archive(live, archive)

"""Truck ingestion job: convert driving steps into readings, then publish and store them.

The topic and the history table cannot be written in one transaction, so the job uses the outbox pattern:
each run commits its readings and their ids to an outbox table, then delivers them to both sinks.
An interrupted run is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulmetry.functions.columns import all_not_null
from haulmetry.functions.driving import TANK_LITRES
from haulmetry.functions.times import SECOND, floor_time, format_utc_timestamp
from haulmetry.operators.history import HISTORY_COLUMNS
from haulmetry.operators.metrics import round_measures
from haulmetry.operators.ranks import get_max_id, with_sequential_ids
from haulmetry.operators.steps import resume_trips, clean_steps
from haulmetry.operators.truck_messages import encode_readings
from haulmetry.schemas import MEASURE_FIELDS, TRUCK_HISTORY_SCHEMA
from haulmetry.sources.tables import BatchId, FolderTable, Table
from haulmetry.sources.topics import Topic


def ingest_steps(
    steps: DataFrame,
    topic: Topic,
    history: Table,
    outbox: FolderTable,
    tank: float = TANK_LITRES,
) -> None:
    """Publish and store a reading for each unprocessed step, until its truck's tank is empty.

    Running totals resume from the truck's last stored reading, and every run starts with a full tank.
    Steps after the tank is empty are marked as processed but produce no readings.
    """
    writer_id = f"ingest {outbox.path}"
    new_steps = clean_steps(steps)
    last_run_no = outbox.last_batch(writer_id)
    if last_run_no is not None:
        _publish_run(
            outbox, BatchId(writer_id, last_run_no), topic, history, resumed=True
        )
        new_steps = new_steps.join(outbox.read(), "step_id", "left_anti")
        if new_steps.isEmpty():
            return

    batch_id = BatchId(writer_id, (last_run_no or 0) + 1)
    stored = history.read_or_empty(TRUCK_HISTORY_SCHEMA)
    running_totals = round_measures(resume_trips(steps, stored, new_steps, tank))
    candidates = running_totals.selectExpr(
        "step_id",
        "truck_id",
        "step_ts",
        *MEASURE_FIELDS,
        "fuel_remaining > 0 AS fuelled",
    )
    outbox_rows = with_sequential_ids(
        candidates,
        "reading_id",
        ["step_id"],
        after=get_max_id(stored),
        only=col("fuelled"),
    )
    outbox.append(
        outbox_rows.drop("fuelled").withColumn("run_no", lit(batch_id.number)), batch_id
    )
    _publish_run(outbox, batch_id, topic, history, resumed=False)


def read_ingested_readings(outbox: Table) -> DataFrame:
    """Return all readings produced by the job, with their step ids and timestamps formatted as published."""
    readings = outbox.read().filter(all_not_null("reading_id"))
    return readings.select(
        "step_id",
        "reading_id",
        "truck_id",
        format_utc_timestamp("step_ts").alias("ts_text"),
        *MEASURE_FIELDS,
    )


def _publish_run(
    outbox: Table, batch_id: BatchId, topic: Topic, history: Table, resumed: bool
) -> None:
    """Write one run's readings to both sinks. The table is written last, so its commit implies both writes succeeded."""
    if history.holds(batch_id):
        return
    readings = outbox.read().filter(
        all_not_null("reading_id") & (col("run_no") == batch_id.number)
    )
    topic.publish(encode_readings(readings, time="step_ts"), batch_id, resumed)
    history.append(
        readings.withColumn("reading_ts", floor_time("step_ts", SECOND)).select(
            *HISTORY_COLUMNS
        ),
        batch_id,
    )

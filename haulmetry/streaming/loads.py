"""Streaming jobs that load a topic's messages into a table or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit

from haulmetry.functions.columns import all_not_null
from haulmetry.operators.metrics import scale_speed
from haulmetry.operators.phone_messages import decode_sensor_values, has_sensor_value
from haulmetry.operators.truck_messages import (
    decode_readings,
    decode_with_event_time,
    with_finite_measures,
)
from haulmetry.schemas import (
    LOG_POSITION,
    MEASURES_SCHEMA,
    MEASURE_FIELDS,
    SCALED_READINGS_SCHEMA,
    SENSOR_FIELDS,
)
from haulmetry.sources.formats import CSV
from haulmetry.sources.tables import BatchId, Table
from haulmetry.streaming.outputs import to_files, to_handler, to_table
from haulmetry.streaming.runner import StreamRunner

STORED_MESSAGES_SCHEMA = f"log_partition bigint, log_offset bigint, truck_id bigint, ts_text string, {MEASURES_SCHEMA}"
CSV_EXPORT_SCHEMA = (
    f"log_partition bigint, log_offset bigint, {SCALED_READINGS_SCHEMA}, run_no int"
)


def append_readings(messages: DataFrame, table: Table, runner: StreamRunner) -> None:
    """Append one row per truck message to ``table``, exactly once; non-finite measures are stored as null."""
    readings = with_finite_measures(decode_readings(messages)).select(
        *LOG_POSITION, "truck_id", "ts_text", *MEASURE_FIELDS
    )
    runner.run(to_table("readings", readings, table))


def export_csv(
    messages: DataFrame, folder: str, runner: StreamRunner, writers: int | None = None
) -> None:
    """Append one CSV row per truck message to ``folder``, tagged with the number of the run that wrote it."""
    runs_dir = runner.checkpoint / "runs"
    run_no = len(runs_dir.names()) + 1
    (runs_dir / str(run_no)).make_folder()
    readings = scale_speed(
        decode_readings(messages).select(*LOG_POSITION, "ts_text", *MEASURE_FIELDS)
    )
    runner.run(
        to_files(
            "export", readings.withColumn("run_no", lit(run_no)), folder, CSV, writers
        )
    )


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the batches committed by ``export_csv``."""
    return CSV.read(spark, folder, CSV_EXPORT_SCHEMA)


def load_phone_messages(
    messages: DataFrame, table: Table, quarantine: Table, runner: StreamRunner
) -> None:
    """Append each phone message's sensor values to ``table``, or its raw payload to ``quarantine`` if it has none."""
    metadata_cols = [*LOG_POSITION, "broker_ts", "device_id", "truck_id"]
    decoded = decode_sensor_values(messages).withColumn("usable", has_sensor_value())

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(
            batch_df.filter("usable").select(*metadata_cols, *SENSOR_FIELDS), batch_id
        )
        quarantine.append(
            batch_df.filter("NOT usable").select(*metadata_cols, "payload"), batch_id
        )

    runner.run(
        to_handler(
            "sensors",
            decoded.withColumn("payload", expr("if(usable, NULL, payload)")),
            route_batch,
        )
    )


def drop_retries(messages: DataFrame, table: Table, runner: StreamRunner) -> None:
    """Append deduplicated readings to ``table``, no matter how far apart the duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate, sending a retry storm to a single task. An aggregation
    combines duplicates before the shuffle. It tracks the first and last batch of each reading, and a reading
    is new when the two are equal.
    """
    readings = decode_with_event_time(messages).filter(
        all_not_null("truck_id", "event_ts")
    )
    deduplicated = (
        readings.withColumn("batch_ts", current_timestamp())
        .groupBy("truck_id", "event_ts", *MEASURE_FIELDS)
        .agg(expr("min(batch_ts) = max(batch_ts) AS is_new"))
    )
    runner.run(
        to_table(
            "distinct",
            deduplicated.filter("is_new").drop("is_new"),
            table,
            mode="update",
        )
    )

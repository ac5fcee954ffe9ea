"""Run three concurrent streaming queries on the truck topic and report their metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from haulmetry.operators.metrics import filter_speeding
from haulmetry.operators.truck_messages import decode_readings
from haulmetry.schemas import LOG_POSITION, MEASURE_FIELDS
from haulmetry.sources.formats import PARQUET
from haulmetry.sources.tables import FolderTable
from haulmetry.streaming.outputs import to_files, to_handler
from haulmetry.streaming.runner import StreamRunner


def monitor_topic(messages: DataFrame, folder: str, runner: StreamRunner) -> DataFrame:
    """Stream all readings, speeding readings and per-truck message counts into ``folder``.

    Once the queries terminate, return each query's progress totals and result row count.
    """
    readings = decode_readings(messages).select(
        *LOG_POSITION, "truck_id", "ts_text", *MEASURE_FIELDS
    )
    streams = {"readings": readings, "speeding": filter_speeding(readings)}
    # Drop null keys after aggregating; a filter pushed down to the scan could exclude them from the input metrics.
    counts = (
        messages.groupBy("truck_id")
        .agg(count("truck_id").alias("messages"))
        .filter("messages > 0")
    )
    counts_table = FolderTable(runner.spark, f"{folder}/truck_counts")
    runner.run(
        *(to_files(name, df, f"{folder}/{name}") for name, df in streams.items()),
        to_handler(
            "truck_counts",
            counts,
            lambda df, batch_id: counts_table.upsert(df, ["truck_id"], batch_id),
            "update",
        ),
    )

    results = {
        name: PARQUET.read(runner.spark, f"{folder}/{name}", readings.schema)
        for name in streams
    }
    results["truck_counts"] = counts_table.read_or_empty(counts.schema)
    row_counts = (
        df.selectExpr(f"'{name}' AS stream_name", "count(*) AS result_rows")
        for name, df in results.items()
    )
    return (
        reduce(DataFrame.union, row_counts)
        .join(runner.progress.totals(), "stream_name", "left")
        .fillna(0)
        .select(
            "stream_name",
            "input_rows",
            "result_rows",
            "state_rows",
            "batches",
            "rows_per_second",
        )
    )

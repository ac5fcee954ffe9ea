"""Main ETL job: decode the truck stream and write it to five CSV directories and one table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulmetry.operators.metrics import (
    combine_metrics,
    with_distance_speed_ratio,
    scale_speed,
)
from haulmetry.operators.speeding_join import STREAM_SALT_BUCKETS, join_speeding
from haulmetry.operators.truck_messages import decode_readings, with_finite_measures
from haulmetry.schemas import LOG_POSITION, MEASURE_FIELDS, SchemaMismatchError
from haulmetry.session import run_in_parallel
from haulmetry.sources.formats import CSV
from haulmetry.sources.tables import BatchId, FolderTable, Table
from haulmetry.streaming.archive import ReadingArchive
from haulmetry.streaming.loads import STORED_MESSAGES_SCHEMA
from haulmetry.streaming.outputs import to_handler
from haulmetry.streaming.runner import StreamRunner

# CSV output directories and their columns, in file order.
CSV_OUTPUTS = {
    "full": ("ts_text", *MEASURE_FIELDS, "speed_doubled"),
    "speed": ("speed_doubled",),
    "ratio": ("distance_engine_ratio",),
    "combined": ("speed_doubled", "distance_engine_ratio"),
    "joined": ("ts_text", "distance_covered", "engine_speed"),
}

JOIN_KEY = ("truck_id", "ts_text")


def build_export_views(
    readings: DataFrame,
    lanes: int = STREAM_SALT_BUCKETS,
    previous_readings: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build each CSV output from decoded batch or streaming readings; with ``previous_readings``, only the new rows.

    ``joined`` matches readings on their exact timestamp string however far apart they arrive, so its streaming
    state is unbounded. See ``streaming.joins.pair_speeding`` for a variant that evicts old state.
    """
    pairs = join_speeding(readings, JOIN_KEY, lanes=lanes, earlier=previous_readings)
    views = {
        "full": scale_speed(readings),
        "speed": scale_speed(readings),
        "ratio": with_distance_speed_ratio(readings),
        "combined": combine_metrics(readings),
        "joined": pairs.withColumn("engine_speed", col("other_engine_speed")),
    }
    return {name: views[name].select(*columns) for name, columns in CSV_OUTPUTS.items()}


def run_truck_etl(
    messages: DataFrame,
    folder: str,
    table: Table,
    runner: StreamRunner,
    writers: int | None = None,
    lanes: int = STREAM_SALT_BUCKETS,
) -> None:
    """Write the five CSV outputs under ``folder`` and append the decoded readings to ``table``.

    Streaming queries do not share computation, so a single query stages each decoded batch, writes all six outputs
    and drops the staged data. The join looks up previous readings in an archive stored with the checkpoint. ``writers``
    caps the write tasks per CSV batch to limit small files; ``lanes`` is the number of salt buckets per hot join key.
    """
    if (runner.checkpoint / "queries/joined").exists():
        raise SchemaMismatchError(
            f"{runner.checkpoint} holds its earlier readings as join state, not as an archive"
        )
    runner.pin("lanes", lanes)
    export_tables = {
        name: _get_export_table(runner.spark, folder, name) for name in CSV_OUTPUTS
    }
    archive = ReadingArchive(runner.checkpoint / "readings", JOIN_KEY)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        views = build_export_views(batch_df, lanes, archive.earlier(batch_df, batch_id))
        writes = [
            (export_tables[name], view.repartition(writers) if writers else view)
            for name, view in views.items()
        ]
        writes += [(archive, batch_df), (table, with_finite_measures(batch_df))]
        run_in_parallel(
            batch_df.sparkSession, lambda sink, df: sink.append(df, batch_id), writes
        )

    readings = decode_readings(messages).select(
        *LOG_POSITION, "truck_id", "ts_text", *MEASURE_FIELDS
    )
    runner.run(
        to_handler("exports", readings, write_batch)._replace(
            parts=(*export_tables, "table")
        )
    )


def read_etl_outputs(folder: str, table: Table) -> DataFrame:
    """Union all six outputs, identified by a ``sink`` column. Missing columns and empty strings become null."""
    outputs = {}
    for name, columns in CSV_OUTPUTS.items():
        schema = ", ".join(
            f"{column} {'string' if column == 'ts_text' else 'double'}"
            for column in columns
        )
        outputs[name] = _get_export_table(table.spark, folder, name).read_or_empty(
            schema
        )
    outputs["table"] = table.read_or_empty(STORED_MESSAGES_SCHEMA).selectExpr(
        "nullif(ts_text, '') AS ts_text", *MEASURE_FIELDS
    )
    tagged_outputs = (
        df.select(lit(name).alias("sink"), "*") for name, df in outputs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_outputs
    )


def _get_export_table(spark: SparkSession, folder: str, name: str) -> FolderTable:
    return FolderTable(spark, f"{folder}/{name}", file_format=CSV)

"""File exports partitioned by day: incremental history snapshots and CSV compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    pmod,
    xxhash64,
)

from haulmetry.functions.times import day_label, parse_utc_timestamp
from haulmetry.operators.ranks import get_max_id
from haulmetry.schemas import SCALED_READINGS_SCHEMA
from haulmetry.sources.formats import BOUNDED_PARQUET, CSV, EXPORT_ROWS_PER_FILE
from haulmetry.sources.scratch import materialize
from haulmetry.sources.tables import BatchId, FolderTable, Partitioning

_SNAPSHOT_WRITER = "copied up to reading_id"


def export_snapshot(history: DataFrame, folder: str) -> FolderTable:
    """Incrementally export readings to ``folder`` as size-limited files partitioned by day.

    Only ids above the high-water mark are exported, and the new mark is committed together with the files.
    Late readings add files to their day's partition.
    """
    partitioning = Partitioning.by_day("reading_ts", "reading_day")
    snapshot = FolderTable(history.sparkSession, folder, partitioning, BOUNDED_PARQUET)
    last_exported_id = snapshot.last_batch(_SNAPSHOT_WRITER)
    max_id = get_max_id(history)
    # The upper bound excludes rows inserted during the export; the next run picks them up.
    new_readings = history.filter(col("reading_id") <= max_id)
    if last_exported_id is not None:
        new_readings = new_readings.filter(col("reading_id") > last_exported_id)
    snapshot.append(
        new_readings, None if history.isEmpty() else BatchId(_SNAPSHOT_WRITER, max_id)
    )
    return snapshot


def summarise_snapshot(snapshot: FolderTable) -> DataFrame:
    """Return the reading, truck and file counts, id range and maximum speed for each day of a snapshot."""
    return (
        snapshot.read()
        .withColumn("file", input_file_name())
        .groupBy(day_label("reading_ts").alias("reading_day"))
        .agg(
            count("*").alias("readings"),
            count_distinct("truck_id").alias("trucks"),
            F.min("reading_id").alias("first_id"),
            F.max("reading_id").alias("last_id"),
            F.max("engine_speed").alias("max_speed"),
            count_distinct("file").alias("files"),
        )
    )


def compact_csv(
    spark: SparkSession, source: str, target: str, schema: str = SCALED_READINGS_SCHEMA
) -> FolderTable:
    """Compact small CSV files into a few files per ``ts_text`` date partition, overwriting ``target``.

    Row counts are validated before the new files are committed. The source is not modified.
    """
    source_df = CSV.read(spark, source, schema).withColumn(
        "event_day", day_label(parse_utc_timestamp("ts_text"))
    )
    expected_counts = materialize(source_df.groupBy("event_day").count())

    def validate_row_counts(written_df: DataFrame) -> None:
        count_deltas = expected_counts.union(
            written_df.select("event_day", lit(-1))
        ).groupBy("event_day")
        if (
            not count_deltas.agg(F.sum("count").alias("missing"))
            .filter("missing != 0")
            .isEmpty()
        ):
            raise RuntimeError(f"the compacted rows do not add up to those in {source}")

    # Salt each day with one bucket per full output file. Hash the source path too, so duplicate rows also spread out.
    writers_per_day = expected_counts.selectExpr(
        "event_day", f"count div {EXPORT_ROWS_PER_FILE} AS writers"
    ).filter("writers > 1")
    hashed_df = source_df.withColumn(
        "writer", xxhash64("_metadata.file_path", *source_df.columns)
    )
    salt = pmod("writer", coalesce("writers", lit(1))).alias("writer")
    salted_df = hashed_df.join(writers_per_day, "event_day", "left").select(
        *source_df.columns, salt
    )

    compacted = FolderTable(spark, target, Partitioning.by_column("event_day"), CSV)
    compacted.replace(
        salted_df.repartition("event_day", "writer").drop("writer"), validate_row_counts
    )
    return compacted

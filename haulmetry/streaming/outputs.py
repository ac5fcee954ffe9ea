"""Streaming sinks. Writes are idempotent, so a batch replayed after a failure is stored only once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from haulmetry.sources.formats import PARQUET, FileFormat
from haulmetry.sources.scratch import materialize, scratch_scope
from haulmetry.sources.tables import BatchId, Table

BatchHandler = Callable[[DataFrame, BatchId], None]


class StreamOutput(NamedTuple):
    """A streaming query that has not been started. ``name`` identifies its checkpoint and progress metrics.

    A query that writes to several sinks lists them in ``parts``, and its progress is reported for each one.
    """

    name: str
    writer: DataStreamWriter
    parts: tuple[str, ...] = ()


def to_files(
    name: str,
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    writers: int | None = None,
) -> StreamOutput:
    """Append to a file sink, whose metadata log hides uncommitted batches. ``writers`` limits the files per batch."""
    df = df.repartition(writers) if writers else df
    return StreamOutput(
        name,
        df.writeStream.format(file_format.source).options(
            path=path, **file_format.write_options
        ),
    )


def to_table(
    name: str, df: DataFrame, table: Table, mode: str = "append"
) -> StreamOutput:
    """Append every batch to a table."""

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.holds(batch_id):
            # The batch is already committed, but Spark must still evaluate it to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch_id)

    return _for_each_batch(name, df, append_batch, mode)


def to_handler(
    name: str,
    df: DataFrame,
    handler: BatchHandler,
    mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamOutput:
    """Apply ``condense`` to each batch and pass the materialized result to ``handler``, which may read it repeatedly."""
    return _for_each_batch(
        name,
        df,
        lambda batch_df, batch_id: handler(materialize(condense(batch_df)), batch_id),
        mode,
    )


def to_console(
    name: str, df: DataFrame, table: Table | None = None, num_rows: int = 20
) -> StreamOutput:
    """Print the first ``num_rows`` rows of every batch untruncated, and append the full batch to ``table`` if given.

    Spark's console sink would collect each entire batch to the driver just to print the first few rows.
    """

    def show_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table is not None:
            table.append(batch_df, batch_id)
        batch_df.show(num_rows, truncate=False)

    return to_handler(name, df, show_batch)


def _for_each_batch(
    name: str, df: DataFrame, handler: BatchHandler, mode: str
) -> StreamOutput:
    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # The query id is stored in the checkpoint: it survives restarts, and changes when batch numbers reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, BatchId(f"{name} {query_id}", batch_no))

    return StreamOutput(
        name, df.writeStream.outputMode(mode).foreachBatch(process_batch)
    )

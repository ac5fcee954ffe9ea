"""Process the truck topic's backlog in bounded batches and report the progress of each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
)

from haulmetry.operators.ranks import with_sequential_ids
from haulmetry.operators.truck_messages import decode_readings, with_finite_measures
from haulmetry.schemas import LOG_POSITION, MEASURE_FIELDS
from haulmetry.sources.replay import ReplayQueue
from haulmetry.sources.scratch import scratch_scope
from haulmetry.sources.tables import BatchId, Table
from haulmetry.sources.topics import MESSAGES_PER_BATCH, KafkaTopic
from haulmetry.streaming.loads import STORED_MESSAGES_SCHEMA
from haulmetry.streaming.outputs import to_handler
from haulmetry.streaming.runner import StreamRunner

VALIDATED_MESSAGES_SCHEMA = f"{STORED_MESSAGES_SCHEMA}, corrupt boolean"
CONSUMED_OFFSETS_SCHEMA = (
    "batch_no bigint, log_partition bigint, last_offset bigint, messages_read bigint"
)


def catch_up(
    topic: KafkaTopic | DataFrame,
    table: Table,
    positions: Table,
    runner: StreamRunner,
    batch_limit: int = MESSAGES_PER_BATCH,
) -> None:
    """Append every message to ``table`` in offset order per partition, at most ``batch_limit`` per batch.

    After each batch, one row per partition seen so far is appended to ``positions``. The Kafka source enforces the
    limit itself. A file-backed topic's files are unordered, so its unread messages are first sorted into batches and
    staged alongside the checkpoint; the job returns once they have been processed.
    """
    if batch_limit < 1:
        raise ValueError("a batch must hold at least one message")
    if isinstance(topic, KafkaTopic):
        _ingest_messages(
            topic.limited_to(batch_limit).read(streaming=True), table, positions, runner
        )
        return

    queue = ReplayQueue(runner.checkpoint / "backlog", topic.schema)

    def drain_queue() -> None:
        while not runner.is_stopping() and (pending := queue.waiting()):
            queue.release(pending[0])
            _ingest_messages(queue.stream, table, positions, runner.once())

    if queue.released():
        _ingest_messages(queue.stream, table, positions, runner.once())
    drain_queue()
    if not runner.is_stopping():
        with scratch_scope():
            unread = with_sequential_ids(
                _filter_unread_messages(topic, positions),
                "place",
                ["log_offset", "log_partition"],
                after=-1,
            )
            queue.enqueue(
                unread.withColumn("slice", expr(f"place div {batch_limit}")).drop(
                    "place"
                )
            )
        drain_queue()


def report_catch_up(table: Table, positions: Table) -> DataFrame:
    """Summarize the stored messages per partition; ``waiting`` lists the consumer lag after each batch."""
    partition_stats = (
        table.read_or_empty(VALIDATED_MESSAGES_SCHEMA)
        .groupBy("log_partition")
        .agg(
            count("*").alias("messages"),
            count_if("corrupt").alias("corrupt_messages"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )
    offsets = positions.read_or_empty(CONSUMED_OFFSETS_SCHEMA)
    num_batches = offsets.select("batch_no").distinct().count()
    progress = offsets.groupBy("log_partition").agg(
        sort_array(collect_list("messages_read")).alias("read")
    )
    lag_expr = f"transform(concat(array_repeat(0L, {num_batches} - size(read)), read), done -> messages - done) AS waiting"
    return partition_stats.join(progress, "log_partition").selectExpr(
        *partition_stats.columns, lag_expr
    )


def _ingest_messages(
    messages: DataFrame, table: Table, positions: Table, runner: StreamRunner
) -> None:
    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if batch_df.isEmpty():
            return
        table.append(batch_df, batch_id)
        batch_offsets = batch_df.selectExpr(
            "log_partition", "log_offset AS last_offset", "1L AS messages_read"
        )
        latest_offsets = (
            batch_offsets.unionByName(_get_latest_offsets(positions))
            .groupBy("log_partition")
            .agg(
                F.max("last_offset").alias("last_offset"),
                F.sum("messages_read").alias("messages_read"),
            )
        )
        positions.append(
            latest_offsets.select(
                lit(batch_id.number).cast("long").alias("batch_no"), "*"
            ),
            batch_id,
        )

    columns = *LOG_POSITION, "truck_id", "ts_text", *MEASURE_FIELDS, "corrupt"
    runner.run(
        to_handler(
            "backlog",
            with_finite_measures(decode_readings(messages)).select(*columns),
            write_batch,
        )
    )


def _get_latest_offsets(positions: Table) -> DataFrame:
    by_partition = positions.read_or_empty(CONSUMED_OFFSETS_SCHEMA).groupBy(
        "log_partition"
    )
    return by_partition.agg(
        *(F.max(name).alias(name) for name in ("last_offset", "messages_read"))
    )


def _filter_unread_messages(messages: DataFrame, positions: Table) -> DataFrame:
    # Safe to broadcast: the offsets have one row per topic partition, regardless of message volume.
    joined = messages.join(
        broadcast(_get_latest_offsets(positions)), "log_partition", "left"
    )
    return joined.filter("last_offset IS NULL OR log_offset > last_offset").select(
        *messages.columns
    )

"""Streaming version of the phone job: publish each sensor dump exactly once as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulmetry.operators.phone_messages import (
    encode_sensor_records,
    extract_sensor_values,
)
from haulmetry.operators.ranks import with_sequential_ids
from haulmetry.sources.tables import BatchId
from haulmetry.sources.topics import Topic
from haulmetry.streaming.outputs import to_handler
from haulmetry.streaming.runner import StreamRunner


def publish_dumps(dumps: DataFrame, topic: Topic, runner: StreamRunner) -> None:
    """Publish one JSON message, keyed by device, for every incoming dump that contains a sensor value.

    The checkpoint tracks processed files, so a rerun sends no duplicates. Message ids are assigned deterministically
    by content, so retrying a partially published batch produces the same ids and sends only the missing messages.
    """
    may_be_retry = True

    def publish_batch(records: DataFrame, batch_id: BatchId) -> None:
        nonlocal may_be_retry
        sort_cols = ["key", "captured_at", "value", "copy"]
        with_ids = with_sequential_ids(
            records.withColumnRenamed("message_id", "copy"),
            "message_id",
            sort_cols,
            after=0,
        )
        topic.publish(
            with_ids.drop("copy"), batch_id, resumed=may_be_retry, ordered=False
        )
        may_be_retry = False

    def encode_batch(batch_df: DataFrame) -> DataFrame:
        return encode_sensor_records(extract_sensor_values(batch_df))

    runner.run(to_handler("phone_sensors", dumps, publish_batch, condense=encode_batch))

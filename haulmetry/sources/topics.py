"""Message topics backed by a Kafka broker, or by a folder when no broker is available.

Both implementations return the same columns: ``log_offset``, ``log_partition``, ``topic``, ``broker_ts``, the
key cast to an id, the ``payload`` bytes, and any headers listed in the reader's schema.
"""

from __future__ import annotations

import copy
import hashlib
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    pmod,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from haulmetry.schemas import TRUCK_MESSAGES_SCHEMA
from haulmetry.sources.files import ManagedFolder, SharedPath
from haulmetry.sources.formats import PARQUET
from haulmetry.sources.tables import BatchId

# Require acks from all replicas, compress with LZ4 and retry five times without reordering or duplicating messages.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "lz4",
    "kafka.retries": "5",
    "kafka.enable.idempotence": "true",
}
# Maximum number of messages per micro-batch. Any remaining backlog is left for later batches.
MESSAGES_PER_BATCH = 100_000_000

# Start from the earliest offset, and don't fail if the broker has already deleted some offsets.
CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "includeHeaders": "true",
    "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH),
}


class Topic(ABC):
    """A log of keyed messages."""

    @abstractmethod
    def publish(
        self,
        messages: DataFrame,
        batch_id: BatchId | None = None,
        resumed: bool = False,
        ordered: bool = True,
    ) -> None:
        """Publish rows with binary ``key`` and ``value`` columns; all other columns are sent as headers.

        ``message_id`` must be unique per row and, if ``ordered``, sets the order within each key. Set ``resumed``
        if a previous attempt at the same ``batch_id`` may have published some messages; those are skipped.
        """

    @abstractmethod
    def _messages(self, fields: StructType, streaming: bool) -> DataFrame:
        """Read the messages with their raw ``key`` and the given fields."""

    def read(
        self,
        schema: str = TRUCK_MESSAGES_SCHEMA,
        key: str = "truck_id",
        streaming: bool = False,
    ) -> DataFrame:
        """Read the topic from the beginning, as a batch or a stream, with the message key in the column ``key``."""
        output_schema = StructType.fromDDL(schema)
        messages = self._messages(
            StructType([field for field in output_schema if field.name != key]),
            streaming,
        )
        return messages.withColumn(
            key, col("key").cast("string").try_cast("bigint")
        ).select(*output_schema.names)


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options`` such as TLS settings."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        common_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.consumer_options = {
            **CONSUMER_OPTIONS,
            "subscribe": name,
            **common_options,
        }
        self.producer_options = {**PRODUCER_OPTIONS, "topic": name, **common_options}

    def publish(
        self,
        messages: DataFrame,
        batch_id: BatchId | None = None,
        resumed: bool = False,
        ordered: bool = True,
    ) -> None:
        if batch_id is not None:
            messages = messages.withColumn("batch", lit(_batch_name(batch_id)))
            if resumed:
                sent = self._messages(
                    StructType.fromDDL("batch string, message_id bigint"),
                    streaming=False,
                )
                messages = messages.join(
                    sent.filter(col("batch") == _batch_name(batch_id)),
                    "message_id",
                    "left_anti",
                )
        headers = [
            struct(lit(name).alias("key"), _encode_header(name, dtype).alias("value"))
            for name, dtype in messages.dtypes
            if name not in ("key", "value")
        ]
        if ordered:
            # Kafka preserves order only per producer, so send each key from one task. Null keys need no ordering.
            partition_key = coalesce(
                "key", col("message_id").cast("string").cast("binary")
            )
            messages = messages.repartition(partition_key).sortWithinPartitions(
                "message_id"
            )
        self._send(messages.select("key", "value", array(*headers).alias("headers")))

    def limited_to(self, messages_per_batch: int) -> KafkaTopic:
        """Return a copy of this topic that reads at most ``messages_per_batch`` messages per micro-batch."""
        limited_topic = copy.copy(self)
        limited_topic.consumer_options = self.consumer_options | {
            "maxOffsetsPerTrigger": str(messages_per_batch)
        }
        return limited_topic

    def _messages(self, fields: StructType, streaming: bool) -> DataFrame:
        envelope = {
            "log_offset": col("offset"),
            "log_partition": col("partition").cast("bigint"),
            "topic": col("topic"),
            "broker_ts": col("timestamp"),
            "payload": col("value"),
            "key": col("key"),
        }
        headers = {
            f.name: _decode_header(f.name, f.dataType.simpleString())
            for f in fields
            if f.name not in envelope
        }
        return self._receive(streaming).select(
            *(column.alias(name) for name, column in (envelope | headers).items())
        )

    def _receive(self, streaming: bool) -> DataFrame:
        reader = self.spark.readStream if streaming else self.spark.read
        return reader.format("kafka").options(**self.consumer_options).load()

    def _send(self, records: DataFrame) -> None:
        records.write.format("kafka").options(**self.producer_options).save()


class FolderTopic(Topic):
    """A topic stored as Parquet files, for jobs that exchange messages without a broker.

    Each publish is committed by renaming a staging folder, so the file system must support atomic
    renames. As in Kafka, messages are ordered by ``log_offset``, which may have gaps.
    """

    def __init__(self, spark: SparkSession, path: str, num_partitions: int = 8):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.partitions = num_partitions
        self._log = self.path / "log"
        self._log.make_folder()

    def publish(
        self,
        messages: DataFrame,
        batch_id: BatchId | None = None,
        resumed: bool = False,
        ordered: bool = True,
    ) -> None:
        published = self._log.names()
        if batch_id is not None and _batch_name(batch_id) in published:
            return
        envelope = {
            "log_offset": col("message_id")
            + (self._offset_shift(messages) if published else 0),
            "log_partition": pmod(xxhash64("key"), lit(self.partitions)),
            "topic": lit(str(self.path).rpartition("/")[2]),
            "broker_ts": current_timestamp(),
        }
        staging = ManagedFolder(self.path, "draft")
        messages.withColumns(envelope).withColumnRenamed(
            "value", "payload"
        ).write.parquet(f"{staging}/messages")
        (staging / "messages").rename_to(
            self._log / _batch_name(batch_id or BatchId(str(staging), len(published)))
        )
        staging.remove()

    def _offset_shift(self, messages: DataFrame) -> int:
        """Return the amount to add to the message ids so that new offsets come after all existing ones."""
        max_offset = self.read().agg(F.max("log_offset")).first()[0]
        min_id = messages.agg(F.min("message_id")).first()[0]
        return (
            0
            if max_offset is None or min_id is None
            else max(0, max_offset + 1 - min_id)
        )

    def _messages(self, fields: StructType, streaming: bool) -> DataFrame:
        read_fn = PARQUET.follow if streaming else PARQUET.read
        schema = (
            fields
            if "key" in fields.names
            else StructType(list(fields)).add("key", "binary")
        )
        return read_fn(self.spark, str(self._log), schema, recursiveFileLookup="true")


def _batch_name(batch_id: BatchId) -> str:
    return (
        f"{hashlib.sha256(batch_id.writer.encode()).hexdigest()[:16]}-{batch_id.number}"
    )


def _encode_header(name: str, dtype: str) -> Column:
    """Encode a column as header text. Timestamps use epoch microseconds to be independent of time zones."""
    return (
        (unix_micros(name) if dtype == "timestamp" else col(name))
        .cast("string")
        .cast("binary")
    )


def _decode_header(name: str, dtype: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    text = try_element_at(matching_headers, lit(-1))["value"].cast("string")
    return (
        timestamp_micros(text.try_cast("bigint"))
        if dtype == "timestamp"
        else text.try_cast(dtype)
    )

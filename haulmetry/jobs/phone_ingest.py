"""Phone ingestion job: extract sensor values from captured dumps and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, json_object_keys

from haulmetry.operators.payloads import decode_payload
from haulmetry.operators.phone_messages import (
    decode_sensor_values,
    encode_sensor_records,
    extract_sensor_values,
)
from haulmetry.schemas import SENSOR_FIELDS
from haulmetry.sources.tables import BatchId
from haulmetry.sources.topics import Topic


def ingest_dumps(
    dumps: DataFrame, topic: Topic, batch_id: BatchId | None = None
) -> None:
    """Publish one JSON message, keyed by device, for each dump with at least one sensor value.

    The payload contains only the extracted fields; the capture time is sent as a message header.
    """
    topic.publish(
        encode_sensor_records(extract_sensor_values(dumps)), batch_id, ordered=False
    )


def read_published_records(topic: Topic) -> DataFrame:
    """Read and decode the published messages, adding the number of JSON keys in each payload."""
    messages = topic.read(
        "device_id bigint, captured_at timestamp, payload binary", key="device_id"
    )
    field_count = array_size(json_object_keys(decode_payload())).alias("field_count")
    return decode_sensor_values(messages).select(
        "device_id", "captured_at", *SENSOR_FIELDS, field_count
    )

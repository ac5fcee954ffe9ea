"""Test folder-backed topics and Kafka topic reads and writes. No broker is used; host names are placeholders."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from haulmetry.jobs.history_upkeep import republish_history, read_republished_readings
from haulmetry.jobs.phone_ingest import ingest_dumps, read_published_records
from haulmetry.operators.truck_messages import encode_readings
from haulmetry.schemas import SENSOR_DUMPS_SCHEMA, TRUCK_HISTORY_SCHEMA
from haulmetry.session import default_settings
from haulmetry.sources.addresses import AddressError, open_table, open_topic
from haulmetry.sources.tables import BatchId
from haulmetry.sources.topics import MESSAGES_PER_BATCH, KafkaTopic
from haulmetry.streaming.phones import publish_dumps
from tests.builders import (
    FileStreamSource,
    timestamp_at,
    collect_multiset,
    fail_once,
    make_df,
    collect_tuples,
)

SENSOR_DUMP = "Gyroscope Sensor:\n x: 1.5\n y: n/a"
KAFKA_RECORD_SCHEMA = (
    "offset bigint, partition int, topic string, timestamp timestamp, "
    "key binary, value binary, headers array<struct<key string, value binary>>"
)


class FakeKafkaTopic(KafkaTopic):
    """Kafka topic that stores records in memory instead of connecting to a broker."""

    def __init__(self, spark):
        super().__init__(spark, "broker.invalid:9092", "readings")
        self.records, self.senders = [], 0

    def _send(self, records_df):
        self.records += collect_tuples(records_df)
        self.senders = len(
            collect_multiset(records_df.selectExpr("spark_partition_id()"))
        )

    def _receive(self, streaming):
        return make_df(
            self.spark,
            KAFKA_RECORD_SCHEMA,
            [
                (offset, 0, "readings", timestamp_at(0), *record)
                for offset, record in enumerate(self.records)
            ],
        )


@pytest.fixture(params=["folder", "kafka"])
def topic(request, spark, work):
    return (
        work.topic("readings") if request.param == "folder" else FakeKafkaTopic(spark)
    )


def create_readings_df(spark, reading_ids):
    return make_df(
        spark,
        TRUCK_HISTORY_SCHEMA,
        [(n, n % 3 or None, timestamp_at(n), float(n), None, 0.5) for n in reading_ids],
    )


def test_republish_preserves_values_and_per_truck_order(spark, topic):
    republish_history(create_readings_df(spark, range(20, 0, -1)), topic)
    log_df = topic.read(
        "log_partition bigint, log_offset bigint, truck_id bigint, message_id bigint"
    )
    partitions, message_ids = zip(
        *collect_tuples(
            log_df.filter("truck_id = 1").orderBy("log_offset"),
            "log_partition",
            "message_id",
        )
    )

    assert (len(set(partitions)), message_ids) == (1, tuple(range(1, 21, 3)))
    expected_payload = (
        '{"timestamp":"2024-03-01 00:00:03","distance_covered":3.0,"fuel_consumed":0.5}'
    )
    reading_df = read_republished_readings(topic).filter("reading_id = 3")
    assert collect_tuples(reading_df) == [
        (3, None, expected_payload, "2024-03-01 00:00:03", 3.0, None, 0.5)
    ]


def test_resumed_batch_is_not_republished_and_offsets_stay_unique(spark, topic):
    messages_df = encode_readings(create_readings_df(spark, range(6)))
    topic.publish(messages_df, BatchId("job", 1))
    topic.publish(messages_df, BatchId("job", 1), resumed=True)
    topic.publish(messages_df, BatchId("job", 2), resumed=True)
    assert (
        list(collect_multiset(topic.read(), "log_partition", "log_offset").values())
        == [1] * 12
    )


def test_partially_published_kafka_batch_is_completed_on_resume(spark):
    topic = FakeKafkaTopic(spark)
    messages_df = encode_readings(create_readings_df(spark, range(6)))
    topic.publish(messages_df.filter("message_id < 2"), BatchId("job", 1))
    topic.publish(messages_df, BatchId("job", 1), resumed=True)
    assert sorted(collect_tuples(topic.read("message_id bigint"))) == [
        (n,) for n in range(6)
    ]


def test_published_phone_records_preserve_capture_time(spark, topic):
    ingest_dumps(
        make_df(
            spark,
            SENSOR_DUMPS_SCHEMA,
            [
                (7, timestamp_at(0.25), SENSOR_DUMP),
                (None, None, SENSOR_DUMP),
                (7, timestamp_at(1), "asleep"),
            ],
        ),
        topic,
    )
    records = collect_multiset(
        read_published_records(topic),
        "device_id",
        "captured_at",
        "gyro_x",
        "field_count",
    )
    assert records == {(7, timestamp_at(0.25), 1.5, 1): 1, (None, None, 1.5, 1): 1}


def test_skewed_device_key_is_published_by_multiple_tasks(spark):
    topic = FakeKafkaTopic(spark)
    dumps_df = spark.range(40, numPartitions=4).selectExpr(
        "7L device_id", "now() captured_at", f"'{SENSOR_DUMP}' dump"
    )
    ingest_dumps(dumps_df, topic)
    assert topic.senders == 4


def test_streamed_dumps_are_published_exactly_once_across_crash_and_reruns(
    spark, work, topic, tmp_path
):
    dump_source = FileStreamSource(spark, tmp_path, SENSOR_DUMPS_SCHEMA)
    dump_source.add(
        (7, timestamp_at(9), SENSOR_DUMP),
        (7, timestamp_at(9), SENSOR_DUMP),
        (None, None, SENSOR_DUMP),
        (7, timestamp_at(9), "asleep"),
    )
    fail_once(topic, "publish", after=True)
    with pytest.raises(StreamingQueryException, match="crash in"):
        publish_dumps(dump_source.stream, topic, work.runner())
    dump_source.add((7, timestamp_at(0), SENSOR_DUMP))
    for _ in range(2):
        publish_dumps(dump_source.stream, topic, work.runner())
    assert collect_multiset(
        read_published_records(topic), "device_id", "captured_at"
    ) == {(7, timestamp_at(9)): 2, (None, None): 1, (7, timestamp_at(0)): 1}


def test_kafka_address_resolves_to_connector_options(spark):
    with default_settings(
        spark, {"spark.haulmetry.topic.kafka.security.protocol": "SSL"}
    ):
        topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/readings")
    common_options = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    producer_options = {
        "topic": "readings",
        "kafka.acks": "all",
        "kafka.compression.type": "lz4",
        "kafka.retries": "5",
    }
    consumer_options = {
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert topic.producer_options.items() >= (common_options | producer_options).items()
    assert topic.consumer_options.items() >= (common_options | consumer_options).items()
    assert topic.limited_to(5).consumer_options["maxOffsetsPerTrigger"] == "5"
    assert topic.consumer_options["maxOffsetsPerTrigger"] == str(MESSAGES_PER_BATCH)


def test_incomplete_addresses_are_rejected(spark):
    for open_fn, address in [
        (open_topic, "kafka://host"),
        (open_topic, "/x"),
        (open_table, "jdbc:x"),
    ]:
        with pytest.raises(AddressError):
            open_fn(spark, address)

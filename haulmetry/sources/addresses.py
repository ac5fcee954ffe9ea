"""Resolve command-line addresses to tables and topics.

Addresses do not include credentials. These come from Spark settings under ``spark.haulmetry.jdbc.``
and ``spark.haulmetry.topic.``, which are passed to the connectors with the prefix removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulmetry.schemas import validate_schema
from haulmetry.session import get_settings_by_prefix
from haulmetry.sources.files import SharedPath
from haulmetry.sources.formats import PARQUET
from haulmetry.sources.jdbc import JdbcTable
from haulmetry.sources.tables import FolderTable, Partitioning, Table
from haulmetry.sources.topics import FolderTopic, KafkaTopic, Topic

JDBC_SETTINGS_PREFIX = "spark.haulmetry.jdbc."
TOPIC_SETTINGS_PREFIX = "spark.haulmetry.topic."

_KAFKA_SCHEME = "kafka://"
_FOLDER_TOPIC_SCHEME = "topic:"


class AddressError(ValueError):
    """Raised when an address is malformed or refers to an input that does not exist."""


def open_table(spark: SparkSession, address: str, by_day: str | None = None) -> Table:
    """Open ``jdbc:<url>#<table>[#<partition column>]`` or a folder table, partitioned by day of ``by_day`` if given."""
    if not address.startswith("jdbc:"):
        return FolderTable(
            spark, address, Partitioning.by_day(by_day) if by_day else None
        )
    url, _, table_spec = address.partition("#")
    table_name, _, partition_column = table_spec.partition("#")
    if not table_name:
        raise AddressError("a database address must end in #<table>")
    return JdbcTable(
        spark,
        url,
        table_name,
        get_settings_by_prefix(spark, JDBC_SETTINGS_PREFIX),
        partition_column or None,
    )


def open_existing_table(spark: SparkSession, address: str, day_of: str) -> Table:
    """Open an existing table for writing. A partitioned folder table is assumed to use the day of ``day_of``."""
    table = open_table(spark, address)
    if not table.exists():
        raise AddressError(f"there is no table at {address}")
    return (
        open_table(spark, address, day_of)
        if isinstance(table, FolderTable) and table.is_divided()
        else table
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open ``kafka://<servers>/<topic>`` or ``topic:<folder>``."""
    if address.startswith(_FOLDER_TOPIC_SCHEME):
        return FolderTopic(spark, address.removeprefix(_FOLDER_TOPIC_SCHEME))
    servers, _, topic_name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (address.startswith(_KAFKA_SCHEME) and servers and topic_name):
        raise AddressError(
            f"{address!r} is neither kafka://<servers>/<topic> nor topic:<folder>"
        )
    return KafkaTopic(
        spark, servers, topic_name, get_settings_by_prefix(spark, TOPIC_SETTINGS_PREFIX)
    )


def read_rows(spark: SparkSession, address: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a table or plain Parquet files and validate their types."""
    table = open_table(spark, address)
    is_plain_parquet = isinstance(table, FolderTable) and (
        table.holds_other_files() or not table.exists()
    )
    df = (
        spark.read.parquet(_require_existing_path(spark, address))
        if is_plain_parquet
        else table.read()
    )
    projected_df = df.select(
        *(name for name in StructType.fromDDL(schema).names if name in df.columns)
    )
    validate_schema(projected_df.schema, schema, "the declared input")
    return projected_df


def read_messages(
    spark: SparkSession, address: str, schema: str, key: str, streaming: bool
) -> DataFrame:
    """Read a topic or its Parquet archive as a batch or streaming DataFrame."""
    if address.startswith((_KAFKA_SCHEME, _FOLDER_TOPIC_SCHEME)):
        return open_topic(spark, address).read(schema, key, streaming)
    return (
        follow_files(spark, address, schema)
        if streaming
        else read_rows(spark, address, schema)
    )


def follow_files(spark: SparkSession, address: str, schema: str) -> DataFrame:
    """Stream existing and new Parquet files from a folder, validating the existing ones against ``schema``."""
    if any(
        name.endswith(".parquet")
        for name in SharedPath(spark, _require_existing_path(spark, address)).names()
    ):
        read_rows(spark, address, schema)
    return PARQUET.follow(spark, address, schema)


def open_backlog(
    spark: SparkSession, address: str, schema: str, key: str
) -> Topic | DataFrame:
    """Return a Kafka topic, or a batch DataFrame of all current messages in a folder topic or Parquet files."""
    if address.startswith(_KAFKA_SCHEME):
        return open_topic(spark, address)
    return read_messages(spark, address, schema, key, streaming=False)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not SharedPath(spark, path).exists():
        raise AddressError(f"there is nothing at {path}")
    return path

"""Dataset readers. A dataset is a folder with one ``<table>.parquet`` file or folder per declared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmetry.schemas import TABLE_SCHEMAS
from haulmetry.sources.formats import PARQUET


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` within the dataset."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table directly from its files, with no ordering guarantee. See ``replay`` for an ordered stream."""
    return PARQUET.follow(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])

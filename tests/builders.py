"""Helpers for building small synthetic inputs and collecting results as plain Python values."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulmetry.sources.formats import PARQUET

START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)
DAY = 86_400
NAN, INF = float("nan"), float("inf")


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Return the result of ``collect_tuples`` as a multiset, for order-independent comparison."""
    return Counter(collect_tuples(df, *columns))


def make_payload(
    event_time: float,
    speed: float | None = 70.0,
    distance: float = 1.5,
    fuel: float = 0.5,
) -> bytes:
    """Build a truck JSON payload timestamped ``event_time`` seconds after ``START_TIME``."""
    ts_text = str(timestamp_at(event_time).replace(tzinfo=None))
    fields = {
        "timestamp": ts_text,
        "distance_covered": distance,
        "engine_speed": speed,
        "fuel_consumed": fuel,
    }
    return json.dumps(fields).encode()


def make_raw_message(
    offset: int, truck_id: int | None, payload: bytes | None, arrival: float = 0
) -> tuple:
    """Build a truck topic row with an arbitrary payload."""
    return offset, 0, "truck-readings", timestamp_at(arrival), truck_id, payload


def message(
    offset: int,
    truck_id: int | None,
    event_time: float,
    arrival: float | None = None,
    **measures: float,
) -> tuple:
    """Build a well-formed truck topic row. ``arrival`` defaults to ``event_time``."""
    return make_raw_message(
        offset,
        truck_id,
        make_payload(event_time, **measures),
        event_time if arrival is None else arrival,
    )


def phone_message(
    offset: int, truck_id: int | None, arrival: float, **values: float
) -> tuple:
    """Build a phone topic row for device 7."""
    return (
        offset,
        0,
        "phone-sensors",
        timestamp_at(arrival),
        7,
        truck_id,
        json.dumps(values).encode(),
    )


class FileStreamSource:
    """A directory that a test appends rows to while a job reads it as a stream."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir(parents=True, exist_ok=True)
        self.folder, self.schema = folder, schema
        self.stream = PARQUET.follow(spark, str(folder), schema)
        self._numbers = count()

    def add(self, *rows: tuple) -> None:
        """Atomically add ``rows`` to the stream as one Parquet file."""
        temp_path = self.folder / ".draft"
        pq.write_table(make_arrow_table(self.schema, rows), temp_path)
        temp_path.rename(self.folder / f"{next(self._numbers)}.parquet")


class InjectedFailure(RuntimeError):
    """A failure injected by a test."""


def fail_once(target: object, method: str, after: bool = False) -> None:
    """Make the next call to ``target.method`` fail, either before or ``after`` the original method runs."""
    original = getattr(target, method)

    def inject_failure(*args: object, **kwargs: object) -> None:
        setattr(target, method, original)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure(f"crash in {method}")

    setattr(target, method, inject_failure)

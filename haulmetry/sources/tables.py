"""The output table interface and its file-based implementation."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit
from pyspark.sql.types import StructType

from haulmetry.functions.times import day_label
from haulmetry.schemas import SchemaMismatchError, validate_schema
from haulmetry.sources.files import SharedPath
from haulmetry.sources.formats import PARQUET, FORMATS_BY_SOURCE, FileFormat

# Number of patches that triggers compaction of a folder table: hourly for a stream with a 15-second trigger.
MAX_PATCHES = 240


class BatchId(NamedTuple):
    """Identifies a write. Batch numbers increase per writer, so a table can detect already committed batches."""

    writer: str
    number: int


class Table(ABC):
    """A table that is created on first write.

    Every write is atomic, rejects rows with a mismatched schema, and is skipped if its ``batch_id``
    has already been committed. Only one job may write to a table at a time.
    """

    spark: SparkSession

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def last_batch(self, writer_id: str) -> int | None:
        """Return the writer's last committed batch number, or ``None`` if there is none."""

    @abstractmethod
    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append ``rows`` to the table."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""

    @abstractmethod
    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: BatchId | None = None
    ) -> None:
        """Insert ``rows``, replacing existing rows with the same non-null ``keys``."""

    @abstractmethod
    def remove(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Delete ``rows``, which must have been read from this table, matching on their non-null ``keys``."""

    def holds(self, batch_id: BatchId | None) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        last_committed = None if batch_id is None else self.last_batch(batch_id.writer)
        return last_committed is not None and batch_id.number <= last_committed

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read all rows, or return an empty DataFrame with ``schema`` if the table does not exist."""
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to. The result may include rows from other partitions."""
        return self.read()

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose non-null ``keys`` are not already in the table."""
        self.append(
            rows.join(self.read(), list(keys), "left_anti").select(*rows.columns)
            if self.exists()
            else rows
        )


class Partitioning(NamedTuple):
    """Hive-style ``name=value`` partitioning. ``value`` is a non-null, low-cardinality string, such as a day.

    If ``gather`` is set, rows are shuffled by partition value before writing to reduce the file count.
    """

    name: str
    value: Column
    gather: bool

    @classmethod
    def by_day(cls, time_column: str, name: str = "day") -> Partitioning:
        """Partition by the UTC day of ``time_column``."""
        return cls(name, day_label(time_column), gather=True)

    @classmethod
    def by_column(cls, name: str) -> Partitioning:
        """Partition by a string column, without shuffling before the write."""
        return cls(name, col(name), gather=False)


@dataclass(frozen=True)
class _CommitMarker:
    """Metadata for a completed commit, describing the table and which earlier commits are still live.

    Live commits are those in the ``live`` ranges, excluding, for each partition, commits older than its
    ``partitions_since`` entry. Rows from the commits in ``patches`` supersede all earlier rows with the same ``keys``.
    """

    schema: str
    source: str
    divided_by: str | None
    number: int = 0
    live: list[list[int]] = field(default_factory=list)
    partitions_since: dict[str, int] = field(default_factory=dict)
    patches: list[int] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def live_numbers(self) -> list[int]:
        """Return the version numbers of the live commits."""
        return [
            version for first, last in self.live for version in range(first, last + 1)
        ]

    def counting(self, versions: Iterable[int]) -> _CommitMarker:
        """Return a copy of the marker in which only ``versions`` are live."""
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(sorted(versions)), lambda pair: pair[1] - pair[0]
            )
        )
        return replace(self, live=[[run[0][1], run[-1][1]] for run in runs])


class FolderTable(Table):
    """A file-based table for use when no database or table format is available.

    Spark's built-in overwrite deletes the old files first, and a failed append can leave partial output.
    Here each write goes to a new ``commit=N`` folder and becomes visible only once its marker file exists.
    Files are never modified or deleted; ``superseded`` lists the folders a retention policy may clean up.
    ``partitioning`` and ``file_format`` are only required for writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.partitioning = partitioning
        self.file_format = file_format
        self._last_seen = 0

    def exists(self) -> bool:
        return self._head() is not None

    def is_divided(self) -> bool:
        """Return whether the stored table is partitioned."""
        head = self._head()
        return head is not None and head.divided_by is not None

    def holds_other_files(self) -> bool:
        """Return whether the path contains files that are not part of the table layout."""
        return any(
            not name.startswith(("commit=", "_", ".")) for name in self.path.names()
        )

    def read(self) -> DataFrame:
        return self._scan()

    def read_near(self, rows: DataFrame) -> DataFrame:
        return self._scan(self._partitions_of(rows))

    def last_batch(self, writer_id: str) -> int | None:
        head = self._head()
        return head.batches.get(writer_id) if head else None

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        if not self.holds(batch_id):
            self._publish(self._stage(rows, batch_id))

    def replace(
        self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table. ``check`` validates the staged data before it is published and can raise to abort."""
        commit = self._stage(rows, None)
        commit = replace(commit, partitions_since={}, patches=[]).counting(
            [commit.number]
        )
        if check:
            check(self._scan(as_of=commit))
        self._publish(commit)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: BatchId | None = None
    ) -> None:
        """Write only ``rows``, as a merge-on-read patch. A key must not move between partitions."""
        if self.holds(batch_id):
            return
        head = self._head()
        if (
            head
            and head.patches
            and (len(head.patches) >= MAX_PATCHES or head.keys != list(keys))
        ):
            self.compact()
        commit = self._stage(rows, batch_id)
        self._publish(
            replace(commit, patches=[*commit.patches, commit.number], keys=list(keys))
            if head
            else commit
        )

    def remove(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Delete ``rows``, rewriting only the affected partitions."""
        partitions = self._partitions_of(rows)
        self._publish(
            self._restage(
                self._scan(partitions).join(rows, list(keys), "left_anti"), partitions
            )
        )

    def compact(self) -> None:
        """Merge all patches into the affected partitions to speed up reads without changing the data."""
        head = self._head()
        if head and head.patches:
            partitions = self._partitions_of(self._files(head, head.patches))
            commit = self._restage(self._scan(partitions), partitions)
            self._publish(
                replace(commit, patches=[]).counting(
                    set(commit.live_numbers()) - set(head.patches)
                )
            )

    def superseded(self) -> list[str]:
        """Return the folders that the latest commit no longer references."""
        head = self._head()
        folders = []
        live_versions = set(head.live_numbers() if head else [])
        for version in (
            version for version in self._numbers() if head and version < head.number
        ):
            folder = self._folder(version)
            if version not in live_versions:
                folders.append(folder)
                continue
            stale = {
                f"{head.divided_by}={value}"
                for value, cutoff in head.partitions_since.items()
                if version < cutoff
            }
            folders += [
                f"{folder}/{name}"
                for name in SharedPath(self.spark, folder).names()
                if name in stale
            ]
        return sorted(folders)

    def _folder(self, version: int) -> str:
        return f"{self.path}/commit={version}"

    def _marker(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self._folder(version)}/_commit.json")

    def _numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix("commit="))
            for name in self.path.names()
            if name.startswith("commit=")
        )

    def _last_number(self) -> int:
        """Return the latest version on disk, whether or not it is published.

        Probing forward from the last seen version avoids repeated folder listings in long-running streams.
        """
        if not SharedPath(self.spark, self._folder(self._last_seen)).exists():
            self._last_seen = max(self._numbers(), default=0)
        while SharedPath(self.spark, self._folder(self._last_seen + 1)).exists():
            self._last_seen += 1
        return self._last_seen

    def _head(self) -> _CommitMarker | None:
        for marker in map(self._marker, range(self._last_number(), 0, -1)):
            if marker.exists():
                return _CommitMarker(**json.loads(marker.read_text()))
        if self.holds_other_files():
            raise SchemaMismatchError(f"{self.path} holds other files, not a table")
        return None

    def _partitions_of(self, rows: DataFrame) -> list[str] | None:
        if self.partitioning is None:
            return None
        return [
            value
            for (value,) in rows.select(self.partitioning.value).distinct().collect()
        ]

    def _stage(self, rows: DataFrame, batch_id: BatchId | None) -> _CommitMarker:
        """Write the data files for the next commit and return its unpublished marker."""
        source = self.file_format.source
        partition_by = self.partitioning.name if self.partitioning else None
        head = self._head() or _CommitMarker(rows.schema.json(), source, partition_by)
        if (head.source, head.divided_by) != (source, partition_by):
            raise SchemaMismatchError(
                f"{self.path} holds {head.source} files divided by {head.divided_by or 'nothing'}"
            )
        schema = StructType.fromJson(json.loads(head.schema))
        validate_schema(rows.schema, schema, str(self.path))
        version = self._last_number() + 1
        rows = rows.select(*schema.names)
        if self.partitioning:
            name, value, rebalance = self.partitioning
            rows = rows.withColumn(name, value)
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", name) if rebalance else rows
        rows.write.save(
            self._folder(version),
            source,
            partitionBy=partition_by,
            **self.file_format.write_options,
        )
        commit = replace(
            head,
            number=version,
            batches=head.batches | dict([batch_id] if batch_id else []),
        )
        return commit.counting([*head.live_numbers(), version])

    def _restage(self, rows: DataFrame, partitions: list[str] | None) -> _CommitMarker:
        """Stage ``rows`` as an overwrite of ``partitions``, or of the entire table if ``partitions`` is ``None``."""
        commit = self._stage(rows, None)
        if partitions is None:
            return replace(commit, patches=[]).counting([commit.number])
        return replace(
            commit,
            partitions_since=commit.partitions_since
            | dict.fromkeys(partitions, commit.number),
        )

    def _publish(self, commit: _CommitMarker) -> None:
        if self._last_number() != commit.number:
            raise RuntimeError(f"another job started writing to {self.path}")
        self._marker(commit.number).write_text(json.dumps(asdict(commit)))

    def _scan(
        self, partitions: list[str] | None = None, as_of: _CommitMarker | None = None
    ) -> DataFrame:
        head = as_of or self._head()
        if head is None:
            raise FileNotFoundError(f"no table at {self.path}")
        df = self._files(head, head.live_numbers(), partitions)
        if head.patches:
            patches_by_key = self._files(head, head.patches, partitions).groupBy(
                *head.keys
            )
            latest_patch_df = patches_by_key.agg(F.max("commit").alias("_patch"))
            df = df.join(latest_patch_df, head.keys, "left").filter(
                "_patch IS NULL OR commit >= _patch"
            )
        return df.select(*StructType.fromJson(json.loads(head.schema)).names)

    def _files(
        self,
        head: _CommitMarker,
        versions: list[int],
        partitions: list[str] | None = None,
    ) -> DataFrame:
        """Read the given commits with a ``commit`` column, excluding rows from partitions that were later rewritten."""
        read_schema = StructType.fromJson(json.loads(head.schema)).add("commit", "long")
        if head.divided_by and head.divided_by not in read_schema.names:
            read_schema.add(head.divided_by, "string")
        df = FORMATS_BY_SOURCE[head.source].read(
            self.spark,
            list(map(self._folder, versions)),
            read_schema,
            basePath=str(self.path),
        )
        if head.partitions_since:
            cutoffs = from_json(
                lit(json.dumps(head.partitions_since)), "map<string, bigint>"
            )
            df = df.filter(
                col("commit") >= coalesce(cutoffs[col(head.divided_by)], lit(0))
            )
        if head.divided_by and partitions is not None:
            df = df.filter(col(head.divided_by).isin(partitions))
        return df

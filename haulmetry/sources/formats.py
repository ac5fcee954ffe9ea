"""Output file formats, with matching read and write options so that data round-trips."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulmetry.sources.files import SharedPath

EXPORT_ROWS_PER_FILE = 100_000

# Maximum input size per micro-batch when processing a backlog of files.
BYTES_PER_BATCH = 256 << 30


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with fixed options."""

    source: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: StructType | str,
        **options: str,
    ) -> DataFrame:
        """Read files with an explicit schema. In a streaming sink's folder, only committed batches are visible."""
        return spark.read.load(
            paths, self.source, schema, **self.read_options, **options
        )

    def follow(
        self, spark: SparkSession, path: str, schema: StructType | str, **options: str
    ) -> DataFrame:
        """Stream existing and new files from a folder, with no ordering guarantee."""
        if SharedPath(spark, path).is_file():
            # The file stream source requires a folder or a glob, so wrap the file name in braces to make it a glob.
            folder, _, name = path.rpartition("/")
            path = f"{folder or '.'}/{{{name}}}"
        reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        return reader.load(path, self.source, schema, **self.read_options, **options)


PARQUET = FileFormat("parquet")
BOUNDED_PARQUET = FileFormat("parquet", {"maxRecordsPerFile": EXPORT_ROWS_PER_FILE})

# Headerless CSV. Nulls are written as "" because a single-column null row would otherwise become a blank line
# and be dropped. Whitespace, quotes and line breaks are preserved; empty strings are read back as null.
CSV = FileFormat(
    "csv",
    write_options={
        "maxRecordsPerFile": EXPORT_ROWS_PER_FILE,
        "escape": '"',
        "lineSep": "\n",
        "nullValue": '""',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    read_options={
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "mode": "FAILFAST",
    },
)

FORMATS_BY_SOURCE = {file_format.source: file_format for file_format in (PARQUET, CSV)}

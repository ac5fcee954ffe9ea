"""Write web pages to deterministic, sharded WARC archives and read them back.

The same pages produce byte-identical files regardless of input partitioning or task failures. Records are
range-partitioned into sorted shards whose boundaries depend only on the data, and each shard rolls over to a new file
by compressed size. The commit has three steps: tasks write to temporary files; the files of the task attempts that
Spark accepted are renamed; the manifest is written. Readers use the manifest, so they never see a partial write.
"""

from __future__ import annotations

import hashlib
import io
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lpad,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from haulmetry.llm.arrays import Batches, slice_batches
from haulmetry.llm.lanes import salted_join, salt_bucket, salt_bitmask
from haulmetry.llm.rows import null_to_empty, ordering_id
from haulmetry.llm.text import bisect_right, split_words
from haulmetry.llm.warc_records import (
    BLANK_LINE,
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    digest,
    build_http_header,
    build_gzip_member,
    parse_fields,
    read_records,
    record_id,
    target_uri,
)
from haulmetry.sources.files import ManagedFolder, SharedPath
from haulmetry.sources.scratch import materialize

MANIFEST_NAME = "manifest"
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
    }
)

# Past this count, shards get larger instead. This bounds the size of the sample used to pick their boundaries.
MAX_SHARDS = 65_536

_SAMPLES_PER_SHARD = 32
_RECORD_OVERHEAD_BYTES = 512
_BYTES_PER_BATCH = 4 << 20
_STAGED_MANIFEST_SCHEMA = MANIFEST_SCHEMA.append(pa.field("temporary", pa.string()))


@dataclass(frozen=True)
class WarcSettings:
    """Settings for the archive layout.

    Each task writes about ``shard_bytes`` of pages, into files of at most ``file_bytes`` compressed bytes unless a
    single record is larger. Identical payloads of at least ``min_revisit_bytes`` are deduplicated. Pages have no
    capture timestamp, so every record uses ``date``.
    """

    shard_bytes: int = 64 << 20
    file_bytes: int = 16 << 20
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 4


def write_warc(
    pages: DataFrame, folder: str, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, ordered by id, and return the manifest.

    Among pages with the same payload, the smallest id becomes a ``response`` and the rest ``revisit`` records. Ties,
    including duplicate rows, still produce exactly one response. A null ``html`` is an empty payload, a null ``url``
    becomes ``about:blank``, and null ids sort last. Empty input gives an empty manifest; other columns are ignored.

    ``folder`` must be accessible to Spark and, on the executors, to PyArrow. An existing archive is never
    overwritten, but a write that failed before committing its manifest can be retried.
    """
    spark = pages.sparkSession
    target = SharedPath(spark, folder)
    if (target / MANIFEST_NAME).exists():
        raise FileExistsError(f"{folder} already holds an archive")

    staging = ManagedFolder(target, "_temporary")
    writer = _ShardWriter(target.uri(), staging.uri(), settings)
    try:
        staged = materialize(
            _sorted_records(pages, settings).mapInArrow(
                writer.write, from_arrow_schema(_STAGED_MANIFEST_SCHEMA)
            )
        )
        staged.mapInArrow(
            writer.publish, from_arrow_schema(MANIFEST_SCHEMA)
        ).write.json(str(staging / MANIFEST_NAME))
        (staging / MANIFEST_NAME).rename_to(target / MANIFEST_NAME)
    finally:
        staging.remove()
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive: one row per file, with the columns of ``MANIFEST_SCHEMA``."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{folder}/{MANIFEST_NAME}", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's pages with the columns of ``RECORDS_SCHEMA``, failing on a digest or record count mismatch.

    A revisit record has a null ``payload``, but keeps the payload size and digest of the page it ``refers_to``.
    """
    uri = SharedPath(spark, folder).uri()

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            pages = _read_file(uri, entry["file"], entry["records"])
            sized_pages = (
                (page, page["payload_bytes"] + _RECORD_OVERHEAD_BYTES) for page in pages
            )
            for _, group in groupby(
                _assign_batches_by_size(sized_pages, _BYTES_PER_BATCH), itemgetter(0)
            ):
                yield pa.RecordBatch.from_pylist(
                    [page for _, page in group], RECORDS_SCHEMA
                )

    manifest = read_manifest(spark, folder)
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, from_arrow_schema(RECORDS_SCHEMA)
    )


def _sorted_records(pages: DataFrame, settings: WarcSettings) -> DataFrame:
    """Partition pages by shard and sort them by key.

    Each page with a duplicated payload is preceded by a marker row that references the ``original``. Sorting the
    markers in with the pages joins the two without shuffling the payloads a second time.
    """
    payload = null_to_empty("html").cast("binary")
    key_parts = ordering_id("page_id").bitwiseXOR(-1 << 63), xxhash64(
        null_to_empty("url"), payload
    )
    sort_key = concat(*(lpad(F.hex(part), 16, "0") for part in key_parts)).alias("key")
    url = make_valid_utf8(null_to_empty("url")).alias("url")
    records = pages.select(
        sort_key, col("page_id").cast("long"), url, payload.alias("payload")
    )
    metadata_columns = {
        "bytes": length("payload"),
        "digest": unhex(sha2("payload", 256)),
    }
    metadata = materialize(records.withColumns(metadata_columns).drop("payload"))

    candidates = metadata.where(col("bytes") >= settings.min_revisit_bytes).select(
        "*", salt_bucket("key")
    )
    original = F.min(struct("key", "page_id", "url")).alias("original")
    duplicates = (
        candidates.groupBy("digest")
        .agg(original, F.count("*").alias("pages"), salt_bitmask())
        .where("pages > 1")
    )
    markers = salted_join(candidates, duplicates, ["digest"]).select("key", "original")

    boundaries = _shard_boundaries(metadata, settings.shard_bytes)
    shard = bisect_right(split_words(lit(" ".join(boundaries))), col("key"))
    combined = records.unionByName(markers, allowMissingColumns=True).withColumn(
        "shard", shard
    )
    sharded = combined.repartitionById(len(boundaries) + 1, "shard")
    return sharded.sortWithinPartitions("key", col("original").isNull())


def _shard_boundaries(metadata: DataFrame, shard_bytes: int) -> list[str]:
    """Compute boundary keys for evenly sized shards from a deterministic, hash-based sample weighted by record size."""
    record_bytes = col("bytes").cast("long") + _RECORD_OVERHEAD_BYTES
    total_bytes = metadata.agg(F.sum(record_bytes)).first()[0] or 0
    num_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    if num_shards <= 1:
        return []
    is_sampled = (
        pmod(
            xxhash64("key"),
            lit(math.ceil(total_bytes / (num_shards * _SAMPLES_PER_SHARD))),
        )
        < record_bytes
    )
    keys = (
        metadata.where(is_sampled)
        .select("key")
        .distinct()
        .toArrow()
        .sort_by("key")["key"]
    )
    return sorted(
        {
            keys[len(keys) * i // num_shards].as_py()
            for i in range(1, num_shards)
            if len(keys)
        }
    )


@dataclass(frozen=True)
class _ShardWriter:
    """Writes and publishes archive files on the executors."""

    folder: str
    staging: str
    settings: WarcSettings

    def write(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Write sorted records to staging files unique to this task attempt, and yield a manifest entry for each."""
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in slice_batches(batches, "payload", _BYTES_PER_BATCH)
        )
        for shard, records in groupby(rows, itemgetter("shard")):
            available_bytes = self.settings.file_bytes - len(
                self._opening(_file_name(shard, 0))
            )
            sized_members = (
                (member, len(member[1])) for member in self._members(records)
            )
            for file_index, group in groupby(
                _assign_batches_by_size(sized_members, available_bytes), itemgetter(0)
            ):
                entry = self._write_file(
                    _file_name(shard, file_index), (member for _, member in group)
                )
                yield pa.RecordBatch.from_pylist([entry], _STAGED_MANIFEST_SCHEMA)

    def publish(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Move staged files to their final paths. This is idempotent, so task retries are safe."""
        fs, folder = _resolve_file_system(self.folder)
        _, staging = _resolve_file_system(self.staging)
        for batch in batches:
            for entry in batch.to_pylist():
                staged_path = f"{staging}/{entry['temporary']}"
                final_path = f"{folder}/{entry['file']}"
                if fs.get_file_info(staged_path).is_file:
                    fs.move(staged_path, final_path)
                if fs.get_file_info(final_path).size != entry["bytes"]:
                    raise OSError(f"{final_path} is missing or incomplete")
            yield batch.drop_columns("temporary")

    def _write_file(
        self, name: str, members: Iterable[tuple[int | None, bytes]]
    ) -> dict:
        fs, staging = _resolve_file_system(self.staging)
        entry = {"file": name, "temporary": f"{name}.{uuid.uuid4().hex}", "records": 0}
        warcinfo = self._opening(name)
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            f"{staging}/{entry['temporary']}", None, _BYTES_PER_BATCH
        ) as output:
            output.write(warcinfo)
            for page_id, content in members:
                output.write(content)
                checksum.update(content)
                entry.setdefault("first_page_id", page_id)
                entry.update(last_page_id=page_id, records=entry["records"] + 1)
            return entry | {"bytes": output.tell(), "sha256": checksum.hexdigest()}

    def _opening(self, name: str) -> bytes:
        """Build the ``warcinfo`` record. It is stored uncompressed so that its size is the same in every file."""
        headers = self._headers("warcinfo", name) | {
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        return build_gzip_member(
            headers, b"software: haulmetry\r\nformat: WARC File Format 1.1\r\n", 0
        )

    def _members(self, rows: Iterable[dict]) -> Iterator[tuple[int | None, bytes]]:
        for key, group in groupby(rows, itemgetter("key")):
            original, occurrence = None, 0
            for row in group:
                if row["original"]:
                    original = row["original"]
                    continue
                is_revisit = original is not None and (original["key"], 0) != (
                    key,
                    occurrence,
                )
                yield row["page_id"], self._member(
                    row, f"{key}/{occurrence}", original if is_revisit else None
                )
                occurrence += 1

    def _member(self, page: dict, name: str, original: dict | None) -> bytes:
        payload = page["payload"]
        headers = self._headers("revisit" if original else "response", name) | {
            "WARC-Target-URI": target_uri(page["url"]),
            "WARC-Payload-Digest": digest(payload),
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID: page["page_id"],
        }
        if original:
            headers |= {
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": record_id(f"{original['key']}/0"),
                "WARC-Refers-To-Target-URI": target_uri(original["url"]),
                "WARC-Refers-To-Date": self.settings.date,
                REFERS_TO_PAGE_ID: original["page_id"],
            }
        block = build_http_header(len(payload)) + (b"" if original else payload)
        return build_gzip_member(headers, block, self.settings.compression_level)

    def _headers(self, record_type: str, name: str) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id(name),
            "WARC-Date": self.settings.date,
        }


def _file_name(shard: int, file_index: int) -> str:
    return f"part-{shard:05d}-{file_index:05d}.warc.gz"


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _assign_batches_by_size(
    sized_items: Iterable[tuple[object, int]], max_bytes: int
) -> Iterator[tuple[int, object]]:
    """Assign consecutive items to numbered batches of at most ``max_bytes``. An oversized item gets its own batch."""
    batch_index, batch_bytes = 0, 0
    for item, size in sized_items:
        if batch_bytes and batch_bytes + size > max_bytes:
            batch_index, batch_bytes = batch_index + 1, 0
        batch_bytes += size
        yield batch_index, item


def _read_file(uri: str, name: str, expected_count: int) -> Iterator[dict]:
    fs, root = _resolve_file_system(uri)
    count = 0
    with fs.open_input_stream(f"{root}/{name}", "gzip") as stream:
        for headers, block in read_records(io.BufferedReader(stream, 1 << 20)):
            if headers["WARC-Type"] != "warcinfo":
                count += 1
                yield _parse_page(headers, block) | {"file": name}
    if count != expected_count:
        raise ValueError(
            f"{name} holds {count} records, but the manifest lists {expected_count}"
        )


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(BLANK_LINE)
    size = int(parse_fields(http_header.splitlines()[1:])["Content-Length"])
    expected_digest = headers["WARC-Payload-Digest"]
    is_response = headers["WARC-Type"] == "response"
    if is_response and (len(payload), digest(payload)) != (size, expected_digest):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its headers"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": size,
        "payload_digest": expected_digest.removeprefix("sha256:"),
        "refers_to": refers_to,
    }

"""Deduplicate blocks of lines across documents using pairwise alignment.

For each of its shortest removable blocks, a document is paired with the earliest document containing that block.
These pairs cover everything it shares with any earlier document, yet n duplicates produce only n - 1 pairs.
Pairs are aligned on *line signatures* (line digests and lengths). Texts are shuffled only once, to apply the edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from haulmetry.functions.columns import evaluate_once
from haulmetry.llm.arrays import Batches, slice_batches
from haulmetry.llm.blocks import BlockFinder, index_shortest_blocks
from haulmetry.llm.lanes import salted_join, salt_bucket, salt_bitmask
from haulmetry.llm.rows import (
    DOCUMENT_KEY,
    null_to_empty,
    pack_documents,
    unpack,
    join_document_results,
)
from haulmetry.llm.text import indexes, let
from haulmetry.sources.scratch import materialize

_TRIM_CHARS = " \t\v\f\r"
_ALIGNMENT_SALT_BUCKETS = 1024
_LINES_PER_BATCH = 200_000
_KEY_TYPE = pa.struct([(name, pa.int64()) for name in DOCUMENT_KEY])
_BLOCKS_SCHEMA = pa.schema(
    [
        ("later", _KEY_TYPE),
        ("earlier_id", pa.int64()),
        ("start", pa.int32()),
        ("length", pa.int32()),
    ]
)


def remove_repeated_blocks(docs_df: DataFrame, min_block_chars: int = 50) -> DataFrame:
    """Remove from ``text`` every block of consecutive lines that also occurs in a document with a smaller ``doc_id``.

    Blocks match regardless of their position, how often they occur or how common their lines are. Blocks shorter than
    ``min_block_chars`` characters are kept, since they may match by chance. Whitespace around lines is ignored.

    Adds ``clean_text``, ``n_lines``, ``removed_lines`` (zero-based line numbers) and ``partner_ids`` (the documents
    where they first occurred). All comparisons use the original text. A null text is one empty line. Rows with the
    same id, including duplicate rows, are not deduplicated against each other, and a null id sorts last. Other columns
    are preserved unless an output column has the same name.
    """
    packed_df = pack_documents(docs_df)
    lines = split(null_to_empty("row.text"), "\n")
    signatures_df = _build_line_signatures(packed_df, lines)
    blocks_df = _align_pairs(
        _find_candidate_pairs(signatures_df, min_block_chars),
        signatures_df,
        min_block_chars,
    )

    line_numbers = explode(sequence("start", col("start") + col("length") - 1)).alias(
        "line"
    )
    deletions_df = (
        blocks_df.select("later.*", "earlier_id", line_numbers)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set("line")).alias("removed_lines"),
            sort_array(collect_set("earlier_id")).alias("partner_ids"),
        )
    )

    def apply_deletions(doc_lines: Column) -> Column:
        retained = transform(
            array_except(indexes(size(doc_lines)), "removed_lines"),
            lambda i: doc_lines[i],
        )
        return struct(
            array_join(retained, "\n").alias("clean_text"),
            size(doc_lines).cast("long").alias("n_lines"),
        )

    array_cols = {
        name: coalesce(name, array()) for name in ("removed_lines", "partner_ids")
    }
    result_df = (
        join_document_results(packed_df, deletions_df)
        .withColumns(array_cols)
        .withColumn("edit", evaluate_once(let(lines, apply_deletions)))
    )
    return unpack(
        result_df.select("*", "edit.*"),
        "clean_text",
        "n_lines",
        "removed_lines",
        "partner_ids",
    )


def _build_line_signatures(packed_df: DataFrame, lines: Column) -> DataFrame:
    def build_signature(trimmed: Column) -> Column:
        digests = transform(trimmed, lambda line: unhex(md5(line)))
        return struct(
            digests.alias("digests"),
            transform(trimmed, lambda line: length(line)).alias("chars"),
        )

    trimmed = transform(lines, lambda line: btrim(line, lit(_TRIM_CHARS)))
    signatures_df = packed_df.select(
        struct(*DOCUMENT_KEY).alias("key"), inline(array(let(trimmed, build_signature)))
    )
    return materialize(signatures_df.distinct())


def _find_candidate_pairs(signatures_df: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the ``longer`` and ``shorter`` document keys of each candidate pair to align."""

    def hash_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "digests", _LINES_PER_BATCH):
            documents = zip(batch["digests"].to_pylist(), batch["chars"].to_pylist())
            hashes = [
                list(index_shortest_blocks(digests, lengths, min_block_chars))
                for digests, lengths in documents
            ]
            yield pa.record_batch(
                [batch["holder"], pa.array(hashes, pa.list_(pa.binary()))],
                ["holder", "names"],
            )

    docs_df = signatures_df.select(
        struct("key", size("digests").alias("size")).alias("holder"), "digests", "chars"
    )
    schema = "holder struct<key: struct<id: long, version: long>, size: int>, names array<binary>"
    hashed_df = docs_df.mapInArrow(hash_blocks, schema)
    blocks_df = hashed_df.select(
        "holder", salt_bucket("holder.key"), explode("names").alias("name")
    )
    counts_df = blocks_df.groupBy("name").agg(
        F.min("holder").alias("first"), count("*").alias("seen"), salt_bitmask()
    )
    duplicates_df = salted_join(
        blocks_df, counts_df.filter("seen > 1"), ["name"]
    ).filter("first.key.id < holder.key.id")
    pairs_df = duplicates_df.select("holder", "first").distinct()
    return materialize(
        pairs_df.selectExpr(
            "if(holder.size > first.size, holder.key, first.key) AS longer",
            "if(holder.size > first.size, first.key, holder.key) AS shorter",
        )
    )


def _align_pairs(
    pairs_df: DataFrame, signatures_df: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return the common blocks of each pair as line ranges in the later document.

    The shorter signature (probe side) is co-partitioned with the longer one (build side), which each task indexes
    once for all its probes. Combined with salting, this means a huge document that overlaps many others is neither
    replicated per pair nor aligned by a single task.
    """
    pairs_df = pairs_df.withColumn(
        "share", pmod(xxhash64("shorter"), lit(_ALIGNMENT_SALT_BUCKETS))
    )
    build_df = (
        pairs_df.select("longer", "share", col("longer").alias("key"))
        .distinct()
        .join(signatures_df, "key")
    )
    probe_keys_df = pairs_df.withColumnRenamed("shorter", "key").select(
        "*", salt_bucket("longer")
    )
    probe_df = salted_join(
        probe_keys_df,
        signatures_df.join(probe_keys_df.groupBy("key").agg(salt_bitmask()), "key"),
        ["key"],
    )
    combined_df = build_df.unionByName(probe_df.drop("lane")).withColumn(
        "visits", col("key") != col("longer")
    )
    combined_df = combined_df.repartition("longer", "share").sortWithinPartitions(
        "longer", "share", "visits"
    )

    def align_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        finder = build_key = None
        for batch in slice_batches(batches, "digests", _LINES_PER_BATCH):
            blocks = []
            for row in batch.to_pylist():
                if row["visits"]:
                    blocks += _find_blocks_in_later_doc(finder, build_key, row)
                else:
                    finder = BlockFinder(row["digests"], row["chars"], min_block_chars)
                    build_key = row["key"]
            yield pa.RecordBatch.from_pylist(blocks, _BLOCKS_SCHEMA)

    schema = (
        "later struct<id: long, version: long>, earlier_id long, start int, length int"
    )
    return combined_df.select("key", "visits", "digests", "chars").mapInArrow(
        align_partition, schema
    )


def _find_blocks_in_later_doc(
    finder: BlockFinder, build_key: dict, probe_row: dict
) -> Iterator[dict]:
    build_is_later = build_key["id"] > probe_row["key"]["id"]
    later_key, earlier_key = (
        (build_key, probe_row["key"])
        if build_is_later
        else (probe_row["key"], build_key)
    )
    for start, stop in finder.shared(
        probe_row["digests"], probe_row["chars"], build_is_later
    ):
        yield {
            "later": later_key,
            "earlier_id": earlier_key["id"],
            "start": start,
            "length": stop - start,
        }

"""Substring deduplication using recompression: remove word sequences that occur in an earlier document.

Documents are hash-partitioned into bounded-size *blocks*. This is the only shuffle of text, and it is read three times:

1. Generate candidates. Each block is parsed, and its anchors, about one per three words, are bucketed by hash.
   Windows with a unique anchor cannot be duplicates, which rules out most of the corpus.
2. Verify. Candidate windows are hashed in full and bucketed by hash to find the earliest document containing each.
3. Remove. Each block drops the windows that also occur in an earlier document.

Hashes are shuffled as one array per block and bucket rather than one row each. Each block deduplicates its hashes
before the shuffle, so even a passage in a third of all documents adds only one entry per block to a bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from haulmetry.llm.arrays import (
    to_list_array,
    expand_ranges,
    flatten_lists,
    mix64,
    offsets,
    run_starts,
)
from haulmetry.llm.dealing import salt_frequent_duplicates
from haulmetry.llm.recompression import compute_anchors, hash_windows, hash_words
from haulmetry.llm.rows import null_to_empty, ordering_id

_ANCHORS_SCHEMA = (
    "bucket int, block int, name array<int>, start array<int>, count array<int>"
)
_CANDIDATES_SCHEMA = "block int, start array<int>, count array<int>"
_WINDOWS_SCHEMA = (
    "bucket int, block int, high array<long>, low array<int>, id array<long>, start array<int>, "
    "follower array<int>, leader array<int>"
)
_REPEATS_SCHEMA = "block int, start array<int>, follower array<int>, leader array<int>"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed_spans array<array<int>>, clean_text binary"

# Sentinel ``leader`` value for a window that occurs in an earlier document of the same block.
_CONFIRMED_REPEAT = -1

# Per-row overhead added to the text size, so that the number of empty texts per block is also bounded.
_ROW_OVERHEAD_BYTES = 32


def remove_repeated_substrings(
    docs: DataFrame, window: int = 13, block_bytes: int = 16 << 20
) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also occur in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (zero-based, half-open word ranges) and
    ``clean_text``, the remaining words joined by single spaces. Windows are matched against the original input.
    ``block_bytes`` controls how much text a task holds in memory and does not affect the result.

    Null text is treated as empty. Repeats within a text or between rows with the same id, including duplicate rows,
    are preserved. Null ids sort last. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text = null_to_empty().cast("binary")
    df = docs.select(
        col("doc_id").cast("long"),
        text.alias("text"),
        xxhash64("doc_id", text).alias("draw"),
    )
    df, total_bytes = salt_frequent_duplicates(
        df, length("text").cast("long") + _ROW_OVERHEAD_BYTES, block_bytes
    )
    processor = _BlockProcessor(
        window,
        max(
            math.ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        ),
    )

    block_id = pmod("draw", lit(processor.blocks)).cast("int").alias("block")
    blocks = df.select(block_id, "doc_id", ordering_id().alias("id"), "text").groupBy(
        "block"
    )

    anchors = blocks.applyInArrow(
        lambda rows: processor.offer_anchors(rows), _ANCHORS_SCHEMA
    )
    candidates = (
        anchors.groupBy("bucket")
        .applyInArrow(_find_duplicate_anchors, _CANDIDATES_SCHEMA)
        .groupBy("block")
    )
    window_hashes = blocks.cogroup(candidates).applyInArrow(
        lambda rows, matches: processor.name_windows(rows, matches), _WINDOWS_SCHEMA
    )
    duplicates = (
        window_hashes.groupBy("bucket")
        .applyInArrow(_find_duplicate_windows, _REPEATS_SCHEMA)
        .groupBy("block")
    )
    result = blocks.cogroup(duplicates).applyInArrow(
        lambda rows, matches: processor.cut(rows, matches), _RESULT_SCHEMA
    )
    return result.withColumn("clean_text", col("clean_text").cast("string"))


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block deduplication stages. Texts are sorted deterministically, and positions are block-wide word offsets."""

    window: int
    blocks: int

    def offer_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit one entry for each run of consecutive windows that share an anchor."""
        words, doc_offsets = _hash_block_words(_sort_documents(rows))
        starts = expand_ranges(
            doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - self.window + 1, 0)
        )
        anchors = compute_anchors(words, self.window)[starts]
        first = run_starts(anchors, starts - np.arange(len(starts)))
        anchors = anchors[first]
        counts = np.diff(first, append=len(starts))
        starts = starts[first]

        # Salt anchors that repeat within the block with the block id, which spreads a hot key across all buckets.
        order = np.argsort(anchors)
        group_starts = run_starts(anchors[order])
        group_sizes = np.diff(group_starts, append=len(order))
        distinct = order[group_starts]
        repeated = order[np.repeat(group_sizes > 1, group_sizes)]
        block_id = rows["block"][0]
        hashes = mix64(
            np.concatenate(
                [
                    anchors[distinct],
                    mix64(anchors[repeated]) + np.uint64(block_id.as_py()),
                ]
            )
        )
        indices = np.concatenate([distinct, repeated])
        fields = {"name": hashes, "start": starts[indices], "count": counts[indices]}
        batches = _group_by_destination(
            "bucket",
            self._bucket(hashes),
            **{key: _int32(value) for key, value in fields.items()},
        )
        return batches.append_column("block", pa.repeat(block_id, len(batches)))

    def name_windows(self, rows: pa.Table, candidates: pa.Table) -> pa.Table:
        """Emit a hash for each candidate window's first occurrence in the block, and back-references for the rest."""
        rows = _sort_documents(rows)
        words, doc_offsets = _hash_block_words(rows)
        is_candidate = np.zeros(len(words), bool)
        is_candidate[
            expand_ranges(
                flatten_lists(candidates["start"]), flatten_lists(candidates["count"])
            )
        ] = True
        starts = np.flatnonzero(is_candidate)
        ids = np.repeat(rows["id"].to_numpy(), np.diff(doc_offsets))[starts]
        high, low = hash_windows(words, starts, self.window)

        first_indices = _group_minimum(np.arange(len(starts)), high, low)
        is_first = first_indices == np.arange(len(starts))
        # The upper 32 bits of ``low`` select the bucket, so they are omitted from the shuffled hash.
        hashes = {"high": high[is_first].view(np.int64), "low": _int32(low[is_first])}
        batches = _group_by_destination(
            "bucket",
            self._bucket(low[is_first]),
            **hashes,
            id=ids[is_first],
            start=_int32(starts[is_first]),
        )

        block_id = rows["block"][0]
        ref_targets = np.where(
            ids > ids[first_indices], _CONFIRMED_REPEAT, starts[first_indices]
        )[~is_first]
        ref_buckets = np.full(len(ref_targets), block_id.as_py())
        backrefs = _group_by_destination(
            "bucket",
            ref_buckets,
            follower=_int32(starts[~is_first]),
            leader=_int32(ref_targets),
        )
        batches = pa.concat_tables([batches, backrefs], promote_options="default")
        return batches.append_column("block", pa.repeat(block_id, len(batches)))

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from the block's documents."""
        rows = _sort_documents(rows)
        dup_starts = flatten_lists(duplicates["start"])
        is_duplicate = np.isin(
            flatten_lists(duplicates["leader"]),
            np.append(dup_starts, _CONFIRMED_REPEAT),
        )
        starts = np.sort(
            np.concatenate(
                [dup_starts, flatten_lists(duplicates["follower"])[is_duplicate]]
            )
        ).astype(np.int64)

        results, doc_offset = [], 0
        for text in rows["text"]:
            words = text.as_py().split()
            lo, hi = starts.searchsorted((doc_offset, doc_offset + len(words)))
            spans = self._spans(starts[lo:hi] - doc_offset) if hi > lo else []
            bounds = [0, *chain.from_iterable(spans), len(words)]
            clean_text = b" ".join(
                chain.from_iterable(
                    words[a:b] for a, b in zip(bounds[::2], bounds[1::2])
                )
            )
            results.append(
                (
                    len(words),
                    sum(stop - start for start, stop in spans),
                    spans,
                    clean_text,
                )
            )
            doc_offset += len(words)

        types = pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32())), pa.binary()
        columns = [rows["doc_id"], *map(pa.array, zip(*results), types)]
        return pa.table(
            columns, ["doc_id", "n_words", "n_removed", "removed_spans", "clean_text"]
        )

    def _spans(self, starts: np.ndarray) -> list[tuple[int, int]]:
        breaks = [0, *np.flatnonzero(np.diff(starts) > self.window) + 1, len(starts)]
        return [
            (int(starts[lo]), int(starts[hi - 1]) + self.window)
            for lo, hi in pairwise(breaks)
        ]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) % np.uint64(self.blocks)


def _find_duplicate_anchors(bucket: pa.Table) -> pa.Table:
    """Return the entries whose anchor occurs more than once, grouped by source block."""
    _, inverse, counts = np.unique(
        flatten_lists(bucket["name"]), return_inverse=True, return_counts=True
    )
    is_duplicate = counts[inverse] > 1
    fields = {
        name: flatten_lists(bucket[name])[is_duplicate] for name in ("start", "count")
    }
    return _group_by_destination(
        "block", _source_block_ids(bucket)[is_duplicate], **fields
    )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return the windows that also occur in a document with a smaller id, passing back-references through."""
    ids = flatten_lists(bucket["id"])
    is_duplicate = ids > _group_minimum(
        ids, flatten_lists(bucket["high"]), flatten_lists(bucket["low"])
    )
    batches = _group_by_destination(
        "block",
        _source_block_ids(bucket)[is_duplicate],
        start=flatten_lists(bucket["start"])[is_duplicate],
    )
    backrefs = bucket.select(["block", "follower", "leader"]).drop_null()
    return pa.concat_tables([batches, backrefs], promote_options="default")


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("id", "ascending"), ("text", "ascending")])


def _hash_block_words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = [hash_words(text.as_py()) for text in rows["text"]]
    return np.concatenate(word_hashes), offsets([len(words) for words in word_hashes])


def _group_minimum(values: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return, for each entry, the minimum value among all entries with the same ``(high, low)`` hash."""
    order = np.lexsort((low, high))
    group_starts = run_starts(high[order], low[order])
    minima = np.empty_like(values)
    minima[order] = np.repeat(
        np.minimum.reduceat(values[order], group_starts),
        np.diff(group_starts, append=len(order)),
    )
    return minima


def _group_by_destination(
    key: str, destinations: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Group entries into one row per destination (column ``key``), collecting each field into an array."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    group_starts = run_starts(destinations[order])
    lists = {
        name: to_list_array(np.append(group_starts, len(order)), values[order])
        for name, values in fields.items()
    }
    return pa.table({key: _int32(destinations[order[group_starts]]), **lists})


def _source_block_ids(batches: pa.Table) -> np.ndarray:
    lengths = batches["start"].combine_chunks().value_lengths().fill_null(0)
    return np.repeat(batches["block"].to_numpy(), lengths)


def _int32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int32)

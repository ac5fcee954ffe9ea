"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

Winnowing keeps the minimum k-gram hash in each sliding window as a fingerprint. Identical windows select the same
k-gram at the same offset, so they are guaranteed to share a fingerprint, even though fewer than a third of all
positions are looked up. Each candidate match is then extended to the full window and verified word by word.

Matching does not shuffle the full text. A bitmap filter of the benchmark's fingerprints drops most document
fingerprints map-side, and the rest enter the join with only a few words of context.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from haulmetry.llm.lanes import NUM_SALT_BUCKETS
from haulmetry.llm.rows import (
    DOCUMENT_KEY,
    null_to_empty,
    pack_documents,
    unpack,
    join_document_results,
)
from haulmetry.llm.sieve import MAX_BYTES, build_bitmap_filter
from haulmetry.llm.text import (
    ascii_lower,
    count_covered,
    hash_part,
    indexes,
    let,
    ngram_hashes_with_positions,
    position_part,
    split_words,
)
from haulmetry.operators.skew import salted_join
from haulmetry.sources.scratch import materialize

# Regex character class contents: all non-alphanumeric ASCII characters. They are listed individually because Java
# matches single characters with a lookup table but tests ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())

_ROW_OVERHEAD_BYTES = 64
_POSITION_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Find every span of ``window`` consecutive words in a document that also occurs in a benchmark item.

    Both inputs need a ``text`` column. Matching ignores ASCII case and punctuation, and items shorter than ``window``
    must match in full. Adds ``n_words``, ``hit_spans`` (start word and length of each match), ``n_hit`` (number of
    words covered), ``item_ids`` (sorted and distinct) and ``contaminated``. ``gram`` and ``broadcast_bytes`` affect
    only performance: benchmark tables larger than ``broadcast_bytes`` are shuffled instead of broadcast.

    Null or empty text has no words and never matches. Items with a null ``item_id`` can match but are omitted from
    ``item_ids``. Rows with a null or duplicate ``doc_id`` are each evaluated on their own text. Other columns of
    ``docs`` are preserved unless a result column has the same name.
    """
    index = _BenchmarkIndex(benchmark, window, gram, broadcast_bytes)
    packed_df = pack_documents(
        docs,
        n_words=regexp_count(null_to_empty(), lit(f"[^{SEPARATORS}]+")).cast("long"),
    )
    candidates_df = packed_df.select(
        *DOCUMENT_KEY, inline(let(_tokenise(null_to_empty("row.text")), index.leads))
    )
    hits_df = index.hits(index.extended(candidates_df))

    # Compute all results in one projection so that Spark prunes unused document columns from the last shuffle.
    spans = coalesce("hit_spans", array())
    result_cols = {
        "hit_spans": spans,
        "n_hit": count_covered(
            spans, lambda span: span["start"], lambda span: span["length"]
        ),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": col("hit_spans").isNotNull(),
    }
    return unpack(
        join_document_results(packed_df, hits_df).withColumns(result_cols),
        "n_words",
        *result_cols,
    )


def winnow(words: Column, gram: int, guarantee: int) -> Column:
    """Return the distinct minima of ``ngram_hashes_with_positions`` over sliding windows of ``guarantee`` words."""
    max_offset = guarantee - gram

    def select_minima(hashes: Column) -> Column:
        def window_min(start: Column) -> Column:
            return least(
                hashes[start],
                *(hashes[start + offset] for offset in range(1, max_offset + 1)),
            )

        return array_distinct(transform(indexes(size(hashes) - max_offset), window_min))

    return (
        let(ngram_hashes_with_positions(words, gram), select_minima)
        if max_offset > 0
        else ngram_hashes_with_positions(words, guarantee)
    )


class _BenchmarkIndex:
    """An index of the benchmark's word windows and their fingerprints.

    Items shorter than ``window`` need a lower winnowing guarantee threshold. Their lengths are rounded down to a power
    of two, so documents need only a few winnowing passes however item lengths vary, and just one if no item is short.
    """

    def __init__(
        self, benchmark: DataFrame, window: int, gram: int, broadcast_bytes: int
    ):
        def build_windows(words: Column) -> Column:
            length = least(size(words), lit(window))
            starts = indexes(when(length > 0, size(words) - length + 1))
            return transform(starts, lambda start: _slice_words(words, start, length))

        windows_df = benchmark.select(
            "item_id",
            explode(let(_tokenise(null_to_empty()), build_windows)).alias("words"),
        )
        rounded_length = expr("shiftleft(1, length(bin(size(words))) - 1)")
        guarantee = when(size("words") == window, window).otherwise(rounded_length)
        self._windows = materialize(
            windows_df.withColumns(
                {"phrase": array_join("words", " "), "guarantee": guarantee}
            )
        )
        self._guarantees = sorted(
            row[0] for row in self._windows.select("guarantee").distinct().collect()
        ) or [window]
        self._gram = gram
        self._broadcast_bytes = broadcast_bytes
        self._before = max(window - gram, 0)
        self._window = window

        fingerprints_df = reduce(
            DataFrame.unionByName, map(self._fingerprints, self._guarantees)
        )
        location = struct(position_part(col("placed")).alias("offset"), "length")
        fingerprint = hash_part(col("placed")).alias("fingerprint")
        self._places = materialize(
            fingerprints_df.groupBy(fingerprint).agg(
                collect_set(location).alias("places")
            )
        )
        self._may_hit = build_bitmap_filter(
            self._places, "fingerprint", min(broadcast_bytes, MAX_BYTES)
        )

    def leads(self, words: Column) -> Column:
        """Return a document's candidate fingerprints, each with its ``position`` and context words (``around``)."""

        def build_candidate(packed_hash: Column) -> Column:
            position = position_part(packed_hash)
            context = _slice_words(
                words, position - self._before, lit(self._before + self._window)
            )
            return struct(
                hash_part(packed_hash).alias("fingerprint"),
                position.alias("position"),
                context.alias("around"),
            )

        fingerprints = concat(
            *(winnow(words, self._gram, guarantee) for guarantee in self._guarantees)
        )
        return transform(
            F.filter(
                fingerprints, lambda packed_hash: self._may_hit(hash_part(packed_hash))
            ),
            build_candidate,
        )

    def extended(self, candidates_df: DataFrame) -> DataFrame:
        """Extend each fingerprint match to its candidate window spans and extract the ``phrase`` in each span.

        A span that exceeds the document's bounds has fewer words than its ``length``, so it never matches a window.
        """
        matches_df = self._join(
            candidates_df,
            self._places,
            ["fingerprint"],
            size("places") * _POSITION_BYTES,
        )
        start = (col("position") - col("offset")).alias("start")
        phrase = array_join(
            F.slice("around", self._before + 1 - col("offset"), "length"), " "
        ).alias("phrase")
        return matches_df.select("*", inline("places")).select(
            *DOCUMENT_KEY, start, "length", phrase
        )

    def hits(self, phrases_df: DataFrame) -> DataFrame:
        """Return each document's spans that exactly match a benchmark window, along with the matching item ids."""
        windows_df = self._windows.select(
            "phrase", size("words").alias("length"), "item_id"
        ).distinct()
        row_bytes = octet_length("phrase") + octet_length(null_to_empty("item_id"))
        matches_by_doc = self._join(
            phrases_df, windows_df, ["phrase", "length"], row_bytes
        ).groupBy(*DOCUMENT_KEY)
        return matches_by_doc.agg(
            sort_array(collect_set(struct("start", "length"))).alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )

    def _fingerprints(self, guarantee: int) -> DataFrame:
        packed_hash = let(
            F.slice("words", 1, guarantee),
            lambda words: winnow(words, self._gram, guarantee),
        )[0]
        windows_df = self._windows.filter(col("guarantee") == guarantee)
        return windows_df.select(
            packed_hash.alias("placed"), size("words").alias("length")
        )

    def _join(
        self,
        corpus_df: DataFrame,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        row_bytes: Column,
    ) -> DataFrame:
        """Broadcast the benchmark lookup table if its estimated size fits the limit, otherwise use a salted join."""
        if (
            lookup_df.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        ) <= self._broadcast_bytes:
            return corpus_df.join(broadcast(lookup_df), list(join_keys))
        return salted_join(lookup_df, corpus_df, join_keys, NUM_SALT_BUCKETS)


def _tokenise(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    return transform(indexes(length), lambda offset: get(words, start + offset))

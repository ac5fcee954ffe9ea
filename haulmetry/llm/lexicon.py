"""Exact corpus word counts, and the bounded vocabulary used to encode words as model input symbols.

The most frequent words each get their own symbol. Every other word maps to its *shape*, a hash bucket of its first
and last byte, and receives a share of that symbol's probability proportional to its add-one smoothed count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, octet_length, when

from haulmetry.llm.arrays import Batches, to_list_array, offsets, slice_batches

END_TOKEN = ""
NUM_WORD_SHAPES = 256
ENCODED_COLUMNS = "symbols binary, n_tokens long, n_known long, log_counts double, log_shares double, unlisted array<string>"

_BYTES_PER_BATCH = 16 << 20
_MAX_LISTED_WORD_BYTES = 64
_BANDS_PER_DOUBLING = 4


def tokenise(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split each text into ASCII-lowercased words plus ``END_TOKEN``. Return the tokens and per-text offsets."""
    # Splitting leaves one empty string after trailing whitespace, which serves as the end token.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), END_TOKEN, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten().dictionary_encode(), tokens.offsets.to_numpy()


def count_words(texts_df: DataFrame) -> DataFrame:
    """Count the tokens in the ``text`` column, returning ``word``, ``shape`` and ``count``."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BYTES_PER_BATCH):
            tokens, _ = tokenise(batch["text"])
            words = tokens.dictionary
            yield pa.record_batch(
                {
                    "word": words,
                    "shape": _word_shapes(words),
                    "count": np.bincount(tokens.indices),
                }
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "word string, shape int, count long"
    )
    return partial_counts_df.groupBy("word", "shape").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Lexicon:
    """The subset of the word counts that is small enough to broadcast.

    ``words`` is the vocabulary (the *listed* words) by descending count, with ``END_TOKEN`` first. The symbols are
    the first ``shortlist`` words followed by the shapes. ``masses`` holds the sum of add-one smoothed word counts for
    each symbol, and ``numbers`` maps each symbol to its id in descending order of mass.
    """

    words: pa.Array
    counts: np.ndarray
    shortlist: int
    masses: np.ndarray
    numbers: np.ndarray
    total_tokens: int
    distinct_tokens: int

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, shortlist_size: int, max_words: int
    ) -> Lexicon:
        """Select up to ``max_words`` short words from ``count_words``, using a histogram to avoid a global sort."""
        is_eligible = (octet_length("word") <= _MAX_LISTED_WORD_BYTES) & (
            col("word") != END_TOKEN
        )
        band = when(is_eligible, floor(log2("count") * _BANDS_PER_DOUBLING)).otherwise(
            -1
        )
        histogram = (
            counts_df.groupBy(band, "shape").agg(count("*"), F.sum("count")).toArrow()
        )
        bands, shapes, num_words, num_tokens = (
            column.to_numpy() for column in histogram.columns
        )
        words_at_or_above = np.cumsum(
            np.bincount(bands[bands >= 0], num_words[bands >= 0])[::-1]
        )[::-1]
        min_band = int(np.count_nonzero(words_at_or_above > max_words))

        vocab = (
            counts_df.filter((band >= min_band) | (col("word") == END_TOKEN))
            .select("word", "count")
            .toArrow()
        )
        is_end = pc.equal(vocab["word"], END_TOKEN)
        end_row = {
            "word": [END_TOKEN],
            "count": [sum(vocab.filter(is_end)["count"].to_pylist())],
        }
        word_rows = vocab.filter(pc.invert(is_end)).sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        vocab = pa.concat_tables([pa.table(end_row, vocab.schema), word_rows])
        words = vocab["word"].combine_chunks()
        counts = vocab["count"].to_numpy()

        shortlist_size = min(shortlist_size, len(vocab))
        top_counts = counts[:shortlist_size]
        top_masses = np.bincount(
            _word_shapes(words[:shortlist_size]),
            top_counts + (top_counts > 0),
            NUM_WORD_SHAPES,
        )
        masses = (
            np.concatenate(
                [
                    top_counts,
                    np.bincount(shapes, num_tokens + num_words, NUM_WORD_SHAPES)
                    - top_masses,
                ]
            )
            + 1.0
        )
        symbol_ids = np.argsort(np.argsort(-masses, kind="stable")).astype(np.int16)
        return cls(
            words,
            counts,
            shortlist_size,
            masses,
            symbol_ids,
            int(num_tokens.sum()),
            int(num_words.sum()),
        )

    def encode(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``ENCODED_COLUMNS``, treating out-of-vocabulary words as unseen.

        ``symbols`` holds packed 16-bit ids. ``log_counts`` sums log10(count + 1) over all tokens, and
        ``log_shares`` sums log10 of each token's probability given its symbol.
        """
        for batch in slice_batches(batches, "text", _BYTES_PER_BATCH):
            tokens, text_offsets = tokenise(batch["text"])
            words, indices = tokens.dictionary, tokens.indices.to_numpy()
            ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
            counts = np.append(self.counts, 0)[ranks]
            symbols = np.where(
                ranks < self.shortlist, ranks, self.shortlist + _word_shapes(words)
            )

            def sum_per_text(word_values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(word_values[indices], text_offsets[:-1])

            symbol_ids = self.numbers[symbols][indices]
            is_oov = ranks == len(self.words)
            columns = {
                "symbols": pa.array(
                    [ids.tobytes() for ids in np.split(symbol_ids, text_offsets[1:-1])],
                    pa.binary(),
                ),
                "n_tokens": np.diff(text_offsets).astype(np.int64),
                "n_known": sum_per_text(counts > 0),
                "log_counts": sum_per_text(np.log10(counts + 1)),
                "log_shares": sum_per_text(
                    np.log10((counts + 1) / self.masses[symbols])
                ),
                "unlisted": to_list_array(
                    offsets(sum_per_text(is_oov)), words.take(indices[is_oov[indices]])
                ),
            }
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *columns.values()],
                [*passthrough.schema.names, *columns],
            )


def _word_shapes(words: pa.Array) -> np.ndarray:
    padded = pc.binary_join_element_wise(words, " ", "")
    byte_offsets = offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8)
    first_byte = data[byte_offsets[:-1]]
    last_byte = data[np.maximum(byte_offsets[1:] - 2, byte_offsets[:-1])]
    return (first_byte.astype(np.int32) * 29 + last_byte) % NUM_WORD_SHAPES

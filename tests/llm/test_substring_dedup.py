"""Tests for recompression anchors and substring deduplication over word windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulmetry.llm.recompression import compute_anchors, hash_words
from haulmetry.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    collect_multiset,
    make_documents,
    make_edge_case_rows,
    place,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

# Repeating short phrases from a small vocabulary produces runs at every level of the parse.
PHRASE_STRATEGY = st.tuples(
    st.lists(st.sampled_from("abcd"), min_size=1, max_size=4), st.integers(1, 5)
)
WORDS_STRATEGY = st.lists(PHRASE_STRATEGY, max_size=10).map(
    lambda phrases: [word for phrase, repeats in phrases for word in phrase * repeats]
)


def brute_force_deduplicate(rows, window: int) -> Counter:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_seen: dict[tuple, tuple] = {}
    for doc_id, words in sorted(tokenized_docs, key=lambda doc: place(doc[0])):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), place(doc_id))

    def deduplicate_document(doc_id, words):
        duplicate_starts = (
            i
            for i in range(len(words) - window + 1)
            if first_seen[tuple(words[i : i + window])] < place(doc_id)
        )
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        clean_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        return doc_id, len(words), len(removed_indices), clean_text.decode()

    return Counter(deduplicate_document(*doc) for doc in tokenized_docs)


@settings(max_examples=400, deadline=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY, WORDS_STRATEGY, st.integers(1, 30))
def test_identical_windows_get_same_anchors_regardless_of_context(
    prefix, shared, suffix, window
):
    standalone_anchors = compute_anchors(hash_words(" ".join(shared).encode()), window)
    embedded_anchors = compute_anchors(
        hash_words(" ".join(prefix + shared + suffix).encode()), window
    )
    assert (
        embedded_anchors[len(prefix) : len(prefix) + len(standalone_anchors)].tolist()
        == standalone_anchors.tolist()
    )


def test_distinct_anchors_are_far_fewer_than_windows():
    word_hashes = hash_words(generate_text(1, 70_000).encode())
    assert len(np.unique(compute_anchors(word_hashes, 13))) < 0.36 * len(word_hashes)
    assert len(np.unique(compute_anchors(word_hashes, 50))) < 0.1 * len(word_hashes)


@pytest.mark.parametrize(
    "window, block_bytes", [(13, 16 << 20), (13, 20_000), (2, 16 << 20), (40, 16 << 20)]
)
def test_edge_cases_and_injected_duplicates_match_brute_force(
    spark, window, block_bytes
):
    rng = random.Random(window)
    passages = [
        generate_text(seed, 60, vocab_size).split()
        for seed, vocab_size in enumerate((1, 2, 3, 50, 9000, 9000))
    ]

    def make_line(seed):
        start = rng.randrange(15)
        length = window + rng.randint(-1, 3)
        return " ".join(
            [
                generate_text(seed, rng.randrange(9)),
                *rng.choice(passages)[start : start + length],
            ]
        )

    rows = make_edge_case_rows() + [
        (rng.randrange(150), "\n".join(make_line(100 * n + k) for k in range(3)))
        for n in range(1, 200)
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(make_documents(spark, rows)), window, block_bytes
    )
    assert collect_multiset(
        result_df, "doc_id", "n_words", "n_removed", "clean_text"
    ) == brute_force_deduplicate(rows, window)


def test_reports_removed_spans_and_shuffles_text_once(spark):
    rows = [(1, "a b c d x y z"), (2, "q a b c d r x y z a b c"), (3, "d r x")]
    result_df = remove_repeated_substrings(make_documents(spark, rows), window=3)
    actual = {
        row.doc_id: (row.removed_spans, row.clean_text) for row in result_df.collect()
    }
    assert actual == {
        1: ([], "a b c d x y z"),
        2: ([[1, 5], [6, 12]], "q r"),
        3: ([[0, 3]], ""),
    }
    assert get_physical_plan(result_df).count("ReusedExchange") == 2


def test_duplicate_rows_exceeding_block_size_match_brute_force(spark):
    passage = generate_text(1, 20)
    rows = (
        [(5, f"{passage} {generate_text(2, 20)}")] * 200
        + [(None, passage)] * 200
        + [(None, None)] * 200
    )
    rows += [(3, generate_text(2, 15)), (9, f"{generate_text(3, 5)} {passage}")]
    result_df = remove_repeated_substrings(
        make_documents(spark, rows), block_bytes=8000
    )
    assert collect_multiset(
        result_df, "doc_id", "n_words", "n_removed", "clean_text"
    ) == brute_force_deduplicate(rows, 13)


def test_empty_table(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []

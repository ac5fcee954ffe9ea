"""Tests for chunked BPE encoding and decoding, compared with tiktoken on the full text."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from haulmetry.llm.bpe import decode_tokens, encode_chunk, encode_texts, stitch
from haulmetry.llm.queries import load_production_vocabulary
from haulmetry.llm.vocabulary import SPLIT_PATTERN, PieceCoder
from tests.llm.corpus import (
    collect_multiset,
    make_documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)

# Fragments that the split pattern matches differently depending on the adjacent characters.
FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "l",
    "re",
    "the",
    " ",
    "  ",
    "\n",
    "\t",
    "7",
    "!",
    "é",
    "\u0558",
    "\U0001f69a",
    "\x1c",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="module")
def coder(vocabulary):
    return PieceCoder(vocabulary)


@pytest.fixture(scope="module")
def whole(vocabulary):
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 14),
    st.integers(0, 4),
)
def test_chunked_encoding_matches_full_text_encoding(
    coder, whole, text, chunk_size, overlap
):
    starts = range(0, len(text), chunk_size)
    chunks = [
        {
            "run_up": text[max(start - overlap, 0) : start],
            "own": text[start : start + chunk_size],
        }
        for start in starts
    ]
    packed_ids = stitch(coder, [encode_chunk(coder, chunk) for chunk in chunks])
    assert memoryview(packed_ids).cast("i").tolist() == whole.encode_ordinary(text)


@pytest.mark.parametrize("chunk_chars, overlap", [(32_768, 64), (50, 4), (201, 0)])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, vocabulary, whole, chunk_chars, overlap
):
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                "ab" * 40_000,
                "x" + " " * 500 + "y",
                "<|endoftext|>",
                "".join(FRAGMENTS) * 9,
            ]
        ),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents(spark, rows)),
        vocabulary,
        chunk_chars,
        overlap,
    )
    expected = Counter(
        (doc_id, tuple(whole.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert (
        collect_multiset(
            decode_tokens(encoded_df, vocabulary), "doc_id", "token_ids", "decoded"
        )
        == expected
    )


def test_decoding_returns_raw_bytes_or_null_for_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    cases = {
        (lead_byte_id,): b"\xc3",
        (): b"",
        None: None,
        (lead_byte_id, None): None,
        (-1,): None,
        (lead_byte_id, 10**6): None,
    }
    tokens_df = table(
        spark, pa.schema({"token_ids": pa.list_(pa.int32())}), zip(cases)
    ).coalesce(1)
    assert collect_multiset(
        decode_tokens(tokens_df, vocabulary), "token_ids", "decoded"
    ) == Counter(cases.items())


def test_empty_table(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )

"""Tests for the byte-level CNN and document quality classification."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulmetry.llm.byte_cnn import ByteCnn, CnnSettings
from haulmetry.llm.quality_classifier import fit_quality_model, score_quality
from haulmetry.llm.training import zero_weights
from tests.llm.corpus import (
    collect_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
SMALL_CNN_SETTINGS = CnnSettings(
    chunk_bytes=32, overlap_bytes=4, filters=8, hidden=4, steps=150
)


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate synthetic low-quality text in uppercase with excessive punctuation."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


@given(st.binary(max_size=200))
def test_chunks_cover_every_convolution_window(text):
    chunks = SMALL_CNN_SETTINGS.chunks(text)
    assert chunks and all(
        len(chunk) == SMALL_CNN_SETTINGS.chunk_bytes for chunk in chunks
    )
    windows = (
        text[start : start + SMALL_CNN_SETTINGS.filter_bytes]
        for start in range(len(text))
    )
    assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        SMALL_CNN_SETTINGS,
        rng.normal(0, 0.3, len(zero_weights(SMALL_CNN_SETTINGS.shapes()))),
    )
    chunks = rng.integers(256, size=(6, 32), dtype=np.uint8)
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(weights):
        scores = replace(network, weights=weights).probabilities(chunks, np.full(3, 2))
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for step in rng.normal(0, 1e-7, (5, len(network.weights))):
        loss_delta = (
            compute_loss(network.weights + step) - compute_loss(network.weights - step)
        ) / 2
        assert network.gradient(chunks, labels) @ step == pytest.approx(
            loss_delta, rel=1e-4
        )


def test_learns_from_labels_and_scores_long_texts_without_truncation(spark):
    rows = [
        (n, generate_low_quality_text(n, 30) if n % 3 == 0 else generate_text(n, 30))
        for n in range(120)
    ]
    labels = [(n, int(n % 3 != 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (5000, 0),
    ]
    model = fit_quality_model(
        make_documents(spark, rows),
        table(spark, LABELS_SCHEMA, labels),
        max_examples=50,
        settings=SMALL_CNN_SETTINGS,
    )

    held_out_rows = rows[60:] + [
        (300, f"{generate_text(1, 2000)} {generate_low_quality_text(1, 20_000)}"),
        (301, f"{generate_low_quality_text(1, 2000)} {generate_text(1, 20_000)}"),
    ]
    scores = dict(
        collect_multiset(
            score_quality(make_documents(spark, held_out_rows), model),
            "doc_id",
            "score",
        ).keys()
    )
    assert all((score > 0.5) == (doc_id % 3 != 0) for doc_id, score in scores.items())


def test_edge_case_scores_depend_only_on_text(spark):
    docs_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    model = fit_quality_model(
        docs_df,
        table(spark, LABELS_SCHEMA, [(900, 0), (910, 1), (911, 1), (911, 0)]),
        settings=SMALL_CNN_SETTINGS,
    )
    scored_rows = score_quality(docs_df, model).select("text", "score").collect()
    score_by_text = {row.text or "": row.score for row in scored_rows}
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1
        and row.score == pytest.approx(score_by_text[row.text or ""])
        for row in scored_rows
    )


def test_scores_default_to_one_half_without_training_examples(spark):
    model = fit_quality_model(
        make_documents(spark, []),
        table(spark, LABELS_SCHEMA, []),
        settings=SMALL_CNN_SETTINGS,
    )
    assert score_quality(make_documents(spark, []), model).collect() == []
    assert collect_multiset(
        score_quality(make_documents(spark, [(1, "text"), (2, None)]), model), "score"
    ) == {(0.5,): 2}

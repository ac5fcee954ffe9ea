"""Tests for the GRU language model and document scoring."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from haulmetry.llm.gru import Gru, GruSettings
from haulmetry.llm.lexicon import NUM_WORD_SHAPES
from haulmetry.llm.lm_scoring import ModelSettings, score_documents
from tests.llm.corpus import (
    collect_multiset,
    make_documents,
    make_edge_case_rows,
    place,
    generate_text,
    with_conflicting_columns,
)

SYMBOLS, END = 12, 3


def make_random_network(window: int = 5) -> Gru:
    network = Gru.untrained(
        np.arange(SYMBOLS, 0.0, -1) ** 4,
        END,
        GruSettings(hidden=4, classes=5, window=window),
    )
    return replace(
        network,
        weights=np.random.default_rng(0)
        .normal(0, 0.7, len(network.weights))
        .astype(np.float32),
    )


def compute_log_likelihoods(network: Gru, *sequences: list[int]) -> np.ndarray:
    return network.log_likelihoods(
        np.concatenate(sequences).astype(np.int16),
        np.array([len(sequence) for sequence in sequences]),
    )


def test_class_factored_probabilities_sum_to_one():
    network = make_random_network()
    prefix = [5, 0, 7, 7, 1, 9]
    joint_log_probs = [
        compute_log_likelihoods(network, [*prefix, symbol])[0]
        for symbol in range(SYMBOLS)
    ]
    assert np.exp(
        joint_log_probs - compute_log_likelihoods(network, prefix)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_hidden_state_persists_across_windows_and_resets_between_sequences():
    rng = random.Random(1)
    sequences = [
        [*rng.choices([0, 1, 2, 4, 8, 11], k=length), END]
        for length in (0, 40, 3, 17, 9, 1, 22)
    ]
    single_window_scores = [
        compute_log_likelihoods(make_random_network(window=64), sequence)[0]
        for sequence in sequences
    ]
    assert compute_log_likelihoods(
        make_random_network(window=3), *sequences
    ) == pytest.approx(single_window_scores, rel=1e-5)


def test_gradient_matches_finite_differences():
    network = make_random_network(window=8)
    sequences = [[0, 5, END, 11, 1, END], [7, 7, 2, 9, 0, END]]
    targets = np.array(sequences, np.int16).T
    inputs = np.concatenate([[[END, END]], targets[:-1]])
    gradient, _ = network.gradient(inputs, targets, np.zeros((4, 2), np.float32))

    def compute_loss(weights):
        return (
            -compute_log_likelihoods(
                replace(network, weights=weights), *sequences
            ).sum()
            / targets.size
        )

    steps = 0.01 * np.eye(len(gradient), dtype=np.float32)
    numerical_gradient = [
        (compute_loss(network.weights + step) - compute_loss(network.weights - step))
        / 0.02
        for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=2e-4)


@pytest.mark.parametrize("max_listed_words", [5, 1 << 19], ids=["joined", "broadcast"])
def test_edge_case_counts_are_exact_and_untrained_network_matches_unigram_model(
    spark, max_listed_words
):
    rows = make_edge_case_rows() + [
        (n, f"{generate_text(n, 30, 10 + 9 * n)} {'x' * 80} ONE") for n in range(30)
    ]
    settings = ModelSettings(
        GruSettings(learning_rate=0.0), 20, 1, max_listed_words=max_listed_words
    )
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    result = score_documents(docs_df, col("doc_id") % 3 == 0, settings).collect()

    tokenized_docs = [
        (n, n is not None and n % 3 == 0, [*(text or "").encode().lower().split(), b""])
        for n, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )

    def build_expected_row(doc_id, held_out, tokens):
        log_count_sum = sum(math.log10(counts[token] + 1) for token in tokens)
        smoothed_total = counts.total() + len(counts)
        base_score, model_score = (
            log_count_sum - len(tokens) * math.log10(smoothed_total + oov_buckets)
            for oov_buckets in (1, NUM_WORD_SHAPES)
        )
        num_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            held_out,
            len(tokens),
            num_known,
            counts.total(),
            pytest.approx(base_score),
            pytest.approx(model_score, rel=1e-5),
        )

    def sort_rows(scored_rows):
        return sorted(map(tuple, scored_rows), key=lambda row: (place(row[0]), row[2]))

    assert sort_rows(result) == sort_rows(
        build_expected_row(*doc) for doc in tokenized_docs
    )


def test_shard_averaged_model_learns_dependencies_that_require_hidden_state(spark):
    def generate_paired_tags(seed):
        keys = random.Random(seed).choices("abcd", k=40)
        return " ".join(f"open{key} and then close{key}" for key in keys)

    rows = [(n, generate_paired_tags(n)) for n in range(1200)] + [
        (-1, generate_paired_tags(0).replace("closea", "closeb"))
    ]
    settings = ModelSettings(
        GruSettings(tracks=8, learning_rate=0.03), stages=3, shard_tokens=30_000
    )
    result_df = score_documents(
        make_documents(spark, rows), col("doc_id") < 9, settings
    )
    scores = {row.doc_id: row for row in result_df.collect()}
    assert all(0.3 * scores[n].base_score < scores[n].score < 0 for n in range(9))
    assert scores[-1].score < scores[0].score - 5


def test_duplicate_rows_exceeding_shard_size_are_all_counted(spark):
    rows = [(1, generate_text(1, 9))] * 300 + [(2, generate_text(2, 4))]
    result_df = score_documents(
        make_documents(spark, rows), settings=ModelSettings(stages=1, shard_tokens=500)
    )
    actual = collect_multiset(result_df, "doc_id", "train_tokens", "n_known")
    assert actual == {(1, 3005, 10): 300, (2, 3005, 5): 1}


def test_empty_table_and_empty_training_set(spark):
    assert score_documents(make_documents(spark, [])).collect() == []
    (row,) = score_documents(make_documents(spark, [(1, "a b")]), lit(True)).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -20 < row.score < 0

"""Tests for winnowing and benchmark contamination detection, using synthetic benchmark items."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, transform, xxhash64

from haulmetry.llm.decontamination import find_contamination, winnow
from haulmetry.llm.sieve import build_bitmap_filter
from haulmetry.llm.text import let, position_part, split_words
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    collect_multiset,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(rows, items) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))

    def build_expected_row(doc_id, text):
        words = tokenize_words(text)
        spans = (
            (pos, tuple(words[pos : pos + size]))
            for size in ngram_sizes
            for pos in range(len(words) - size + 1)
        )
        hits = [(start, ngram) for start, ngram in spans if ngram in item_ids_by_ngram]
        covered_positions = {
            start + offset for start, ngram in hits for offset in range(len(ngram))
        }
        matched_ids = sorted(
            {matched_id for _, ngram in hits for matched_id in item_ids_by_ngram[ngram]}
            - {None}
        )
        return (
            doc_id,
            len(words),
            len(covered_positions),
            tuple(matched_ids),
            bool(hits),
        )

    return Counter(build_expected_row(*row) for row in rows)


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0, "gram": 8}], ids=["broadcast", "shuffled"]
)
def test_edge_case_rows_and_variable_length_items_match_brute_force(spark, options):
    rng = random.Random(3)
    items = [(n, generate_text(500 + n, n)) for n in range(1, 25)] + [
        (30, generate_text(1, 40, 2)),
        (31, "a " * 12),
        (32, "École"),
    ]
    items += [
        (20, generate_text(520, 20)),
        (40, generate_text(520, 15)),
        (None, generate_text(600, 12)),
        (41, None),
        (42, "?!"),
        (43, "two"),
    ]

    def generate_text_with_excerpt(seed):
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice((0, 0, 1, 3))
        excerpt = rng.choice((" ", ", ", "-\n")).join(
            words[start : start + rng.randint(8, 12)]
        )
        return f"{generate_text(seed, rng.randrange(7))} {excerpt.upper()}"

    rows = make_edge_case_rows() + [
        (n, " ".join(generate_text_with_excerpt(1000 * n + k) for k in range(2)))
        for n in range(1, 150)
    ]
    docs_df, benchmark_df = (
        with_conflicting_columns(df)
        for df in (make_documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items))
    )
    result_df = find_contamination(docs_df, benchmark_df, **options)
    assert collect_multiset(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force_decontaminate(rows, items)


def test_winnowing_selects_sparse_positions_covering_every_window(spark):
    fingerprints_col = let(split_words(col("text")), lambda words: winnow(words, 5, 10))
    positions = (
        make_documents(spark, [(1, generate_text(1, 3000))])
        .select(transform(fingerprints_col, position_part))
        .first()[0]
    )
    assert len(positions) < 1000
    assert all(
        not set(positions).isdisjoint(range(start, start + 6))
        for start in range(3000 - 9)
    )


def test_reports_hit_spans_without_python_udfs(spark):
    docs_df = make_documents(spark, [(1, f"x y {generate_text(1, 11)} z")])
    result_df = find_contamination(
        docs_df, table(spark, BENCHMARK_SCHEMA, [(5, generate_text(1, 30))])
    )
    assert collect_multiset(result_df, "hit_spans", "n_hit") == {
        (((2, 10), (3, 10)), 11): 1
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_unused_columns_are_pruned(spark, tmp_path):
    make_documents(spark, [(1, "x")]).write.parquet(f"{tmp_path}/docs")
    result_df = find_contamination(
        spark.read.parquet(f"{tmp_path}/docs"),
        table(spark, BENCHMARK_SCHEMA, [(1, "x")]),
    )
    assert "source" not in get_physical_plan(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_hits_are_verified_without_shuffling_texts(spark, tmp_path, options):
    make_documents(spark, [(1, generate_text(1, 30))]).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 12))])
    result_df = find_contamination(docs_df, benchmark_df, **options).select(
        "doc_id", "n_words", "n_hit"
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        re.search(r"\b(text|row)#", columns) for columns in exchange_inputs
    )
    assert collect_multiset(result_df, "n_words", "n_hit") == {(30, 12): 1}


def test_window_truncated_at_document_boundary_does_not_match(spark):
    words = generate_text(1, 10).split()
    rows = [(1, " ".join(words[1:])), (2, " ".join(words[:-1])), (3, " ".join(words))]
    result_df = find_contamination(
        make_documents(spark, rows),
        table(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))]),
    )
    assert collect_multiset(result_df, "doc_id", "n_hit") == {
        (1, 0): 1,
        (2, 0): 1,
        (3, 10): 1,
    }


@pytest.mark.parametrize(
    "max_bytes, most_strangers", [(1 << 20, 500), (800, 4000), (0, 20_000)]
)
def test_bitmap_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_strangers
):
    hashes_df = spark.range(21_000).select(
        (col("id") < 1000).alias("own"), xxhash64("id").alias("value")
    )
    might_contain = build_bitmap_filter(hashes_df.where("own"), "value", max_bytes)
    match_counts = collect_multiset(hashes_df.where(might_contain(col("value"))), "own")
    assert match_counts[(True,)] == 1000
    assert match_counts[(False,)] <= most_strangers


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "x")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents(spark, [(1, "x")]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_multiset(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == {(1, 0, (), False): 1}

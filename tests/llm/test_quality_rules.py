"""Tests for text statistics and per-host removal of frequent (boilerplate) lines."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from haulmetry.llm.quality_rules import (
    STATISTICS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpus import (
    collect_multiset,
    make_documents,
    make_edge_case_rows,
    generate_lines,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "Copyright 2024 by the owners of this site"


def reference_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(covered_positions),
    )


def test_edge_case_statistics_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (seed, generate_text(seed, 80, vocabulary=2 + seed) + " <a|b> #")
        for seed in range(20)
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, rows))
    )

    def build_expected_row(doc_id, text):
        stats = reference_statistics(text)
        failed = stats[0] < 50 or 2 * stats[-1] > stats[0]
        return doc_id, *stats, failed, not failed, text or "", "extra"

    actual = collect_multiset(
        result_df, "doc_id", *STATISTICS, "base_failed", "kept", "clean_text", "host"
    )
    assert actual == Counter(build_expected_row(*row) for row in rows)


def test_base_thresholds_use_strict_inequalities(spark):
    repeated_words = " ".join(["x"] * 25)
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{repeated_words} {generate_text(1, 25)}",
        f"{repeated_words} x {generate_text(1, 25)}",
    ]
    actual = collect_multiset(
        apply_quality_rules(make_documents(spark, enumerate(texts))),
        "doc_id",
        "base_failed",
    )
    assert sorted(actual) == [(0, True), (1, False), (2, False), (3, True)]


def test_removes_frequent_lines_per_host_and_rejects_documents_with_too_little_text_left(
    spark,
):
    variants = [
        FOOTER,
        FOOTER.upper(),
        FOOTER.replace("2024", "7"),
        f"  {FOOTER}\r",
        FOOTER,
    ]
    rows = [
        (n, f"{generate_text(n, 60)}\n\n{footer}", "big")
        for n, footer in enumerate(variants)
    ]
    rows += [(n, f"{generate_text(n, 60)}\n\n{FOOTER}", "small") for n in range(10, 15)]
    rows += [
        (n, f"{generate_text(99, 56)}\n{generate_text(n, 23 + n % 2)}", None)
        for n in range(20, 26)
    ]
    rows += [(5, f"{FOOTER}\n{generate_text(5, 60)}\n{FOOTER}", "big")]
    result = {
        row.doc_id: row
        for row in apply_quality_rules(make_documents(spark, rows)).collect()
    }

    assert [result[n].clean_text for n in range(6)] == [
        f"{generate_text(n, 60)}\n" for n in range(5)
    ] + [generate_text(5, 60)]
    assert (result[5].n_removed_lines, result[5].n_removed_words, result[5].kept) == (
        2,
        16,
        True,
    )
    assert all(result[n].clean_text == result[n].text for n in range(10, 15))
    assert [(result[n].base_failed, result[n].kept) for n in (20, 21)] == [
        (False, False),
        (False, True),
    ]


def test_duplicates_count_once_and_frequency_threshold_scales_with_host_size(spark):
    rows = [(n, generate_text(0, 60)) for n in range(30)]
    rows += [
        (n, generate_text(n, 60) + f"\n{FOOTER}" * (n < 40)) for n in range(30, 70)
    ]
    docs_df = make_documents(spark, rows)
    strict_df, lenient_df = (
        apply_quality_rules(docs_df, limits=QualityThresholds(max_line_share=share))
        for share in (0.2, 0.25)
    )
    assert collect_multiset(strict_df, "kept", "n_removed_lines") == {
        (True, 0): 60,
        (True, 1): 10,
    }
    assert collect_multiset(lenient_df, "kept", "n_removed_lines") == {(True, 0): 70}


def test_removes_line_above_max_document_count_regardless_of_host_share(spark):
    suffixes = (
        [f"\n{FOOTER}"] * 11
        + ["\nA saying that just ten documents quote"] * 10
        + [""] * 2979
    )
    result_df = apply_quality_rules(
        make_documents(
            spark,
            [(n, generate_text(n, 8) + suffix) for n, suffix in enumerate(suffixes)],
        )
    )
    modified_rows = collect_multiset(
        result_df.where("n_removed_lines > 0"),
        "doc_id",
        "clean_text",
        "n_removed_words",
    )
    assert modified_rows == {(n, generate_text(n, 8), 8): 1 for n in range(11)}


def test_removes_large_number_of_frequent_lines(spark):
    boilerplate = "\n".join(generate_lines(1, 20_000, words=2))
    result_df = apply_quality_rules(
        make_documents(
            spark, [(n, f"{boilerplate}\n{generate_text(n, 5)}") for n in range(6)]
        )
    )
    assert collect_multiset(result_df, "clean_text", "n_removed_lines", "kept") == {
        (generate_text(n, 5), 20_000, False): 1 for n in range(6)
    }


def test_empty_table_no_python_udfs_and_invalid_threshold(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(apply_quality_rules(make_documents(spark, [(1, "x")]))),
    )
    with pytest.raises(ValueError):
        QualityThresholds(max_line_share=0)

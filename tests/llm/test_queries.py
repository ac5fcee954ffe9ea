"""Integration tests for the corpus queries on a full dataset."""

from __future__ import annotations

import hashlib
import zlib

import pytest
import tiktoken
from pyspark.sql.functions import col

from haulmetry.llm import __main__ as command_line
from haulmetry.llm import queries, statements
from haulmetry.llm.vocabulary import SPLIT_PATTERN
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import collect_multiset
from tests.llm.test_simhash import reference_simhash


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.quality_rule_verdicts, statements.QUALITY_RULE_VERDICTS_SQL),
        (queries.repeated_substrings, statements.REPEATED_SUBSTRINGS_SQL),
        (queries.warc_round_trip, statements.WARC_ROUND_TRIP_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


def test_quality_is_predicted_for_held_out_documents(spark, data_dir, texts):
    scores = queries.quality_scores(spark, data_dir).collect()
    labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert {row.doc_id: row.held_out for row in scores} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in texts
    }
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    scores = queries.language_model_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in scores} == {
        n: zlib.crc32(b"%d" % n) % 7 == 2 for n in texts
    }
    beats_baseline = [row.score > row.base_score for row in scores if row.held_out]
    assert sum(beats_baseline) >= 0.9 * len(beats_baseline) > 0


def test_fingerprints_are_formatted_as_sixteen_hex_digits(spark, data_dir, texts):
    groups = queries.near_duplicate_groups(spark, data_dir).collect()
    assert sorted(row.doc_id for row in groups) == sorted(texts)
    sample = sorted(groups, key=lambda row: row.fingerprint)[::25]
    assert all(
        row.fingerprint == f"{reference_simhash(texts[row.doc_id]) % (1 << 64):016x}"
        for row in sample
    )
    assert len({(texts[row.doc_id], row.component_id) for row in groups}) == len(
        set(texts.values())
    )


def test_token_digests_match_full_text_encoding(spark, data_dir, texts):
    ranks = queries.load_production_vocabulary().ranks
    reference_encoder = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def build_expected_row(doc_id, text):
        token_ids = reference_encoder.encode_ordinary(text)
        return (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, token_ids)), text)
            ),
        )

    assert sorted(queries.token_round_trip(spark, data_dir).collect()) == sorted(
        map(build_expected_row, texts, texts.values())
    )


def test_templates_block_suspect_hosts_and_allow_others(spark, data_root):
    unmatched_df = queries.url_verdicts(spark, f"{data_root}/sf0.1").filter(
        "rule IS NULL"
    )
    is_suspect = (
        col("host").rlike(rf"\b({'|'.join(queries.SUSPECT_WORDS)})\b").alias("suspect")
    )
    counts = collect_multiset(
        unmatched_df.select(is_suspect, "verdict"), "suspect", "verdict"
    )
    assert counts[True, "block"] > counts[True, "allow"]
    assert counts[False, "block"] <= 0.01 * counts[False, "allow"]


def test_cli_writes_empty_text_for_long_duplicates(
    spark, data_dir, texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["repeated_line_blocks", "--data-dir", data_dir, "--output", f"{tmp_path}/out"]
    )
    cleaned_texts = dict(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "text").collect()
    )
    first_id_by_text = {texts[doc_id]: doc_id for doc_id in sorted(texts, reverse=True)}
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_id_by_text[text] != doc_id and len(text) > 500
    ]
    assert cleaned_texts.keys() == texts.keys() and {
        cleaned_texts[doc_id] for doc_id in duplicate_ids
    } == {""}

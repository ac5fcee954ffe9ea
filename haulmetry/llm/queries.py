"""Named queries that run the corpus operators on a dataset with their production parameters.

A dataset is a folder with ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<table>.parquet``. Where an
operator returns long texts or lists, the query reports their SHA-256, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from haulmetry.llm.bpe import decode_tokens, encode_texts
from haulmetry.llm.decontamination import find_contamination
from haulmetry.llm.line_dedup import remove_repeated_blocks
from haulmetry.llm.lm_scoring import score_documents
from haulmetry.llm.quality_classifier import fit_quality_model, score_quality
from haulmetry.llm.quality_rules import STATISTICS, apply_quality_rules
from haulmetry.llm.simhash import group_near_duplicates
from haulmetry.llm.substring_dedup import remove_repeated_substrings
from haulmetry.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from haulmetry.llm.vocabulary import Vocabulary
from haulmetry.llm.warc import read_warc, write_warc
from haulmetry.sources.dataset import table_path
from haulmetry.sources.scratch import create_scratch_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Keywords that flag a URL as suspect. These are weak labels: a page is blocked if most URLs in its template match.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the dataset."""
    return spark.read.parquet(table_path(data_dir, table))


def load_production_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality statistics and whether it passes after per-source boilerplate removal."""
    verdicts = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return verdicts.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with one of five folds held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the explicit rules, falling back to the weak labels of its path template."""
    is_suspect = lower("url").rlike(f"(?<![a-z])({'|'.join(SUSPECT_WORDS)})(?![a-z])")
    verdicts = classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, is_suspect
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle=3, max_distance=3
    )
    return grouped.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word sequence that also occurs in an earlier document."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=13
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("clean_text", 256).alias("kept_sha256")
    )


def repeated_line_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also occur in earlier documents, and report the ids of those documents."""
    cleaned = remove_repeated_blocks(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return cleaned.select(
        "doc_id", "n_lines", n_removed, "partner_ids", col("clean_text").alias("text")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to scratch WARC files with payload deduplication, then read back the record metadata."""
    folder = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    hits = find_contamination(
        *(read_table(spark, data_dir, table) for table in ("documents", "benchmark")),
        window=10,
    )
    items = sort_array(col("item_ids").cast("array<string>"))
    n_items = size("item_ids").cast("long").alias("n_items")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        _digest(items).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into token ids and decode them back to text."""
    vocabulary = load_production_vocabulary()
    decoded = decode_tokens(
        encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a recurrent language model trained with one of seven folds held out."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(7, 2)
    )


QUERIES = (
    quality_rule_verdicts,
    quality_scores,
    url_verdicts,
    near_duplicate_groups,
    repeated_substrings,
    repeated_line_blocks,
    warc_round_trip,
    benchmark_contamination,
    token_round_trip,
    language_model_scores,
)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)

"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the session, the previous stage's output, and the dataset directory. All but the last return only
``DOCUMENT_COLUMNS``. Handling of nulls, duplicate rows and empty tables is defined by each stage's operators;
a stage that modifies ``text`` also updates ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from haulmetry.llm.bpe import decode_tokens, encode_texts
from haulmetry.llm.decontamination import find_contamination
from haulmetry.llm.line_dedup import remove_repeated_blocks
from haulmetry.llm.quality_rules import apply_quality_rules
from haulmetry.llm.queries import load_production_vocabulary, read_table
from haulmetry.llm.simhash import drop_near_duplicates
from haulmetry.llm.text import WHITE_SPACE
from haulmetry.sources.files import ManagedFolder, SharedPath
from haulmetry.sources.scratch import create_scratch_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are null, short, repetitive or mostly boilerplate."""
    return _apply_clean_text(apply_quality_rules(docs).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in earlier documents, and drop documents left with no words as a result."""
    has_words = col("clean_text").rlike(f"[^{WHITE_SPACE}]")
    return _apply_clean_text(
        remove_repeated_blocks(docs).filter((size("removed_lines") == 0) | has_words)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per group of near duplicates, choosing the smallest id."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle=3, max_distance=3
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    flagged_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded text for round-trip validation."""
    vocabulary = load_production_vocabulary()
    tokenized_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return tokenized_df.select(
        "doc_id", n_tokens, "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output to the shared directory and reading it back.

    After each stage, its scratch tables and the previous output are deleted, so at most two copies of the corpus exist.
    """
    work_dir = SharedPath(spark, create_scratch_folder(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedFolder(work_dir, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/rows")
        if previous_dir is not None:
            previous_dir.remove()
        docs = spark.read.parquet(f"{stage_dir}/rows")
        previous_dir = stage_dir
    return docs


def _apply_clean_text(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``clean_text`` where they differ, updating ``n_chars`` to match."""
    is_changed = col("clean_text") != col("text")
    text = when(is_changed, col("clean_text")).otherwise(col("text"))
    n_chars = when(is_changed, length("clean_text")).otherwise(col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )

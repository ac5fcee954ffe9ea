"""Rule-based quality filtering by cross-document line frequency, using only built-in Spark functions.

A line shared by many documents from one host is boilerplate: a menu, a footer or a licence notice. Only line hashes
are shuffled for counting. Frequent lines are joined back line by line, so a host may have any number of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from haulmetry.functions.columns import evaluate_once
from haulmetry.llm.lanes import salted_join, salt_bucket, salt_bitmask
from haulmetry.llm.rows import null_to_empty, pack, unpack
from haulmetry.llm.text import (
    WHITE_SPACE,
    count_covered,
    hash_part,
    indexes,
    let,
    ngram_hashes_with_positions,
    position_part,
    split_words,
)
from haulmetry.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]+"
REPEAT_WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for ``apply_quality_rules``.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated n-grams. A
    line is removed if it occurs in more than ``max_line_documents`` of a host's documents and in more than
    ``max_line_share`` of them, or in more than ``line_documents_ceiling`` regardless of host size. A document that
    retains less than ``min_kept_percent`` of its words is rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_kept_percent: int = 30
    line_documents_ceiling: int = 10

    def __post_init__(self) -> None:
        if self.max_line_share <= 0:
            raise ValueError(
                "max_line_share must be positive; lower line_documents_ceiling to judge by count alone"
            )


def apply_quality_rules(
    docs_df: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute statistics for each ``text``, remove its host's boilerplate lines, and flag whether it passes.

    Adds the ``STATISTICS`` of the original text, ``base_failed``, ``clean_text``, ``n_removed_lines``,
    ``n_removed_words`` and ``kept``, which is false for documents that fail the base rules or lose too many words.

    Line comparison ignores case, whitespace and numeric values. Rows with the same text count as one document, so a
    heavily duplicated text is not mistaken for boilerplate and deduplication can keep a copy. Rows without a host are
    grouped as one host. A null or empty text has no words and fails; a null ``doc_id`` gets no special handling.
    Duplicate rows get the same result, and other columns are preserved unless an output column has the same name.
    """
    packed_df = pack(
        docs_df, host=null_to_empty(host_col), lane=salt_bucket("doc_id", "text")
    )
    text = null_to_empty("row.text")
    packed_df = packed_df.withColumn("version", xxhash64(text))
    words_per_line = transform(split(text, "\n"), lambda line: size(split_words(line)))
    stats_df = packed_df.withColumn(
        "base", evaluate_once(text_statistics(text))
    ).withColumn("line_words", words_per_line)
    frequent_df = _find_frequent_lines(packed_df, text, limits).hint("shuffle_hash")
    joined_df = salted_join(stats_df, frequent_df, ["host", "version"], "left")
    cleaned_df = joined_df.select(
        "row", "base.*", *_remove_lines(text, col("line_words"), col("frequent"))
    )

    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    base_failed = (num_words < limits.min_words) | (
        100 * num_repeated > limits.max_repeat_percent * num_words
    )
    low_retention = (
        100 * (num_words - col("n_removed_words")) < limits.min_kept_percent * num_words
    )
    flagged_df = cleaned_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~low_retention}
    )
    return unpack(
        flagged_df,
        *STATISTICS,
        "base_failed",
        "clean_text",
        "n_removed_lines",
        "n_removed_words",
        "kept",
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS`` for a text.

    The fields count words, characters in words, characters matching ``SYMBOL_PATTERN``, non-blank lines that
    duplicate an earlier line, and words covered by a repeated trigram.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def compute_statistics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            length(text) - length(regexp_replace(text, SYMBOL_PATTERN, "")),
            let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            count_covered(
                _find_repeated_windows(words),
                lambda ngram: ngram["start"],
                lambda _: lit(REPEAT_WINDOW),
            ),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    return let(split_words(text), compute_statistics)


def _find_repeated_windows(words: Column) -> Column:
    """Find repeated n-grams: sort by hash to narrow the candidates, then by their words to rule out collisions."""

    def resolve_ngram(hash_with_position: Column) -> Column:
        start = position_part(hash_with_position)
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    candidates = _items_with_duplicate_keys(
        ngram_hashes_with_positions(words, REPEAT_WINDOW), hash_part
    )
    return _items_with_duplicate_keys(
        transform(candidates, resolve_ngram), lambda ngram: ngram["phrase"]
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. ``key`` must be the items' leading sort key."""

    def filter_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                *(key(get(ordered, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(items), filter_duplicates)


def _line_hashes(text: Column) -> Column:
    """Return the hash of each normalised line, or null for a blank line."""
    stripped_text = regexp_replace(
        replace(lower(text), lit(" ")), r"[\x09\x0B-\x0D]+", ""
    )
    lines = split(regexp_replace(stripped_text, "[0-9]+", "0"), "\n")
    return transform(lines, lambda line: when(line != "", xxhash64(line)))


def _find_frequent_lines(
    packed_df: DataFrame, text: Column, limits: QualityThresholds
) -> DataFrame:
    """Return the ``frequent`` line numbers per host and text hash (``version``), omitting texts that have none."""
    hashed_df = packed_df.select(
        "host", "version", "lane", _line_hashes(text).alias("hashes")
    )
    texts_df = materialize(
        hashed_df.groupBy("host", "version", "hashes").agg(salt_bitmask())
    )
    texts_df = texts_df.withColumnRenamed("lanes", "document_lanes").select(
        "*", salt_bucket("version")
    )

    host_sizes_df = texts_df.groupBy("host").agg(count("*").alias("documents"))
    doc_lines_df = texts_df.select(
        "host", "lane", explode(array_distinct(array_compact("hashes"))).alias("line")
    )
    counts_df = doc_lines_df.groupBy("host", "line").agg(
        count("*").alias("count"), salt_bitmask().alias("line_lanes")
    )
    min_threshold = min(limits.max_line_documents, limits.line_documents_ceiling)
    candidates_df = materialize(
        counts_df.filter(col("count") > min_threshold)
    ).withColumn("lane", salt_bucket("line"))
    enriched_df = salted_join(
        candidates_df,
        host_sizes_df.join(candidates_df.groupBy("host").agg(salt_bitmask()), "host"),
        ["host"],
    )
    host_threshold = least(
        limits.max_line_share * col("documents"), lit(limits.line_documents_ceiling)
    )
    # Materialize the table so Spark knows its actual size when choosing between a broadcast and a shuffle join.
    frequent_df = materialize(
        enriched_df.filter(col("count") > host_threshold).selectExpr(
            "host", "line", "line_lanes AS lanes"
        )
    )

    lines_df = texts_df.select(
        "host",
        "version",
        "document_lanes",
        "lane",
        posexplode("hashes").alias("number", "line"),
    )
    matched_df = salted_join(lines_df, frequent_df, ["host", "line"])
    grouped_by_text = matched_df.groupBy(
        "host", "version", col("document_lanes").alias("lanes")
    )
    return materialize(grouped_by_text.agg(collect_list("number").alias("frequent")))


def _remove_lines(
    text: Column, words_per_line: Column, line_numbers: Column
) -> list[Column]:
    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(indexes(size(lines)), line_numbers), lambda i: lines[i]
            ),
            "\n",
        )

    removed_lines = coalesce(line_numbers, array())
    return [
        when(line_numbers.isNull(), text)
        .otherwise(let(split(text, "\n"), join_remaining_lines))
        .alias("clean_text"),
        size(removed_lines).cast("long").alias("n_removed_lines"),
        aggregate(
            removed_lines, lit(0).cast("long"), lambda acc, i: acc + words_per_line[i]
        ).alias("n_removed_words"),
    ]

"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "version",
    "lane",
    "lanes",
    "host",
    "path",
    "key",
    "block",
    "code",
    "count",
    "start",
    "shape",
    "draw",
    "label",
    "chunk",
    "n_words",
    "KEPT",
    "clean_text",
    "score",
    "fingerprint",
    "held_out",
    "token_ids",
    "contaminated",
    "payload",
    "with.dot",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE École\u00a0école İstanbul straße \U0001f69a\U0001f69a \x00 \x1c\x85 end\r\n",
    "a a a a a a a a a a a a a a a a a a a a a a a a",
    "\n\nline\nline\n \n \nline \n",
)


def generate_text(seed: int, words: int, vocabulary: int = 1_000_000) -> str:
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_number_to_word(rng.randrange(vocabulary)) for _ in range(words))


def generate_lines(seed: int, num_lines: int, words: int = 12) -> list[str]:
    """Generate lines of synthetic words that are unique to the seed."""
    return [
        generate_text(seed * 100_000 + line_index, words)
        for line_index in range(num_lines)
    ]


def table(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows of plain Python values."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    document_rows = (
        (doc_id, text, "en", *(source or ["web"]), len(text or ""))
        for doc_id, text, *source in rows
    )
    return table(spark, DOCUMENTS_SCHEMA, document_rows)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build ID/text rows with nulls, special characters, a very long text, duplicate rows and IDs, and extreme IDs."""
    duplicate_text = "\n".join(generate_lines(7, 6))
    return [
        *enumerate(EDGE_CASE_TEXTS, 900),
        (910, "\n".join(generate_lines(8, 5000))),
        (911, duplicate_text),
        (911, duplicate_text),
        (911, generate_text(9, 60)),
        (912, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(10, 60)),
        (None, None),
        (-(1 << 63), generate_text(11, 60)),
        ((1 << 63) - 2, generate_text(11, 60)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def place(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in ``columns``, converting lists to tuples."""
    return Counter(
        _to_hashable(list(row.values()))
        for row in df.select(*columns).toArrow().to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _number_to_word(number: int) -> str:
    return "".join("abcdefghij"[int(digit)] for digit in str(number))

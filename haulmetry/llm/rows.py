"""Helpers for passing input columns through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

MAX_ID = (1 << 63) - 1

# Composite document key: the id, plus a text hash to distinguish rows that share an id.
DOCUMENT_KEY = ["id", "version"]


def ordering_id(column: str = "doc_id") -> Column:
    """Cast the id column to long, replacing nulls with ``MAX_ID`` so that they sort last."""
    return coalesce(col(column).cast("long"), lit(MAX_ID))


def null_to_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def pack(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_cols`` as top-level columns.

    Spark still prunes struct fields that are unused downstream.
    """
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def pack_documents(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Apply ``pack`` and add the ``DOCUMENT_KEY`` columns."""
    return pack(docs, id=ordering_id(), version=xxhash64(null_to_empty()), **extra_cols)


def unpack(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace packed columns of the same names."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def join_document_results(
    packed: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a narrow table of at most one row each, using a shuffle hash join to avoid sorting text."""
    return packed.join(results.hint("shuffle_hash"), DOCUMENT_KEY, how)

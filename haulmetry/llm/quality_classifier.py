"""Train a byte-level CNN quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from haulmetry.llm.arrays import slice_batches
from haulmetry.llm.byte_cnn import ByteCnn, CnnSettings
from haulmetry.llm.rows import null_to_empty
from haulmetry.sources.scratch import materialize

_BYTES_PER_BATCH = 4 << 20


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4000,
    chunks_per_example: int = 16,
    settings: CnnSettings = CnnSettings(),
) -> ByteCnn:
    """Fit a classifier to the 0/1 labels in ``label_col`` of ``labels_df``, joined to ``docs_df`` on ``doc_id``.

    Training uses a deterministic sample of at most ``max_examples`` labelled texts, each reduced to at most
    ``chunks_per_example`` evenly spaced chunks. By default this caps the sample at 16 MB, regardless of corpus size.

    Null labels, null ids and labels without a document are skipped. Conflicting labels for an id are averaged, and
    duplicate documents count once. If there are no examples, the model predicts 0.5 for every text.
    """
    avg_labels_df = (
        labels_df.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
    )
    matched_df = materialize(
        avg_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    )
    # Pre-filter to about twice the sample size, so the final sort stays small however many labels there are.
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(matched_df.count(), 1)))
    sampled_df = (
        matched_df.filter(hash_bucket < 2 * max_examples)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )

    @arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        def select_evenly(chunks: list[bytes]) -> bytes:
            indices = (
                np.linspace(0, len(chunks) - 1, min(len(chunks), chunks_per_example))
                .round()
                .astype(int)
            )
            return b"".join(chunks[i] for i in indices)

        return pa.array(
            [select_evenly(settings.chunks(text.as_py())) for text in texts],
            pa.binary(),
        )

    texts_df = docs_df.select(
        "doc_id", null_to_empty().cast("binary").alias("text")
    ).join(broadcast(sampled_df), "doc_id")
    chunked_df = texts_df.select(
        xxhash64("doc_id", "text").alias("draw"),
        "label",
        sample_chunks("text").alias("chunks"),
    )
    sample = (
        materialize(chunked_df.distinct().orderBy("draw").limit(max_examples))
        .toArrow()
        .sort_by("draw")
    )

    chunks = sample["chunks"].to_pylist()
    chunk_counts = np.array(
        [len(doc_bytes) // settings.chunk_bytes for doc_bytes in chunks], np.int64
    )
    return ByteCnn.fit(
        settings.as_matrix(b"".join(chunks)),
        chunk_counts,
        sample["label"].to_numpy(),
        settings,
    )


def score_quality(docs_df: DataFrame, model: ByteCnn) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, computed from the full ``text`` and no other input.

    A null text is scored as an empty string. Identical texts get the same score. Any existing ``score`` is replaced.
    """

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], "text", _BYTES_PER_BATCH
        ):
            chunks = [model.settings.chunks(text) for text in batch["text"].to_pylist()]
            matrix = model.settings.as_matrix(b"".join(map(b"".join, chunks)))
            scores.append(
                model.probabilities(
                    matrix, np.array([len(doc_chunks) for doc_chunks in chunks])
                )
            )
        return pa.array(np.concatenate(scores))

    return docs_df.withColumn("score", predict_proba(null_to_empty().cast("binary")))

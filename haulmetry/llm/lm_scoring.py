"""Score documents with a recurrent language model trained on the corpus itself.

All training text is used, regardless of corpus size. It is split into a few stages, and each stage into shards of
bounded size. Each task trains a model replica on one shard, and Spark averages the weights to start the next stage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from haulmetry.llm.arrays import Batches, slice_batches
from haulmetry.llm.dealing import salt_frequent_duplicates
from haulmetry.llm.gru import Gru, GruSettings
from haulmetry.llm.lexicon import ENCODED_COLUMNS, NUM_WORD_SHAPES, Lexicon, count_words
from haulmetry.llm.rows import null_to_empty
from haulmetry.llm.sharing import broadcast_model
from haulmetry.sources.scratch import materialize

_SYMBOL_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Vocabulary and training settings for the language model.

    The ``shortlist`` most frequent words each get their own symbol. Each of the ``stages`` trains on twice as much
    text as the previous one, in shards of about ``shard_tokens``. Counts for up to ``max_listed_words`` words are
    broadcast and the rest are joined, which affects only performance as long as the shortlist fits within that limit.
    """

    network: GruSettings = GruSettings()
    shortlist: int = 1024
    stages: int = 4
    shard_tokens: int = 2_000_000
    max_listed_words: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.shortlist <= np.iinfo(np.int16).max - NUM_WORD_SHAPES:
            raise ValueError(
                "the shortlist must have at least one word, and all symbols must fit in 16 bits"
            )


def score_documents(
    docs_df: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on every ``text`` for which ``held_out`` is not true, then score all texts without truncation.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities of the text: ``base_score``
    from an add-one smoothed unigram model, and ``score`` from the GRU.

    A null or empty text contains only the end token. Rows with null ids and duplicate rows are all counted and scored.
    If there is no training data, the untrained model is used. Other columns are ignored. Heavily duplicated rows are
    distributed across shards by input position, which is the only case where ``score`` depends on row order.
    """
    held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    row_hash = xxhash64("doc_id", null_to_empty()).alias("draw")
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        held_out.alias("held_out"),
        row_hash,
        null_to_empty().alias("text"),
    )

    counts_df = materialize(count_words(texts_df.filter("NOT held_out")))
    lexicon = Lexicon.from_counts(
        counts_df, settings.shortlist, settings.max_listed_words
    )
    get_lexicon = broadcast_model(docs_df.sparkSession, lexicon)
    schema = f"doc_id long, held_out boolean, draw long, {ENCODED_COLUMNS}"
    encoded_df = texts_df.mapInArrow(
        lambda batches: get_lexicon().encode(batches), schema
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", monotonically_increasing_id())
    )

    initial_model = Gru.untrained(
        -np.sort(-lexicon.masses), int(lexicon.numbers[0]), settings.network
    )
    model = _train(initial_model, encoded_df.filter("NOT held_out"), settings)
    scored_df = _with_network_score(encoded_df.drop("draw", "unlisted"), model)
    scored_df = scored_df.join(
        _lookup_unlisted_counts(encoded_df, counts_df), "row", "left"
    ).fillna(0, ["more_known", "more_counts"])

    log_total = math.log10(lexicon.total_tokens + lexicon.distinct_tokens + 1)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + col("more_known")).alias("n_known"),
        lit(lexicon.total_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + col("more_counts") - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("log_symbols") + col("log_shares") + col("more_counts")).alias("score"),
    )


def _train(model: Gru, train_df: DataFrame, settings: ModelSettings) -> Gru:
    train_df, _ = salt_frequent_duplicates(
        train_df, col("n_tokens"), settings.shard_tokens
    )
    hash_bucket = pmod("draw", lit((1 << settings.stages) - 1)) + 1
    staged_df = train_df.withColumn("stage", length(F.bin(hash_bucket)))
    for stage, num_tokens in sorted(
        staged_df.groupBy("stage").agg(F.sum("n_tokens")).collect()
    ):
        shard = pmod(
            xxhash64("draw"), lit(math.ceil(num_tokens / settings.shard_tokens))
        ).alias("shard")
        model = _train_and_average_shards(
            model,
            staged_df.filter(col("stage") == stage).select(shard, "draw", "symbols"),
        )
    return model


def _train_and_average_shards(model: Gru, train_df: DataFrame) -> Gru:
    """Train a replica of ``model`` on each shard independently and average the results, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols = _unpack_symbols(shard.sort_by("draw")["symbols"])
        weights = model.trained_on(symbols).weights.astype(np.float64)
        weight_indices = np.arange(len(weights), dtype=np.int32)
        return pa.table(
            {
                "place": weight_indices,
                "weight": weights,
                "tokens": np.full(len(weights), len(symbols)),
            }
        )

    shard_weights_df = train_df.groupBy("shard").applyInArrow(
        train_shard, "place int, weight double, tokens long"
    )
    averaged_df = shard_weights_df.groupBy("place").agg(
        expr("sum(weight * tokens) / sum(tokens)").alias("weight")
    )
    return replace(
        model,
        weights=averaged_df.toArrow()
        .sort_by("place")["weight"]
        .to_numpy()
        .astype(np.float32),
    )


def _with_network_score(encoded_df: DataFrame, model: Gru) -> DataFrame:
    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "symbols", _SYMBOL_BYTES_PER_BATCH):
            ln_probs = model.log_likelihoods(
                _unpack_symbols(batch["symbols"]), batch["n_tokens"].to_numpy()
            )
            yield batch.drop_columns("symbols").append_column(
                "log_symbols", pa.array(ln_probs / math.log(10))
            )

    return encoded_df.mapInArrow(
        score_partition, encoded_df.drop("symbols").schema.add("log_symbols", "double")
    )


def _lookup_unlisted_counts(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return each row's known-token count and log-count sum for words missing from the broadcast vocabulary.

    Frequent words are broadcast unless they are very long, so few join keys are hot and Spark's skew join splits them.
    """
    matched_df = encoded_df.select("row", explode("unlisted").alias("word")).join(
        counts_df, "word"
    )
    agg_exprs = count("*").alias("more_known"), F.sum(log10(col("count") + 1)).alias(
        "more_counts"
    )
    return matched_df.groupBy("row").agg(*agg_exprs)


def _unpack_symbols(symbols: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(symbols.to_pylist()), np.int16)

"""Evaluate classifiers on held-out trucks.

Readings from the same truck are correlated, so the data is split by truck rather than at random to avoid leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from haulmetry.ml.classifiers import (
    FEATURES,
    TRAINERS,
    fit_forest,
    score,
    filter_training_rows,
)
from haulmetry.ml.store import ModelStore
from haulmetry.operators.series import Series
from haulmetry.session import run_in_parallel
from haulmetry.sources.scratch import materialize

FOLDS = 5


def evaluate_forest_with_holdout(labelled: DataFrame, models: ModelStore) -> DataFrame:
    """Train a random forest with every fifth truck held out, save it, and score all examples with the saved model."""
    examples = filter_training_rows(labelled).withColumn(
        "held_out", expr(f"truck_id % {FOLDS} <=> 0")
    )
    version = models.save(fit_forest(examples.filter("NOT held_out")))
    return score(models.load(version), examples).select(
        "example_id", "held_out", "label", "probability", "prediction"
    )


def cross_validate(labelled: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Run k-fold cross-validation, grouped by truck, for each classifier type. Empty folds are skipped."""
    fold = expr(f"int(pmod(coalesce(truck_id, 0), {folds})) AS fold")
    examples = materialize(
        filter_training_rows(labelled).select(fold, *FEATURES, "label")
    )
    counts = count("*").alias("rows"), expr("count_if(label = 1) AS positives")
    fold_sizes = examples.groupBy("fold").agg(*counts).collect()

    def score_fold(model_name: str, test_fold: int) -> DataFrame:
        train_sizes = [size for size in fold_sizes if size.fold != test_fold]
        n_rows = sum(size.rows for size in train_sizes)
        n_positives = sum(size.positives for size in train_sizes)
        is_test = col("fold") == test_fold
        if n_rows:
            scored = score(
                TRAINERS[model_name](examples.filter(~is_test)),
                examples.filter(is_test),
            )
        else:
            scored = examples.withColumn("probability", lit(None).cast("double"))
        run_exprs = (
            f"'{model_name}' AS model_name",
            f"{n_rows}L AS train_rows",
            f"{0 < n_positives < n_rows} AS saw_both",
        )
        return scored.selectExpr(*run_exprs, "fold", "label", "probability")

    runs = product(TRAINERS, [size.fold for size in fold_sizes] or [0])
    scores = reduce(
        DataFrame.union, run_in_parallel(labelled.sparkSession, score_fold, runs)
    )
    return binary_metrics(
        scores, ["model_name", "fold", "train_rows", "saw_both"]
    ).selectExpr(
        "model_name",
        "fold",
        "train_rows",
        "test_rows",
        "test_positives",
        "if(saw_both, auc, NULL) AS auc",
        "accuracy",
    )


def binary_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, positive count, exact ROC AUC and accuracy at a 0.5 threshold for each key.

    AUC is the fraction of positive-negative pairs that are ranked correctly, with ties counting as half.
    """

    def count_label(label: int) -> Column:
        return count_if(col("label") == label)

    counts = scores.groupBy(*keys, "probability").agg(
        count_label(1).alias("positives"), count_label(0).alias("negatives")
    )
    cumulative = Series.of(materialize(counts), keys, ["probability"]).with_running_sum(
        negatives_so_far="negatives"
    )
    concordant_pairs = "sum(positives * (negatives_so_far - negatives / 2))"
    n_correct = "sum(CASE WHEN probability > 0.5 THEN positives WHEN probability <= 0.5 THEN negatives END)"
    return cumulative.rows.groupBy(*keys).agg(
        expr("sum(positives + negatives) AS test_rows"),
        expr("sum(positives) AS test_positives"),
        expr(
            f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
        expr(f"{n_correct} / sum(positives + negatives) AS accuracy"),
    )

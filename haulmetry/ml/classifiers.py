"""Classifiers that use a reading's three measures to predict whether an inspection finds a fault."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, create_map, explode, expr, lit, when

from haulmetry.functions.numeric import is_finite
from haulmetry.schemas import MEASURE_FIELDS

FEATURES = MEASURE_FIELDS

# Declare both classes so a random forest outputs a probability for each, even if one is missing from the training data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MODEL_COLUMNS = {"probabilityCol": "class_chances", "predictionCol": "likeliest_class"}


def filter_training_rows(labelled: DataFrame) -> DataFrame:
    """Return the rows that are valid for training: those with a label of 0 or 1 and finite features."""
    return labelled.filter(col("label").isin(0.0, 1.0) & is_finite(*FEATURES))


def assemble_features(labelled: DataFrame) -> DataFrame:
    """Return the training rows with their unscaled measures assembled into the ``features`` vector."""
    return _assembler().transform(filter_training_rows(labelled))


def fit_logistic(labelled: DataFrame, max_iterations: int = 10) -> PipelineModel:
    """Fit an unregularised logistic regression with an intercept. The pipeline includes the feature assembler."""
    return _fit(
        LogisticRegression(
            maxIter=max_iterations, regParam=0.0, family="binomial", **_MODEL_COLUMNS
        ),
        labelled,
    )


def fit_forest(
    labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 0
) -> PipelineModel:
    """Fit a random forest. The pipeline includes the feature assembler."""
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=seed, **_MODEL_COLUMNS
    )
    return _fit(forest, labelled.withMetadata("label", _BINARY_LABEL_METADATA))


TRAINERS = {"logistic": fit_logistic, "forest": fit_forest}


def score(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Add the fault ``probability`` and the ``prediction`` at a 0.5 threshold to a batch or streaming DataFrame.

    Rows with a null or non-finite feature are kept, with null in both columns.
    """
    probability = when(
        is_finite(*model.stages[0].getInputCols()),
        vector_to_array(col("class_chances"))[1],
    )
    scored = model.transform(readings).select(
        *readings.columns, probability.alias("probability")
    )
    return scored.withColumn("prediction", expr("int(probability > 0.5)"))


def describe_logistic(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Return one row per term with its unstandardised coefficient, plus the example counts and mean log loss."""
    assembler, lr_model = model.stages
    weights = dict(
        zip(assembler.getInputCols(), lr_model.coefficients.toArray().tolist())
    )
    log_odds = sum(
        (col(name) * weight for name, weight in weights.items()),
        lit(lr_model.intercept),
    )
    terms = [
        lit(part)
        for term in {"intercept": lr_model.intercept, **weights}.items()
        for part in term
    ]
    return (
        filter_training_rows(labelled)
        .withColumn("against", when(col("label") == 1, -log_odds).otherwise(log_odds))
        .agg(
            count("*").alias("examples"),
            expr("count_if(label = 1) AS positives"),
            expr("avg(greatest(against, 0) + log1p(exp(-abs(against)))) AS log_loss"),
        )
        .select(explode(create_map(*terms)).alias("term", "coefficient"), "*")
    )


def _assembler() -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"
    )


def _fit(classifier: Estimator, labelled: DataFrame) -> PipelineModel:
    return Pipeline(stages=[_assembler(), classifier]).fit(
        filter_training_rows(labelled).select(*FEATURES, "label")
    )

"""Queries that train models on the dataset and apply them."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulmetry.jobs.scoring import score_stored_readings, train_classifier
from haulmetry.ml import classifiers, evaluation
from haulmetry.ml.styles import cluster_styles
from haulmetry.plans.workspace import Workspace
from haulmetry.sources.dataset import load, load_stream
from haulmetry.sources.replay import replay
from haulmetry.streaming import scoring


def assemble_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature vector of each valid labelled reading."""
    examples = classifiers.assemble_features(_labelled(spark, data_dir))
    return examples.select(
        "example_id", "label", vector_to_array(col("features")).alias("features")
    )


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic regression classifier, and return its coefficients."""
    labelled_readings = _labelled(spark, data_dir)
    return classifiers.describe_logistic(
        train_classifier(labelled_readings, Workspace(spark).models()),
        labelled_readings,
    )


def fit_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, and score both the training and holdout trucks."""
    return evaluation.evaluate_forest_with_holdout(
        _labelled(spark, data_dir), Workspace(spark).models()
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a saved classifier to every stored reading and write the scores to a table."""
    workspace = Workspace(spark)
    train_classifier(_labelled(spark, data_dir), workspace.models())
    score_stored_readings(
        load(spark, data_dir, "truck_history"),
        workspace.models(),
        workspace.table("scores"),
    )
    return workspace.table("scores").read()


def classifier_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic regression and random forest classifiers on held-out trucks."""
    return evaluation.cross_validate(_labelled(spark, data_dir))


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trucks into four driving styles by typical speed and speed variability."""
    return cluster_styles(load(spark, data_dir, "truck_history"))


def classify_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression classifier, then score the truck stream and print the results to the console."""
    workspace = Workspace(spark)
    messages = load_stream(spark, data_dir, "truck_messages")
    scores = workspace.table("scores")
    scoring.classify_stream(
        _labelled(spark, data_dir), messages, workspace.runner(), scores
    )
    return scores.read_or_empty(scoring.SCORED_MESSAGES_SCHEMA)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the classifier every three days and score each truck message with the latest preceding model."""
    workspace = Workspace(spark)
    scores = workspace.table("scores")
    job_kwargs = {
        "examples": workspace.table("examples"),
        "models": workspace.models(),
        "scores": scores,
        "runner": workspace.runner(),
    }
    inputs = load(spark, data_dir, "truck_messages"), _labelled(spark, data_dir)
    replay(
        partial(scoring.refit_and_score, **job_kwargs),
        *inputs,
        order=["broker_ts", "reading_ts"],
    )
    return scores.read_or_empty(scoring.VERSIONED_SCORES_SCHEMA)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labelled_readings")

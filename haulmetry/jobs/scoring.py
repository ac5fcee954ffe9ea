"""Jobs that train the fault classifier and batch score stored readings with the saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from haulmetry.ml.classifiers import TRAINERS, score
from haulmetry.ml.store import ModelStore
from haulmetry.schemas import MEASURE_FIELDS
from haulmetry.sources.tables import Table


def train_classifier(
    labelled: DataFrame, models: ModelStore, kind: str = "logistic"
) -> PipelineModel:
    """Fit a ``logistic`` or ``forest`` classifier on labelled readings and save it as the latest model."""
    model = TRAINERS[kind](labelled)
    models.save(model)
    return model


def score_stored_readings(
    history: DataFrame, models: ModelStore, scores: Table
) -> None:
    """Score every stored reading with the latest saved model and overwrite ``scores``."""
    scores.replace(
        score(models.load(), history.select("reading_id", "truck_id", *MEASURE_FIELDS))
    )

"""Broadcast a model of bounded size to the executors."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

Model = TypeVar("Model")


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass instance and return a function that reconstructs it inside a task.

    A broadcast pickles classes by reference, which would require this package on the executors. To avoid that, only
    the fields are broadcast, and the class is serialized by value in the closure.
    """
    model_class, broadcast_fields = type(model), spark.sparkContext.broadcast(
        vars(model)
    )
    return lambda: model_class(**broadcast_fields.value)

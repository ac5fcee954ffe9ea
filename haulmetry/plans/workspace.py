"""Isolated output locations for a single job run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmetry.ml.store import ModelStore
from haulmetry.sources.scratch import create_scratch_folder
from haulmetry.sources.tables import FolderTable, Partitioning
from haulmetry.sources.topics import FolderTopic
from haulmetry.streaming.runner import StreamRunner


class Workspace:
    """A scratch folder for tables, topics, models and checkpoints, kept for the lifetime of the application."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = create_scratch_folder(spark, "run")

    def table(self, name: str, partitioning: Partitioning | None = None) -> FolderTable:
        """Return a handle to the table ``name``, which is created on first write."""
        return FolderTable(self.spark, f"{self.folder}/{name}", partitioning)

    def copy(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> FolderTable:
        """Overwrite the table ``name`` with ``df`` and return the table."""
        table = self.table(name, partitioning)
        table.replace(df)
        return table

    def topic(self, name: str) -> FolderTopic:
        """Return a handle to the topic ``name``."""
        return FolderTopic(self.spark, f"{self.folder}/{name}")

    def models(self) -> ModelStore:
        """Return the model store for this run."""
        return ModelStore(self.spark, f"{self.folder}/models")

    def runner(self) -> StreamRunner:
        """Return a stream runner that processes all available data and then stops."""
        return StreamRunner(self.spark, f"{self.folder}/checkpoint")

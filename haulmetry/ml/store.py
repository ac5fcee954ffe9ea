"""Versioned model storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from haulmetry.sources.files import ManagedFolder, SharedPath


class ModelStore:
    """Stores models in one subfolder per version. Scoring jobs never see a partially written model."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = SharedPath(spark, path)

    def save(self, model: PipelineModel, version: int | None = None) -> int:
        """Save ``model`` and its feature order as an unused ``version`` (default: the next) and return the version."""
        version = max(self.versions(), default=0) + 1 if version is None else version
        staging = ManagedFolder(self.path, "draft")
        model.save(f"{staging}/model")
        (staging / "model").rename_to(self.path / str(version))
        staging.remove()
        return version

    def versions(self) -> list[int]:
        """Return all saved version numbers in ascending order."""
        return sorted(
            int(name) for name in self.path.names() if name.removeprefix("-").isdigit()
        )

    def newest_version(self) -> int | None:
        """Return the latest version number, or ``None`` if the store is empty."""
        return max(self.versions(), default=None)

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a model version, defaulting to the latest."""
        version = self.newest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no model in {self.path}")
        return PipelineModel.load(f"{self.path}/{version}")

    def load_or_fit(
        self, version: int, fit: Callable[[], PipelineModel | None]
    ) -> PipelineModel | None:
        """Load ``version`` if it exists. Otherwise call ``fit``, then save and return the resulting model, if any."""
        if version in self.versions():
            return self.load(version)
        if (model := fit()) is not None:
            self.save(model, version)
        return model

"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from haulmetry.sources.files import ManagedFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    configured_root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_root:
        return configured_root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_root = tempfile.mkdtemp(prefix="haulmetry-")
    atexit.register(shutil.rmtree, temp_root, ignore_errors=True)
    sc.setCheckpointDir(temp_root)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = ManagedFolder(
        SharedPath(spark, get_checkpoint_root(spark)), f"haulmetry-{label}"
    )
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return str(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Unlike a cache or an RDD checkpoint, the Parquet copy supports column pruning, serves counts from
    file footers and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that long-running streams do not accumulate them."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()

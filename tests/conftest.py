"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from haulmetry.operators.skew import MIN_ROWS_SETTING
from haulmetry.plans.workspace import Workspace
from haulmetry.session import build_session, default_settings
from tests.awkward_dataset import EdgeCaseDataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session with a half-hour UTC offset and DST to expose results that depend on the time zone."""
    session = build_session(
        "haulmetry tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the test datasets of each size."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic dataset of ties, nulls and boundary values, and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseDataset(seed=1).write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def database_url(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the JDBC URL of an in-memory Derby database in the session's JVM, which needs no server or port."""
    spark._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    return "jdbc:derby:memory:telemetry;create=true"


@pytest.fixture
def tiny_segments(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that small inputs exercise the skew-handling code paths."""
    with default_settings(spark, {MIN_ROWS_SETTING: "3"}):
        yield


@pytest.fixture(params=["whole", "split"])
def any_segments(request: pytest.FixtureRequest) -> None:
    """Run a test once without key splitting and once with keys split into tiny segments."""
    if request.param == "split":
        request.getfixturevalue("tiny_segments")


@pytest.fixture
def work(spark: SparkSession) -> Workspace:
    """Create a fresh workspace for tables, topics and checkpoints."""
    return Workspace(spark)

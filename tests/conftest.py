"""Shared pytest fixtures for the SparkSession and test data."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from modelyard.session import build_session
from modelyard.sources import folders
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # AQE would otherwise coalesce small tables into one partition and hide partition boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Fail any test in which missing join keys cause an accidental cross join.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        # The tests run many short queries, which finish faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("modelyard-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of tables large enough to train a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Directory of tables large enough to evaluate a model on a holdout set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small synthetic tables with edge cases: nulls, duplicates, ties and hot keys."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def scratch_files(spark, tmp_path, monkeypatch):
    """Return a function that lists the session's checkpoints and the scratch tables created by the test."""
    folders.checkpoint_folder(spark)
    scratch_dirs = [
        tmp_path / "scratch",
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path),
    ]
    monkeypatch.setattr(folders, "checkpoint_folder", lambda _: str(scratch_dirs[0]))
    return lambda: {
        path for scratch_dir in scratch_dirs for path in scratch_dir.glob("*")
    }

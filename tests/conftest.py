"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from termloom.session import build_session
from tests.support import small_release, tangled_release
from tests.support.tables import write_data_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    """Data directory with the smallest sample release."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def training_dir():
    """Data directory with a sample release large enough for model training."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    """Data directory with the hand-written release."""
    return write_data_folder(
        tmp_path_factory.mktemp("small"), small_release.build_tables()
    )


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    """Data directory with a random release that has frequent key and value collisions."""
    return write_data_folder(
        tmp_path_factory.mktemp("tangled"), tangled_release.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory with empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})

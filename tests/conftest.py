"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import write_dataset
from tillroll.session import build_session
from tillroll.sources.scratch import clear_scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_root) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("awkward")
    for spec, rows in awkward.generate_datasets():
        write_dataset(directory, spec, rows)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for spec, _ in awkward.generate_datasets():
        write_dataset(directory, spec, [])
    return str(directory)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")

"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os

import pytest

from airshed.jobs.workspace import Workspace
from airshed.session import build_session
from airshed.sources.inputs import load_standard_pollutants
from tests import towns
from tests.builders import write_inputs
from tests.comparison import ReferenceResults


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone far from the monitoring network's to expose session time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the directory of tables with nulls and duplicates, or skip if it is missing."""
    if not os.path.isdir(folder := _data_folder("odd")):
        pytest.skip("the test data have no folder 'odd'")
    return folder


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **towns.make_dirty_inputs())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def plain():
    """Return a function that gets the cached reference SQL results for an input directory."""
    cache: dict[str, ReferenceResults] = {}

    def get_results(data_dir: str) -> ReferenceResults:
        if data_dir not in cache:
            cache[data_dir] = ReferenceResults(data_dir)
        return cache[data_dir]

    return get_results


@pytest.fixture
def out(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def setting(request, spark):
    """Return a function that sets a Spark config value for the duration of the test."""

    def set_conf(key: str, value: str) -> None:
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


@pytest.fixture
def no_broadcast(setting, monkeypatch):
    """Plan as if every table were too large to broadcast."""
    monkeypatch.setattr("airshed.operators.balance.MAX_BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def codes(spark):
    return load_standard_pollutants(spark)[0]


@pytest.fixture(scope="session")
def bounds(spark):
    return load_standard_pollutants(spark)[1]

"""Shared fixtures: a local SparkSession, the sample tables, and a small synthetic edge-case dataset."""

import os
from pathlib import Path

import pytest

from foldwise.runtime import build_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR to take the sample tables from",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample(request) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Tables(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    return write_edge_case_tables(Tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session", params=["sample", "odd"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)


@pytest.fixture
def blank(tmp_path) -> Tables:
    """Provide an empty directory for test-specific input tables."""
    (tmp_path / "tables").mkdir()
    return Tables(tmp_path / "tables")


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"

"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from riskframe.runtime import get_session
from tests.odd_tables import write_high_cardinality_uploads, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables at a scale factor with enough fraud cases to evaluate a model."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small tables of edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def many_types_dir(tmp_path_factory):
    """A training upload with 20,000 distinct types, and a few rows to score."""
    return write_high_cardinality_uploads(tmp_path_factory.mktemp("types"), 20_000)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def set_conf(name, value):
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)

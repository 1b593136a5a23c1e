"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from casetally.operators.skew import MIN_ROWS_SETTING
from casetally.session import build_session
from tests.support.compare import spark_settings
from tests.support.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-Xmn400m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force large-input plans: split skewed keys, disable partition coalescing and auto-broadcast."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_ROWS_SETTING: "1",
    }
    with spark_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.01", returncode=4)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small tables in which nearly every value is an edge case."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which all tables except the settings tables are empty."""
    settings_tables = ("allow_lists", "category_groups")
    tables = {
        name: rows if name in settings_tables else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample", "odd"])
def tables_dir(request):
    """Parametrize a test over the sample and edge-case table directories."""
    return request.getfixturevalue(f"{request.param}_dir")

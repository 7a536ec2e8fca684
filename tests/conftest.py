"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest

from pledgecast.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session with one task retry and a large UTC offset to expose time zone bugs."""
    session = build_session(
        "pledgecast-tests",
        {
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the path to a dataset large enough to train models on."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Create a directory of small tables with nulls, invalid values and duplicate rows and keys."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(spark, output_dir)
    return output_dir

"""Shared fixtures for the Spark session, data folders and warehouse."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from headsign.session import build_session
from headsign.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_folder
from tests.builders import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of small queries in one JVM.
            "spark.driver.memory": "4g",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            # The test data spans a DST transition in this time zone; results must not depend on it.
            "spark.sql.session.timeZone": "Europe/Paris",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return data folders by name: two supplied samples, one with edge cases, and an empty one."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return {
        "sample": f"{data_dir}/sf0.001",
        "larger_sample": f"{data_dir}/sf0.01",
        "awkward": write_edge_case_folder(tmp_path_factory.mktemp("awkward"), seed=1),
        "empty": write_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)

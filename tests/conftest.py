"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeworks.operators.groups import MAX_GROUP_ROWS_SETTING
from gaugeworks.session import build_session
from tests.support.frames import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a daylight saving time zone to expose time-zone-dependent results."""
    session = build_session(
        "gaugeworks-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["whole groups", "split groups"])
def group_limit(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with defaults, and treating groups of more than three rows as skewed."""
    overrides = {MAX_GROUP_ROWS_SETTING: "3"} if request.param == "split groups" else {}
    with settings(spark, overrides):
        yield

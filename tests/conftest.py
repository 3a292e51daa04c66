"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from cohortwise.queries.advice import train_advising_model
from cohortwise.session import create_session
from tests import warehouse

# Tests read query plans from the event log. Exclude these unused events to keep it small.
IGNORED_EVENTS = (
    *(
        f"SparkListener{name}"
        for name in (
            "TaskStart",
            "TaskEnd",
            "StageSubmitted",
            "StageCompleted",
            "JobStart",
        )
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def sample_warehouse_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries a failed task once. Its time zone observes DST, which must not affect results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(IGNORED_EVENTS),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("cohortwise-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Path to the sample warehouse with 1,000 grade sheets."""
    return sample_warehouse_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Path to the sample warehouse with 100 grade sheets."""
    return sample_warehouse_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Path to a synthetic warehouse in which nearly every row is an edge case."""
    return warehouse.write(
        spark,
        tmp_path_factory.mktemp("odd"),
        warehouse.EdgeCaseRowGenerator(seed=1).tables(),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Path to a warehouse whose tables are all empty."""
    return warehouse.write(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def saved_model(spark, small_dir):
    """Path to a saved, calibrated model."""
    return train_advising_model(spark, small_dir)

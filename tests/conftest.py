"""Shared fixtures for the Spark session and the input data directories."""

from __future__ import annotations

import os

import pytest

from chronomart.operators.sequence import MIN_SLICE_ROWS_SETTING
from chronomart.session import build_session
from chronomart.sources.warehouse import Warehouse
from tests.awkward_tables import EdgeCaseTables, write_tables
from tests.support import settings

# The tests run many tiny queries, for which JIT compilation and large buffers cost more than they save.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -Xmn700m",
    "spark.buffer.pageSize": "1m",
    # Some tests read row counts from the event log, so keep it as one uncompressed file without query plans.
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.includeTaskMetricsAccumulators": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        [
            "SparkListenerJobStart",
            "SparkListenerStageSubmitted",
            "SparkListenerTaskStart",
            "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
            "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
        ]
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    event_log_dir = tmp_path_factory.mktemp("events").as_uri()
    session = build_session(
        "local[*]", {**TEST_SETTINGS, "spark.eventLog.dir": event_log_dir}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_slices(spark):
    """Lower the minimum slice size so that hot-key handling triggers even on tiny tables."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    """Return the directory that contains the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTables(1).all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})

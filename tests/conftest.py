"""Shared fixtures for Spark sessions and data directories."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from hazeline.operators.lanes import (
    MIN_AGGREGATED_BYTES_SETTING,
    MIN_BUCKET_ROWS_SETTING,
    MIN_TABLE_BYTES_SETTING,
)
from hazeline.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

# Replanning after every stage dominates the runtime of tiny queries, so only some sessions enable AQE.
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"

# Some tests count shuffled rows in the event log. These events would bloat it with full query plans.
_PLAN_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)

# Force small tables through the large-data code paths, in a time zone with daylight saving time.
_LARGE_DATA_SETTINGS = {
    MIN_TABLE_BYTES_SETTING: "0",
    MIN_AGGREGATED_BYTES_SETTING: "0",
    MIN_BUCKET_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        _AQE_ENABLED_SETTING: "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_PLAN_EVENTS),
    }
    session = build_session("tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def new_session(spark) -> Callable[[bool], SparkSession]:
    """Return a factory for sessions with AQE enabled, as in production."""

    def create_session(simulate_large_data: bool) -> SparkSession:
        session = spark.newSession()
        for key, value in {
            _AQE_ENABLED_SETTING: "true",
            **(_LARGE_DATA_SETTINGS if simulate_large_data else {}),
        }.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture
def splitting(new_session) -> SparkSession:
    """Return a session that applies skew splitting even to tiny keys and disables automatic broadcast joins."""
    return new_session(simulate_large_data=True)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))

"""Shared fixtures. ``TEST_DATA_DIR`` points to the generated data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.frames import local_frame
from tallyhouse.operators.skew import HOT_KEY_SETTING
from tallyhouse.session import build_session
from tests.made_up import generate_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Provide a SparkSession. Its time zone deliberately observes DST, since no result may depend on the zone."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.ui.showConsoleProgress": "false",
            # Above this limit Spark evicts skipped stages immediately, which would break workload measurements.
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def setting(spark) -> Iterator:
    """Yield a function that overrides session config values until the end of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def hot_keys(setting) -> None:
    """Lower the hot key threshold and disable auto-broadcast so small tables exercise large-table code paths."""
    setting(HOT_KEY_SETTING, 20)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


def get_data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))

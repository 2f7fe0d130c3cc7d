"""Spark session and input data fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leadtrail.functions.skew import MIN_SHARE_SETTING
from leadtrail.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, so the optimizing JIT is not worth its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def skewed_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a very low hot-key threshold and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(MIN_SHARE_SETTING, "0.011")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return store(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return store(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def case(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Return a session and a source folder. The edge-case tables exercise skew handling."""
    session_fixture = "skewed_spark" if request.param == "awkward" else "spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        request.param
    )

"""Shared fixtures: the Spark session and the sample, edge-case and empty datasets."""

import os
import sys
from pathlib import Path

import pytest

from fleetlake import Lake, build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.compare")

# The suite runs thousands of tiny jobs, so compilation and process startup dominate its runtime.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry each failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            **FAST_STARTUP_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))

from __future__ import annotations

import os

import pytest

from quire.operators.ordering import MIN_RANGES_SETTING
from quire.session import build_session
from tests.messy_tables import write_messy_tables
from tests.support import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            MIN_RANGES_SETTING: "2",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample data at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write a small dataset with frequent data quality issues of every kind and return its path."""
    data_dir = str(tmp_path_factory.mktemp("messy"))
    write_messy_tables(data_dir, seed=1)
    return data_dir


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield

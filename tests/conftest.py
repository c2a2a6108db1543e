from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stridelake.session import create_local_session
from stridelake.storage.lake import Lake

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "3",
        # Test tables are tiny, so the C2 JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces the shuffle-based code paths for large tables, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins enabled but a threshold so low that every table exceeds it."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "240")
    return session


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.fresh(spark)


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the root directory containing one dataset per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])

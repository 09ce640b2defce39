import os

import pytest

from lanewatch.session import build_session
from tests.odd_tables import write_edge_case_tables

# Reduce the fixed overhead of thousands of tiny jobs without affecting query plans.
SMALL_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # An unusual UTC offset exposes results that incorrectly depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", SMALL_JOB_SETTINGS | settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(path)
    return path


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    monkeypatch.setattr("lanewatch.operators.joins.MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def live_session(spark):
    """Use fewer state partitions to reduce micro-batch overhead, and stop all streaming queries on teardown."""
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)

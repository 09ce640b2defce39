import pytest


@pytest.fixture
def no_broadcasts(nothing_is_broadcast, monkeypatch):
    """Disable broadcasting of both tables and id lists to simulate a large corpus."""
    monkeypatch.setattr("lanewatch.llm.corpus.MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches so that tasks must carry state across batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

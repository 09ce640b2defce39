"""Tests for the intermediate batches passed between a service's streaming queries."""

from pathlib import Path

import pytest

from lanewatch.operators.features import with_window_features
from lanewatch.schemas import TIMESERIES, with_sent_at
from lanewatch.storage import drafted, write_text
from lanewatch.streaming import services
from tests.feeds import FeedHarness, make_window_row
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("live_session")

WINDOWS = [make_window_row("a", 660 * n, 660 * n + 70, flow=n) for n in range(6)]


@pytest.fixture
def road(spark, folder, monkeypatch):
    monkeypatch.setattr("lanewatch.streaming.service.MAX_BATCHES_AHEAD", 1)
    return FeedHarness(spark, folder, TIMESERIES)


def list_batch_ids(service, stage):
    return sorted(
        int(path.name.partition("=")[2])
        for path in Path(service.folder(stage, "rows")).glob("batch=*")
    )


def assert_features_match_batch(service):
    expected = with_window_features(
        service.spark.createDataFrame(WINDOWS, with_sent_at(TIMESERIES))
    )
    assert_same_rows(
        service.read("features"), expected.select(service.read("features").columns)
    )


def test_consumed_batches_are_deleted_without_data_loss_on_restart(spark, road):
    service = services.stream_rolling_features(
        spark, road.feed, road.videos, road.output
    )
    for row in WINDOWS[:4]:
        road.send(row)
        service.drain()
        assert (
            max(len(list_batch_ids(service, stage)) for stage in ("intake", "windows"))
            <= 2
        )
    service.stop()
    assert list_batch_ids(service, "intake") == [2, 3]

    service = services.stream_rolling_features(
        spark, road.feed, road.videos, road.output
    )
    assert_features_match_batch(road.play(service, WINDOWS[4:5], WINDOWS[5:]))
    assert list_batch_ids(service, "intake") == [2, 3, 5, 6]


def test_batches_are_retained_while_downstream_query_is_stopped(spark, road):
    service = services.stream_rolling_features(
        spark, road.feed, road.videos, road.output
    )
    service.queries["windows"].stop()
    for row in WINDOWS[:4]:
        road.send(row)
        service.queries["intake"].processAllAvailable()
    service.stop()
    assert list_batch_ids(service, "intake") == [0, 1, 2, 3]

    service = services.stream_rolling_features(
        spark, road.feed, road.videos, road.output
    )
    assert_features_match_batch(road.play(service, WINDOWS[4:]))


def test_only_the_writer_that_committed_an_entry_gets_a_delete_callback(spark, folder):
    first_callbacks, second_callbacks = [], []
    for callbacks in (first_callbacks, second_callbacks):
        with drafted(spark, folder, "entry", callbacks.append) as staging_dir:
            write_text(spark, f"{staging_dir}/entry/file", "")
    assert (len(first_callbacks), second_callbacks) == (1, [])
    first_callbacks[0]()
    assert not list(Path(folder).iterdir())

"""Tests for cameras whose clocks are skewed but self-consistent, because they match their catalogue entries."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewatch.errors import InputError
from lanewatch.operators.features import with_window_features
from lanewatch.schemas import TIMESERIES, with_sent_at
from lanewatch.streaming import services
from lanewatch.streaming.clock import Clock, get_latest_ticks
from lanewatch.streaming.feed import Feed
from tests.feeds import FeedHarness, video, make_window_row
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("live_session")

TICKS = st.dictionaries(st.sampled_from([None, *"abcde"]), st.integers(1, 30))


def assert_no_rows_dropped(service, windows):
    expected = with_window_features(
        service.spark.createDataFrame(windows, with_sent_at(TIMESERIES))
    )
    features = service.read("features")
    assert_same_rows(features, expected.select(features.columns))
    assert service.read("late_rows").isEmpty()


@given(st.lists(TICKS, max_size=8), st.integers(1, 4))
def test_clock_tracking_only_leaders_matches_full_history(batches, quorum):
    clock = Clock()
    for count, ticks in enumerate(batches, 1):
        clock = clock.after(ticks, quorum)
        heartbeat, *camera_ticks = (
            max(b.get(camera, 0) for b in batches[:count])
            for camera in (None, *"abcde")
        )
        assert clock.now_ms == max(heartbeat, sorted(camera_ticks)[-quorum])
        assert len(clock.leaders) <= quorum


def test_collects_only_heartbeat_and_leading_cameras(spark):
    ticks = [(f"camera {n % 100}", n) for n in range(10, 1_000)] + [
        (None, 1),
        (None, 2),
        (None, None),
        ("late", None),
    ]
    df = spark.createDataFrame(ticks, "witness string, tick_ms long")
    assert get_latest_ticks(df, 2) == {None: 2, "camera 99": 999, "camera 98": 998}
    assert get_latest_ticks(df.limit(0), 2) == {}


def test_fast_camera_clock_does_not_make_backlog_rows_late(spark, folder):
    harness = FeedHarness(spark, folder, TIMESERIES, files_per_batch=1)
    sent_rows = []
    harness.list(video("fast", 7_200, "south"))
    for start in (0, 660, 1_320):
        rows = [
            make_window_row("a", start, start + 70),
            make_window_row("fast", start, 7_200 + start + 70, camera="south"),
        ]
        # The file system clock lags slightly behind the accurate camera's clock.
        harness.send(*rows, delivered=start + 65)
        sent_rows += rows
    service = services.stream_rolling_features(
        spark, harness.feed, harness.videos, harness.output
    ).drain()
    assert_same_rows(
        service.read("features").select("video_path", "window_start_sec"),
        [("a", 0), ("a", 660)],
    )
    assert_no_rows_dropped(harness.play(service), sent_rows)


def test_single_camera_does_not_reach_quorum_and_its_tick_survives_restart(
    spark, folder
):
    harness = FeedHarness(spark, folder, TIMESERIES, clock_quorum=2)
    month_sec = 30 * 86_400
    harness.list(
        video("fast", month_sec, "south"), video("fast too", month_sec, "south")
    )
    future_rows = [
        make_window_row(path, 0, month_sec + 70, camera="south")
        for path in ("fast", "fast too")
    ]
    on_time_rows = [make_window_row("a", start, start + 70) for start in (0, 660, 720)]

    harness.send(*future_rows)
    services.stream_rolling_features(
        spark, harness.feed, harness.videos, harness.output
    ).wait()
    harness.send(*on_time_rows[:2])
    service = services.stream_rolling_features(
        spark, harness.feed, harness.videos, harness.output
    ).drain()
    assert_same_rows(
        service.read("features").select("video_path", "window_start_sec"), [("a", 0)]
    )
    assert_no_rows_dropped(
        harness.play(service, on_time_rows[2:]), future_rows + on_time_rows
    )


def test_rejects_zero_quorum(folder):
    with pytest.raises(InputError, match="at least one camera"):
        Feed(folder, clock_quorum=0)

"""Tests for caching in a service's intake query."""

import pytest

from lanewatch.schemas import TRACKS
from lanewatch.streaming import intake
from lanewatch.streaming.service import Service, Stage
from tests.feeds import FeedHarness, make_track_row
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("live_session")


def test_validates_track_rows_without_caching_the_batch(spark, folder):
    harness = FeedHarness(spark, folder, TRACKS)
    plans = []

    def prepare(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.select("track_id")

    service = Service(spark, harness.feed, harness.output, harness.videos)
    service.end_with(
        Stage(
            "last", intake.add_intake(service, intake.TRACK_ROWS, prepare)
        ).appended_to("admitted")
    )
    harness.send(
        make_track_row("a", 1, 1.0, 1), make_track_row("a", 1, 1.0, 2, delay=500)
    )
    assert_same_rows(service.start().wait().read("admitted"), [(1,)])
    assert_same_rows(
        service.read("late_rows").select("track_id", "reason"), [(2, "not_on_time")]
    )
    assert len(plans) > 1 and not any("InMemoryRelation" in plan for plan in plans)

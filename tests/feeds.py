"""Synthetic rows and a manually driven feed for testing the streaming services."""

import os
from datetime import timedelta
from itertools import count
from pathlib import Path

from pyspark.sql import SparkSession

from lanewatch.schemas import CAMERA_CONFIG, VIDEOS, with_sent_at
from lanewatch.streaming.feed import Feed, close_feed, send_heartbeat
from tests.odd_tables import START, write_rows

CALIBRATION = ("north", (0.0, 100.0, 0.0, 100.0), 0.5, 50.0, 60)


def at(seconds: float):
    """Return the timestamp ``seconds`` after the default recording start time."""
    return START + timedelta(seconds=seconds)


def video(path: str, start_sec: float = 0, camera: str = "north") -> tuple:
    """Build a catalogue row for a recording of about seven hours."""
    return path, camera, at(start_sec), 4.0, 100_000, 1280


def make_window_row(
    path: str | None,
    window_start: int,
    sent_sec: float,
    flow: int = 3,
    camera: str = "north",
) -> tuple:
    """Build an indicator window row sent ``sent_sec`` seconds after ``START``."""
    return camera, path, window_start, flow, 10.0, 0.1, 36.0, at(sent_sec)


def make_track_row(
    path: str,
    frame: int,
    time_sec: float,
    track_id: int,
    delay: float = 0,
    y: float = 5.0,
) -> tuple:
    """Build a track row whose bounding box covers 1% of the ROI."""
    return (
        "north",
        path,
        frame,
        time_sec,
        track_id,
        5.0,
        y,
        10.0,
        10.0,
        at(time_sec + delay),
    )


class FeedHarness:
    """A single-schema test feed, with a catalogue of the recordings a, b and c, and one calibrated camera."""

    def __init__(self, spark: SparkSession, base_dir: str, schema, **settings):
        self._spark = spark
        self._schema = with_sent_at(schema)
        self._numbers = count()
        self.feed = Feed(f"{base_dir}/feed", stop_when_drained=True, **settings)
        self.videos = f"{base_dir}/videos"
        self.output = f"{base_dir}/out"
        Path(self.feed.path).mkdir(parents=True)
        self.camera_config = write_rows(
            f"{base_dir}/camera_config.parquet", CAMERA_CONFIG, [CALIBRATION]
        )
        self.list(*map(video, "abc"))

    def deliver(
        self, target_dir: str, schema, rows, delivered: float | None = None
    ) -> None:
        """Write a file to ``target_dir`` atomically, since a streaming query may be reading from it."""
        Path(target_dir).mkdir(exist_ok=True)
        temp_file = Path(write_rows(f"{target_dir}/.incoming", schema, rows))
        if delivered is not None:
            os.utime(temp_file, (at(delivered).timestamp(),) * 2)
        temp_file.rename(f"{target_dir}/{next(self._numbers)}.parquet")

    def list(self, *videos: tuple) -> None:
        """Add recordings to the catalogue."""
        self.deliver(self.videos, VIDEOS, videos)

    def send(self, *rows: tuple, delivered: float | None = None) -> None:
        """Write one file to the feed, optionally setting its modification time to ``at(delivered)``."""
        self.deliver(self.feed.path, self._schema, rows, delivered)

    def beat(self, seconds: float) -> None:
        """Send a heartbeat signalling that all rows sent before ``at(seconds)`` have arrived."""
        send_heartbeat(self._spark, self.feed.path, at(seconds).isoformat())

    def play(self, service, *batches):
        """Send each batch of rows as its own micro-batch, close the feed, and wait for the service to terminate."""
        for rows in batches:
            self.send(*rows)
            service.drain()
        close_feed(self._spark, self.feed.path)
        return service.wait()

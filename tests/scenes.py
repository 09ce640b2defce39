"""Synthetic vehicle detections with known ground-truth identities."""

import random
from collections.abc import Iterable
from datetime import timedelta

from lanewatch.schemas import DETECTIONS, VIDEOS, with_sent_at
from tests.odd_tables import START, write_rows

FPS = 4.0


def make_vehicle_boxes(
    frames: Iterable[int],
    x: float = 100.0,
    y: float = 900.0,
    speed: float = -5.0,
    look=None,
) -> list[tuple]:
    """Return a 60x100 bounding box for each frame, starting at ``y`` on frame 0 and moving ``speed`` pixels/frame."""
    return [
        (frame, x, y + speed * frame, x + 60, y + speed * frame + 100, 2, 0.9, look)
        for frame in frames
    ]


def make_crowded_scene(seed: int, frames: int) -> list[tuple]:
    """Generate overlapping vehicles with position jitter, missed detections and occlusions.

    Some vehicles have no appearance embedding, and one stationary vehicle remains for the entire scene.
    """
    rng = random.Random(seed)
    boxes = make_vehicle_boxes(
        [frame for frame in range(1, frames) if frame % 97 < 80], x=900.0, speed=0.0
    )
    for _ in range(frames // 12):
        start = rng.randrange(1, frames)
        speed = rng.uniform(-14, 14)
        detection_prob = rng.choice([1, 0.9, 0.55, 0.3])
        embedding = rng.choice([None, [rng.gauss(0, 1) for _ in range(4)]])
        lane_x = rng.choice([100, 140, 300])
        occluded_frames = range(start + 9, start + 9 + rng.choice([0, 5, 30, 31]))
        for frame in range(start, start + rng.choice([2, 60, 250])):
            if rng.random() < detection_prob and frame not in occluded_frames:
                boxes += make_vehicle_boxes(
                    [frame],
                    lane_x + rng.gauss(0, 2),
                    500 - speed * start + rng.gauss(0, 2),
                    speed,
                    embedding,
                )
    return boxes


def write_scene(
    data_dir: str, boxes: list[tuple], frame_count: int, seed: int = 0
) -> str:
    """Write the tables for one video. Detections are shuffled, partly duplicated and delayed by up to two minutes."""
    rng = random.Random(seed)
    rows = [
        (
            n,
            "road",
            *box,
            START + timedelta(seconds=box[0] / FPS + rng.choice([0, 1, 45, 120])),
        )
        for n, box in enumerate(boxes)
    ]
    rows += rows[::7]
    write_rows(
        f"{data_dir}/detections.parquet",
        with_sent_at(DETECTIONS),
        rng.sample(rows, len(rows)),
    )
    write_rows(
        f"{data_dir}/videos.parquet",
        VIDEOS,
        [("road", "north", START, FPS, frame_count, 1280)],
    )
    return data_dir

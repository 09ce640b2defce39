"""Generate a small synthetic dataset in which nearly every row is an edge case.

Covers values on region, window and horizon boundaries, out-of-order timestamps, series that span several blocks
with long gaps, and keys that are empty, look numeric or contain delimiters.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import count
from math import inf, isfinite, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lanewatch import schemas
from lanewatch.sources.inbox import LAYOUTS

ROI = {"x_min": 0.0, "x_max": 100.0, "y_min": 0.0, "y_max": 200.0}
CAMERA_CONFIG = [
    ("north", ROI, 0.5, 50.0, 60),
    ("007", ROI, 0.25, 100.0, 7),
    ("", ROI, 0.5, 50.0, 3_600),
    ('pont/vélin, "橋"', ROI, 0.5, 75.0, 30),
    ("mirrored", ROI, -0.5, 50.0, 60),
    ("flat", ROI | {"y_max": 0.0}, 0.5, 50.0, 60),
    (
        "inside-out",
        {"x_min": 100.0, "x_max": 0.0, "y_min": 200.0, "y_max": 0.0},
        0.5,
        50.0,
        60,
    ),
    ("blurred", ROI | {"x_max": nan}, 0.5, 50.0, 60),
    ("unmeasured", None, 0.5, None, 60),
    ("timeless", ROI, 0.5, 50.0, 0),
]
CAMERAS = [row[0] for row in CAMERA_CONFIG] + ["unknown"]
RECORDINGS = [
    (camera, f' {camera}, take "{take}"\n\\é.mp4 ')
    for camera in CAMERAS
    for take in range(3)
]
START = datetime(2025, 3, 9, 23, 58, 0, 250_000, tzinfo=UTC)


def _random_sent_at(pick, time_sec: float, delays: list[float]) -> datetime:
    return START + timedelta(
        seconds=(time_sec if isfinite(time_sec) else 0) + pick(delays)
    )


def _videos(pick):
    for n, (camera, video) in enumerate(RECORDINGS):
        if n % 7 != 5:
            fps = 4.0 if n % 3 < 2 else pick([0.0, None, nan, -4.0, 4.0])
            yield video, camera, START, fps, (
                pick([300, 9_000]) if n % 11 != 10 else None
            ), (1280 if n % 13 != 12 else 0)


def _generate_tracks(pick):
    for camera, video in RECORDINGS:
        for track_id in (-3, 1, 2, 255, 256, 2**40):
            frame = pick([-20, 1, 200, 230, 2_380])
            y = pick([60.0, 110.0, 200.0])
            for _ in range(pick([1, 12, 40])):
                frame += pick([1, 1, 1, 1, 1, 2, 4, 25, 700])
                y = (y + pick([0, 0, -5, -10, -25, -30, 10, 25])) % 215
                time_sec = frame / 4
                delays = [0, 1, 1, 1, 60, 119, 120, 120.25, 5_000, -0.25]
                if pick(range(12)) == 0:
                    time_sec = pick([time_sec - 0.25, time_sec - 90, nan, inf, -inf])
                x = pick([50.0] * 12 + [0.0, 100.0, 100.5, None, nan, inf])
                centre = x, pick([y] * 20 + [None, nan])
                size = pick([40.0] * 9 + [0.0, None, nan]), pick(
                    [80.0] * 9 + [900.0, None]
                )
                yield camera, video, frame, time_sec, track_id, *centre, *size, _random_sent_at(
                    pick, time_sec, delays
                )


def _generate_windows(pick):
    window_lengths = {row[0]: row[4] for row in CAMERA_CONFIG}
    for camera, video in RECORDINGS[:-1]:
        window_sec = window_lengths.get(camera) or 60
        start = pick([-3 * window_sec, 0, 0, 14_400 - 5 * window_sec])
        for _ in range(pick([1, 2, 70, 70])):
            start += pick([window_sec] * 16 + [2 * window_sec, 11, 14_400, 100_000])
            speed = pick([2.675, 5.0, 5.0, 14.5, 15.0, 20.0, 30.0, None, nan])
            kmh = pick([0.125, 0.375, 2.675, 40.0, 60.0, 60.0, 80.0, None, nan])
            metrics = (
                pick([None, 0, 1, 9, 17]),
                speed,
                pick([0.0, 0.0005, 0.0625, 0.1, 1.5, None, nan]),
                kmh,
            )
            yield camera, video, start, *metrics, _random_sent_at(
                pick, start, [0, 70, 70, 70, 400, 600, 601, -1, 90_000]
            )


def _generate_accidents(pick, windows):
    for camera, video, start, *_ in windows[::6]:
        time_sec = pick(
            [
                start + offset
                for offset in (0.0, 0.5, 0.75, -0.25, 60.0, 300.0, 300.25, 900.0)
            ]
            + [None, nan, inf]
        )
        for _ in range(pick([1, 1, 2])):
            severity = pick(["low", " Medium ", "HIGH", "\thigh", "unsure", "", None])
            noisy_key = pick([camera] * 9 + ["north"]), pick(
                [video] * 9 + [video.strip()]
            )
            yield *noisy_key, pick([1, None]), time_sec, None, severity
    for camera, video in RECORDINGS[::2]:
        yield camera, video, 1, pick([75.0, 360.0, -1.0]), "made-up crash", "low"


def _generate_requests(pick, windows):
    ids = count()
    for camera, video, start, *_ in windows[::3] + [(*RECORDINGS[-1], 0)]:
        target_sec = pick(
            [
                start + 0.0,
                start + 30.0,
                start - 3.5,
                start + 50_000.0,
                -1e9,
                1e12,
                None,
                nan,
                -inf,
            ]
        )
        yield next(ids), camera, video, target_sec


def _generate_detections(pick):
    ids = count(10**10, -1)
    for _, video in RECORDINGS[:-2]:
        for _ in range(30):
            frame = pick([0, 1, 2, 2, 3, 300, 301, 4_096, 4_097])
            bbox = (
                pick([0.0] * 8 + [None, nan]),
                5.0,
                pick([10.0] * 8 + [0.0, inf]),
                pick([9.0] * 9 + [4.0]),
            )
            attributes = (
                pick([0, 2, 2, 3, 5, 7, None]),
                pick([0.25, 0.75, None, nan]),
                pick([[1.0, 2.0], [], None]),
            )
            yield next(ids), video, frame, *bbox, *attributes, _random_sent_at(
                pick, frame / 4, [1]
            )


def _generate_config_files(pick):
    valid_config = {
        "roi": ROI | {"y_min": 60},
        "meters_per_pixel_y": 0.125,
        "counting_line_y": 100,
        "time_window_sec": 120,
    }
    overrides = [
        {},
        {"extra": {"roi": [1]}},
        {"roi": {"x_min": 900, "x_max": 901, "y_min": 0, "y_max": 1}},
        {"roi": None},
        {"roi": [0, 1, 0, 1]},
        {"roi": "whole picture"},
        {"roi": ROI | {"x_max": "100"}},
        {"roi": ROI | {"x_max": 0}, "time_window_sec": 0},
        {"roi": {"X_MIN": 0, "x_max": 1, "y_min": 0, "y_max": 1}},
        {"counting_line_y": "NaN"},
        {"counting_line_y": ""},
        {"counting_line_y": True, "meters_per_pixel_y": None},
        {"time_window_sec": 60.5},
        {"time_window_sec": -60},
    ]
    text = json.dumps(valid_config)
    bodies = [
        json.dumps(valid_config | override, indent=pick([None, 2]))
        for override in overrides
    ]
    bodies += [
        "",
        " \n",
        "null",
        "3",
        "{}",
        f"[{text}]",
        text[:-1],
        text + " x",
        text + text,
        f"{text}, {text}",
    ]
    bodies += [text.replace('"', "'")]
    for n, body in enumerate(bodies + bodies[:2] * 2):
        yield f"{n}-é.json", pick(["007", "flat", "unknown"]), START + timedelta(
            hours=pick([0, 1])
        ), body
    yield "nothing-in-view.json", "north", START, bodies[2]


def _generate_inbox_files(pick):
    """Yield inbox rows containing deliberately malformed CSV files."""
    numbers = [
        "",
        "2.0",
        "2.",
        "+7",
        "-60",
        ".5",
        "2.5",
        "1e2",
        "1.5E-3",
        '"60"',
        '""',
        "1e999",
        "NaN",
        "Infinity",
        " 2",
    ]
    numbers += [
        "2d",
        "0x1F",
        "1_0",
        "٣",
        "#ERR",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        '"2\n"',
    ]
    texts = [
        "",
        '""',
        " Low ",
        "back\\slash\\",
        '"a, ""b""\r\n\r\nc\\"',
        '5" nail',
        "橋",
        f'"{'""ab,' * 9_000}"',
    ]

    def generate_cell(data_type: str) -> str:
        return pick(
            texts
            if data_type == "string"
            else ["0", "60", "120", "14400"] * 40 + numbers
        )

    for n in range(150):
        layout = pick(LAYOUTS)
        columns = [name for name in [*layout.columns, "note"] if pick(range(12))][
            :: pick([1, -1])
        ]
        lines = [
            ",".join(
                pick([name] * 30 + [f'"{name}"'] * 9 + [name.upper()])
                for name in columns
            )
        ]
        for _ in range(pick([0, 2, 2, 8])):
            record = ",".join(
                generate_cell(layout.columns.get(name, "string")) for name in columns
            )
            lines += pick(
                [[record]] * 6
                + [[record, record], ["", record], [record + ","], [" "], ["1"]]
            )
        newline = pick(["\n", "\r\n"])
        body = (
            pick(["", "", "\ufeff", "\ufeff\n"])
            + pick([newline.join(lines)] * 19 + [""])
            + pick(["", newline])
        )
        kind = pick([layout.kind] * 19 + [layout.kind.title()])
        yield f"{n}, é.csv", kind, *pick(RECORDINGS), START + timedelta(
            hours=pick([0, 1, 2, 3])
        ), body


def _generate_forest_nodes(pick):
    ids = count(500, -1)

    def build_subtree(tree_id: int, depth: int):
        node_id = next(ids)
        if depth >= tree_id % 5:
            return [
                (
                    node_id,
                    tree_id,
                    depth == 0,
                    None,
                    None,
                    None,
                    None,
                    pick([0.013, 0.307, 0.911, 0.997, 0.997]),
                )
            ]
        left = build_subtree(tree_id, depth + 1)
        right = build_subtree(tree_id, depth + 1)
        split = (
            pick(schemas.FEATURE_COLUMNS),
            pick([-0.01, 0.051, 0.51, 8.51, 50.1]),
            left[0][0],
            right[0][0],
        )
        return [(node_id, tree_id, depth == 0, *split, None), *left, *right]

    return [node for tree_id in range(7) for node in build_subtree(tree_id, 0)]


def write_rows(path: str, schema, rows) -> str:
    """Write tuples to a single Parquet file and return its path. Values must follow the Spark schema's field order."""
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )
    return path


def write_edge_case_tables(data_dir: str, seed: int = 7) -> None:
    """Write each edge-case table to ``data_dir`` as a Parquet file."""
    rng = random.Random(seed)
    pick = rng.choice

    def duplicate_and_shuffle(rows) -> list:
        rows = [row for row in rows for _ in range(pick([1, 1, 1, 2, 5]))]
        return rng.sample(rows, len(rows))

    windows = list(_generate_windows(pick))
    tables = {
        "camera_config": (schemas.CAMERA_CONFIG, CAMERA_CONFIG),
        "config_files": (schemas.CONFIG_FILES, _generate_config_files(pick)),
        "forest_nodes": (schemas.FOREST_NODES, _generate_forest_nodes(pick)),
        "videos": (schemas.VIDEOS, _videos(pick)),
        "frames": (
            schemas.FRAMES,
            duplicate_and_shuffle(
                (video, n, None) for _, video in RECORDINGS for n in (0, 1, 300, 301)
            ),
        ),
        "detections": (
            schemas.with_sent_at(schemas.DETECTIONS),
            duplicate_and_shuffle(_generate_detections(pick)),
        ),
        "tracks": (
            schemas.with_sent_at(schemas.TRACKS),
            duplicate_and_shuffle(_generate_tracks(pick)),
        ),
        "traffic_windows": (
            schemas.with_sent_at(schemas.TIMESERIES),
            duplicate_and_shuffle(windows),
        ),
        "accidents": (
            schemas.ACCIDENTS,
            duplicate_and_shuffle(_generate_accidents(pick, windows)),
        ),
        "risk_requests": (schemas.RISK_REQUESTS, _generate_requests(pick, windows)),
        "inbox_files": (schemas.INBOX_FILES, _generate_inbox_files(pick)),
    }
    for name, (schema, rows) in tables.items():
        write_rows(f"{data_dir}/{name}.parquet", schema, rows)

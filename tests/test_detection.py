import math
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import onnxruntime
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from lanewatch import cli
from lanewatch.errors import InputError
from lanewatch.plans.footage import detect_objects
from lanewatch.queries import footage
from lanewatch.schemas import FRAMES, VIDEOS
from lanewatch.vision.detectors import (
    Boxes,
    BrightBlobDetector,
    BrightnessHistogramEmbedder,
    Perception,
)
from lanewatch.vision.networks import load_perception_from_files
from tests.odd_tables import START, write_rows
from tests.onnx_models import write_grid_detector, write_quadrant_embedder
from tests.support import assert_same_rows, read_csv_records, read_records, run_sql

GREYS = [0, 127, 128, 250, 255]


def flood_fill(image: np.ndarray) -> list[tuple]:
    unvisited = {(int(y), int(x)) for y, x in np.argwhere(image >= 128)}
    blobs = []
    while unvisited:
        pixels = [unvisited.pop()]
        for y, x in pixels:
            neighbours = {(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)} & unvisited
            unvisited -= neighbours
            pixels += neighbours
        ys, xs = zip(*pixels)
        x1 = min(xs)
        y1 = min(ys)
        x2 = max(xs) + 1
        y2 = max(ys) + 1
        if len(pixels) >= 4:
            blobs.append(
                (
                    x1,
                    y1,
                    x2,
                    y2,
                    int(image[ys, xs].max()) % 8,
                    len(pixels) / ((x2 - x1) * (y2 - y1)),
                )
            )
    return blobs


def encode_pgm(image: np.ndarray) -> bytes:
    return b"P5\n%d %d\n255\n" % image.shape[::-1] + image.astype(np.uint8).tobytes()


@settings(deadline=None)
@given(
    arrays(
        np.uint8,
        array_shapes(min_dims=3, max_dims=3, max_side=7),
        elements=st.sampled_from(GREYS),
    )
)
def test_blob_detector_matches_flood_fill(images):
    actual = zip(*(values.tolist() for values in BrightBlobDetector()(images)))
    expected = [
        (n, *blob) for n, image in enumerate(images) for blob in flood_fill(image)
    ]
    assert sorted(
        (n, *corners, class_id, confidence)
        for n, corners, class_id, confidence in actual
    ) == sorted(expected)


def iter_valid_frames(data_dir: str):
    """Yield each valid frame's key and time, its decoded image, and the scale factor from image to video pixels."""
    frames = run_sql(
        data_dir,
        """SELECT DISTINCT video_path, frame_idx, frame_idx / fps, frame_width, image
        FROM frames JOIN videos USING (video_path)
        WHERE fps > 0 AND frame_width > 0 AND frame_idx BETWEEN 1 AND frame_count AND image IS NOT NULL""",
    )
    for *frame, frame_width, image in zip(*frames.to_pydict().values()):
        _, size, _, pixels = image.split(b"\n", 3)
        width, height = map(int, size.split())
        if len(pixels) == width * height:
            yield frame, np.frombuffer(pixels, np.uint8).reshape(
                height, width
            ), frame_width / width


def test_sample_frame_detections_match_flood_fill(spark, sample_dir):
    expected = [
        (*frame, *(corner * scale for corner in corners), class_id, confidence)
        for frame, image, scale in iter_valid_frames(sample_dir)
        for *corners, class_id, confidence in flood_fill(image)
    ]
    assert_same_rows(footage.detect_objects(spark, sample_dir), expected)


def reference_iou(a: tuple, b: tuple) -> float:
    intersection = math.prod(
        max(min(a[n + 2], b[n + 2]) - max(a[n], b[n]), 0) for n in (0, 1)
    )
    return intersection / (
        sum((box[2] - box[0]) * (box[3] - box[1]) for box in (a, b)) - intersection
    )


def reference_thumbnail(pixels: np.ndarray) -> np.ndarray:
    """Resize to 8x8 with bilinear interpolation, rounding to the nearest byte value."""
    thumbnail = np.zeros((8, 8))
    for index in np.ndindex(8, 8):
        y, x = (
            min(max((n + 0.5) * size / 8 - 0.5, 0), size - 1)
            for n, size in zip(index, pixels.shape)
        )
        neighbours = product(
            *({math.floor(coord), math.ceil(coord)} for coord in (y, x))
        )
        thumbnail[index] = sum(
            int(pixels[r, c]) * (1 - abs(y - r)) * (1 - abs(x - c))
            for r, c in neighbours
        )
    return np.floor(thumbnail + 0.5)


def test_stored_networks_match_unbatched_inference(spark, small_dir):
    sessions = {
        row["role"]: onnxruntime.InferenceSession(row["body"])
        for row in read_records(small_dir, "networks")
    }

    def infer(role: str, image: np.ndarray) -> np.ndarray:
        return sessions[role].run(
            None, {"images": (np.stack([[image] * 3]) / 255).astype(np.float32)}
        )[0][0]

    expected = []
    for frame, image, scale in iter_valid_frames(small_dir):
        candidates, nms_boxes = infer("detector", image).T, []
        confident = candidates[candidates[:, 4:].max(axis=1) > 0.25].tolist()
        for x, y, width, height, *scores in sorted(
            confident, key=lambda candidate: -max(candidate[4:])
        ):
            box = (
                x - width / 2,
                y - height / 2,
                x + width / 2,
                y + height / 2,
                scores.index(max(scores)),
                max(scores),
            )
            nms_boxes += [box] * all(
                other[4] != box[4] or reference_iou(box, other) <= 0.7
                for other in nms_boxes
            )
        for x1, y1, x2, y2, *prediction in (
            box for box in nms_boxes if box[4] in (2, 3, 5, 7)
        ):
            embedding = infer(
                "appearance",
                reference_thumbnail(
                    image[int(y1) : math.ceil(y2), int(x1) : math.ceil(x2)]
                ),
            )
            expected.append(
                (
                    *frame,
                    *(scale * corner for corner in (x1, y1, x2, y2)),
                    *prediction,
                    embedding.tolist(),
                )
            )
    detections_df = footage.detect_and_embed_vehicles(spark, small_dir)
    assert_same_rows(detections_df.drop("detection_id"), expected, tolerance=1e-5)
    assert (
        detections_df.select("detection_id").distinct().count() == len(expected) > 100
    )


def test_every_vehicle_gets_an_embedding(spark, small_dir):
    embedded_df = footage.detect_and_embed_vehicles(
        spark, small_dir, Perception(make_embedder=BrightnessHistogramEmbedder)
    )
    vehicles_df = footage.detect_objects(spark, small_dir).filter(
        "class_id IN (2, 3, 5, 7)"
    )
    assert_same_rows(embedded_df.select(vehicles_df.columns), vehicles_df)
    assert np.linalg.norm(
        [row.embedding for row in embedded_df.collect()], axis=1
    ) == pytest.approx(1)


def test_stored_networks_detect_and_embed_bright_objects(spark, small_dir):
    detections = footage.detect_and_embed_vehicles(spark, small_dir).collect()
    blobs_by_frame = defaultdict(list)
    for blob in footage.detect_objects(spark, small_dir).collect():
        blobs_by_frame[blob[:2]].append(blob)

    def is_center_in_blob(box):
        x = (box.x1 + box.x2) / 2
        y = (box.y1 + box.y2) / 2
        return any(
            b["x1"] <= x <= b["x2"] and b["y1"] <= y <= b["y2"]
            for b in blobs_by_frame.get(box[1:3], ())
        )

    assert np.mean(list(map(is_center_in_blob, detections))) > 0.9
    assert {len(box.embedding) for box in detections} == {16} and {
        box.class_id for box in detections
    } <= {2, 3, 5, 7}


@pytest.fixture
def inputs(folder):
    pixels = np.zeros((32, 64))
    pixels[16:32, 32:40], pixels[16:32, 40:48] = 255, 153
    # Synthetic frames, some of them deliberately corrupted.
    images = [
        encode_pgm(pixels),
        None,
        encode_pgm(pixels)[:-1],
        b"P6" + encode_pgm(pixels)[2:],
        encode_pgm(np.zeros((8, 8))),
        encode_pgm(pixels),
    ]
    frames = [("road", n, image) for n, image in enumerate(images, 1)]
    frames += [("stuck", 1, images[0]), ("stray", 1, images[0])]
    Path(folder, "frames").mkdir()
    for file_idx in range(2):
        write_rows(f"{folder}/frames/{file_idx}.parquet", FRAMES, frames * 2)
    videos = [
        ("road", "north", START, 2.0, 5, 640),
        ("stuck", "north", START, float("nan"), 5, 640),
    ]
    return (
        f"{folder}/frames",
        write_rows(f"{folder}/videos.parquet", VIDEOS, videos),
        f"{folder}/out",
    )


def test_deduplicates_frames_and_reports_unreadable_input(spark, inputs):
    detections_df = detect_objects(spark, *inputs)
    assert_same_rows(
        detections_df.drop("detection_id", "embedding"),
        [("road", 1, 0.5, 320.0, 160.0, 480.0, 320.0, 7, 1.0)],
    )
    assert sorted(
        row["frame_idx"]
        for row in read_csv_records(Path(inputs[2], "unreadable_frames"))
    ) == ["2", "3", "4"]
    statuses = {
        row["video_path"]: row["video_status"]
        for row in read_csv_records(Path(inputs[2], "unreadable_videos"))
    }
    assert statuses == {"stuck": "unreadable", "stray": "missing"}


def test_accepts_custom_detector(spark, inputs):
    def full_frame_detector(images):
        count, height, width = images.shape
        return Boxes(
            np.arange(count),
            np.tile([0, 0, width, height], (count, 1)),
            np.full(count, 5),
            np.ones(count),
        )

    detections_df = detect_objects(
        spark, *inputs, Perception(make_detector=lambda: full_frame_detector)
    )
    assert_same_rows(
        detections_df.select("frame_idx", "x2", "y2", "class_id"),
        [(1, 640.0, 320.0, 5), (5, 640.0, 640.0, 5)],
    )


def test_inference_skips_frames_outside_readable_videos(spark, inputs):
    frame_counter = spark.sparkContext.accumulator(0)

    def counting_detector(images):
        frame_counter.add(len(images))
        return BrightBlobDetector()(images)

    detect_objects(spark, *inputs, Perception(make_detector=lambda: counting_detector))
    assert frame_counter.value == 2


def test_cli_accepts_custom_decoder(spark, inputs, tmp_path):
    rgb_image = b"P6\n8 8\n255\n" + bytes([255]) * 192
    frames_path = write_rows(
        f"{tmp_path}/colour.parquet", FRAMES, [("road", 1, rgb_image)]
    )
    command = [
        "detect-objects",
        "--frames",
        frames_path,
        "--videos",
        inputs[1],
        "--output",
        inputs[2],
    ]
    command += ["--detector", write_grid_detector(tmp_path / "grid.onnx"), "--decoder"]
    for decoder, unreadable_count in (("decode_pgm", 1), ("decode_netpbm", 0)):
        cli.main([*command, f"lanewatch.vision.images:{decoder}"])
        assert (
            len(read_csv_records(Path(inputs[2], "unreadable_frames")))
            == unreadable_count
        )


def test_corrupt_network_file_fails_the_job(spark, inputs, tmp_path):
    (tmp_path / "cut.onnx").write_bytes(b"a made-up, broken file")
    with pytest.raises(InputError, match="cannot be loaded"):
        detect_objects(
            spark, *inputs, load_perception_from_files(spark, f"{tmp_path}/cut.onnx")
        )


def test_onnx_networks_detect_and_embed(spark, inputs, tmp_path):
    network_paths = write_grid_detector(
        tmp_path / "grid.onnx"
    ), write_quadrant_embedder(tmp_path / "quadrants.onnx")
    detections_df = detect_objects(
        spark, *inputs, load_perception_from_files(spark, *network_paths)
    )
    expected = (
        "road",
        1,
        0.5,
        320.0,
        160.0,
        480.0,
        320.0,
        2,
        0.8,
        (1.0, 0.6, 1.0, 0.6),
    )
    assert_same_rows(detections_df.drop("detection_id"), [expected], 1e-6)

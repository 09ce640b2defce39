"""Tests that neural network pre- and post-processing is batched and matches per-image results."""

import numpy as np
import pytest

from lanewatch.vision import networks
from lanewatch.vision.images import resize, crop_and_resize
from lanewatch.vision.linking import overlap
from tests.onnx_models import write_grid_detector


@pytest.mark.parametrize("shape", [(5, 9, 14), (5, 9, 14, 3)])
def test_batched_crops_match_individual_crops(shape):
    rng = np.random.default_rng(0)
    images = rng.integers(0, 256, shape, dtype=np.uint8)
    image_indices = rng.integers(0, 5, 200)
    boxes = rng.uniform(-4, 18, (200, 4))
    for n, box, crop in zip(
        image_indices,
        boxes,
        crop_and_resize(images, image_indices, boxes, 8, 6),
        strict=True,
    ):
        left, top = np.clip(np.floor(box[:2]), 0, (13, 8)).astype(int)
        right, bottom = np.maximum(np.ceil(box[2:]), (left + 1, top + 1)).astype(int)
        assert np.array_equal(crop, resize(images[n, top:bottom, left:right], 8, 6))


def test_non_max_suppression_is_batched_across_images(tmp_path, monkeypatch):
    write_grid_detector(tmp_path / "detector.onnx")
    detector = networks.OnnxDetector((tmp_path / "detector.onnx").read_bytes())
    overlap_calls = []
    images = (
        np.random.default_rng(0)
        .integers(0, 256, (40, 4, 4), dtype=np.uint8)
        .repeat(8, 1)
        .repeat(8, 2)
    )
    images[3] = 0
    per_image = [detector(image[None]) for image in images]
    monkeypatch.setattr(
        networks, "overlap", lambda a, b: overlap_calls.append(len(a)) or overlap(a, b)
    )
    batched = detector(images)
    assert 0 < len(overlap_calls) <= 16
    for n, boxes in enumerate(per_image):
        assert all(
            np.array_equal(actual[batched.picture == n], expected)
            for actual, expected in zip(batched[1:], boxes[1:])
        )

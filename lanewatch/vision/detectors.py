"""Model interfaces for the detection job, and simple implementations that need no weights."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lanewatch.arrays import component_labels, expand_ranges
from lanewatch.vision.images import decode_pgm


class Boxes(NamedTuple):
    """Detector output for a batch of images, with one entry per object."""

    picture: np.ndarray
    corners: np.ndarray
    class_id: np.ndarray
    confidence: np.ndarray


# A detector takes a batch of equally sized images and returns corners (x1, y1, x2, y2) in pixel coordinates.
Detector = Callable[[np.ndarray], Boxes]
# An embedder takes the same batch and a subset of its boxes, and returns one appearance embedding per box.
Embedder = Callable[[np.ndarray, Boxes], np.ndarray]


@dataclass(frozen=True)
class BrightBlobDetector:
    """Detect bright objects in greyscale images, such as those from thermal cameras.

    An object is a 4-connected component of bright pixels. Its class is its peak value modulo ``classes``,
    and its confidence is the fraction of its bounding box that it fills.
    """

    threshold: int = 128
    min_pixels: int = 4
    classes: int = 8

    def __call__(self, images: np.ndarray) -> Boxes:
        # Zero padding lets the whole batch be scanned as a flat array without runs spanning rows or images.
        padded = np.pad(images, ((0, 0), (0, 1), (0, 1)))
        stride, pixels = padded.shape[2], padded.ravel()
        bounds = np.flatnonzero(np.diff(pixels >= self.threshold, prepend=False))
        start, stop = bounds[0::2], bounds[1::2]
        adjacent_runs = expand_ranges(
            np.searchsorted(stop, start + stride, "right"),
            np.searchsorted(start, stop + stride),
        )
        first_run, blob_idx = np.unique(
            component_labels(len(start), *adjacent_runs), return_inverse=True
        )

        def reduce_by_blob(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
            result = values[first_run]
            reducer.at(result, blob_idx, values)
            return result

        image_idx, row, column = np.unravel_index(start, padded.shape)
        x1 = reduce_by_blob(np.minimum, column)
        x2 = reduce_by_blob(np.maximum, column + stop - start)
        y1 = row[first_run]
        y2 = reduce_by_blob(np.maximum, row + 1)
        peak = reduce_by_blob(np.maximum, np.maximum.reduceat(pixels, bounds)[0::2])
        area = np.bincount(blob_idx, stop - start)
        fields = (
            image_idx[first_run],
            np.stack([x1, y1, x2, y2], 1),
            peak % self.classes,
            area / ((x2 - x1) * (y2 - y1)),
        )
        return Boxes(*(values[area >= self.min_pixels] for values in fields))


@dataclass(frozen=True)
class BrightnessHistogramEmbedder:
    """Embed each box as a brightness histogram over a grid of points inside it. Needs no weights."""

    bins: int = 16
    grid: int = 8

    def __call__(self, images: np.ndarray, boxes: Boxes) -> np.ndarray:
        x1, y1, x2, y2 = boxes.corners.T[:, :, None]
        offsets = (np.arange(self.grid) + 0.5) / self.grid
        rows = np.clip(y1 + offsets * (y2 - y1), 0, images.shape[1] - 1).astype(int)
        columns = np.clip(x1 + offsets * (x2 - x1), 0, images.shape[2] - 1).astype(int)
        samples = images[
            boxes.picture[:, None, None], rows[:, :, None], columns[:, None, :]
        ]
        bin_idx = samples.reshape(len(samples), -1, 1).astype(int) * self.bins // 256
        return np.sqrt((bin_idx == np.arange(self.bins)).mean(axis=1))


@dataclass(frozen=True)
class Perception:
    """The decoder and models used for detection. Models are given as factories, so each task loads its own copy once."""

    make_detector: Callable[[], Detector] = BrightBlobDetector
    make_embedder: Callable[[], Embedder] | None = None
    decode: Callable[[bytes], np.ndarray] = decode_pgm

    def check(self) -> None:
        """Load each model once, so that a broken one fails the job before any frame is read."""
        for factory in filter(None, (self.make_detector, self.make_embedder)):
            factory()

"""Object detection and appearance embedding models in ONNX format. Requires the ``onnx`` extra."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.errors import InputError
from lanewatch.storage import exists, read_bytes
from lanewatch.vision.detectors import Boxes, BrightBlobDetector, Perception
from lanewatch.vision.images import decode_netpbm, decode_pgm, resize, crop_and_resize
from lanewatch.vision.linking import overlap

MAX_NETWORK_BYTES = 512 * 2**20
_LETTERBOX_GREY = 114
# Pixels to crop per chunk: large enough to amortize NumPy overhead, small enough to fit in the CPU cache.
_CROP_PIXELS = 16_384


class _OnnxModel:
    """An ONNX model with a single image input in NCHW layout, normalized to [0, 1]."""

    def __init__(
        self,
        body: bytes,
        default_size: tuple[int | None, int | None],
        batch_size: int = 16,
    ):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        try:
            self._session = onnxruntime.InferenceSession(
                body, options, onnxruntime.get_available_providers()
            )
        # ONNX Runtime's errors have no narrower base class.
        except Exception as error:
            raise InputError(f"A network cannot be loaded: {error}") from error
        (model_input,) = self._session.get_inputs()
        self._input = model_input.name
        self.batch_size, self._channels, self.height, self.width = (
            dim if isinstance(dim, int) else default
            for dim, default in zip(model_input.shape, (batch_size, 3, *default_size))
        )

    def run(self, images: np.ndarray) -> np.ndarray:
        """Run inference on up to ``batch_size`` images of the model's input size and return its first output."""
        channels_first = np.ascontiguousarray(
            images.reshape(*images.shape[:3], -1).transpose(0, 3, 1, 2)
        )
        batch = np.zeros(
            (self.batch_size, self._channels, *channels_first.shape[2:]), np.float32
        )
        is_greyscale = self._channels == 1
        batch[: len(channels_first)] = (
            (channels_first / 255).mean(axis=1, keepdims=True)
            if is_greyscale
            else channels_first / np.float32(255)
        )
        return self._session.run(None, {self._input: batch})[0][: len(channels_first)]

    def batches(self, count: int) -> list[range]:
        """Split the indices ``0 .. count - 1`` into batches that :meth:`run` accepts."""
        return [
            range(start, min(start + self.batch_size, count))
            for start in range(0, count, self.batch_size)
        ]


class OnnxDetector:
    """A single-shot detector whose model outputs centre x, centre y, width, height and class scores per candidate.

    The model output has shape (images, values, candidates). Candidates scoring at most ``min_confidence`` are dropped,
    and per-class non-maximum suppression (NMS) removes boxes overlapping a higher-scoring one by more than ``max_overlap``.
    Images are letterboxed to the model's input size if it is fixed, and passed through unchanged otherwise.
    """

    def __init__(
        self, body: bytes, min_confidence: float = 0.25, max_overlap: float = 0.7
    ):
        self._network = _OnnxModel(body, default_size=(None, None))
        self._min_confidence = min_confidence
        self._max_overlap = max_overlap

    def __call__(self, images: np.ndarray) -> Boxes:
        model = self._network
        size = model.height or images.shape[1], model.width or images.shape[2]
        scale = min(size[0] / images.shape[1], size[1] / images.shape[2])
        candidates = []
        for batch in model.batches(len(images)):
            outputs = model.run(
                np.stack([self._letterbox(images[i], size, scale) for i in batch])
            )
            image_idx, candidate_idx = np.nonzero(
                outputs[:, 4:].max(1) > self._min_confidence
            )
            candidates.append(
                (batch.start + image_idx, outputs[image_idx, :, candidate_idx])
            )
        boxes = self._objects(*map(np.concatenate, zip(*candidates)))
        corners = np.clip(
            boxes.corners / scale, 0, [images.shape[2], images.shape[1]] * 2
        )
        has_area = (corners[:, 2:] > corners[:, :2]).all(axis=1)
        return Boxes(*(values[has_area] for values in boxes._replace(corners=corners)))

    @staticmethod
    def _letterbox(
        image: np.ndarray, size: tuple[int, int], scale: float
    ) -> np.ndarray:
        rows, columns = image.shape[:2]
        if (rows, columns) == size:
            return image
        height = round(rows * scale)
        width = round(columns * scale)
        canvas = np.full((*size, *image.shape[2:]), _LETTERBOX_GREY, np.float32)
        canvas[:height, :width] = resize(image, height, width)
        return canvas

    def _objects(self, image_idx: np.ndarray, candidates: np.ndarray) -> Boxes:
        """Apply batched NMS. Each iteration keeps the highest-scoring remaining candidate of every image."""
        boxes = candidates[:, :4].astype(float)
        scores = candidates[:, 4:]
        class_id = scores.argmax(1)
        confidence = scores.max(1).astype(float)
        remaining = order = np.lexsort((-confidence, image_idx))
        keep_mask = np.zeros(len(image_idx), dtype=bool)
        while len(remaining):
            is_best = np.diff(image_idx[remaining], prepend=-1) > 0
            keep_mask[remaining[is_best]] = True
            best = remaining[is_best][np.cumsum(is_best)[~is_best] - 1]
            remaining = remaining[~is_best]
            remaining = remaining[
                (class_id[remaining] != class_id[best])
                | (overlap(boxes[remaining], boxes[best]) <= self._max_overlap)
            ]
        keep_idx = order[keep_mask[order]]
        centre = boxes[keep_idx, :2]
        half_size = boxes[keep_idx, 2:] / 2
        return Boxes(
            image_idx[keep_idx],
            np.hstack([centre - half_size, centre + half_size]),
            class_id[keep_idx],
            confidence[keep_idx],
        )


class OnnxEmbedder:
    """An appearance model that computes an embedding for each bounding box crop."""

    def __init__(self, body: bytes):
        self._network = _OnnxModel(body, default_size=(128, 128))

    def __call__(self, images: np.ndarray, boxes: Boxes) -> np.ndarray:
        model, embeddings = self._network, []
        chunk_size = model.batch_size * max(
            1, _CROP_PIXELS // (model.batch_size * model.height * model.width)
        )
        for start in range(0, len(boxes.picture), chunk_size):
            chunk = slice(start, start + chunk_size)
            crops = crop_and_resize(
                images,
                boxes.picture[chunk],
                boxes.corners[chunk],
                model.height,
                model.width,
            )
            embeddings += [
                model.run(crops[batch.start : batch.stop])
                for batch in model.batches(len(crops))
            ]
        return np.concatenate(embeddings).reshape(len(boxes.picture), -1)


@dataclass(frozen=True)
class _BroadcastModelLoader:
    """Loads a model from its broadcast bytes. ``digest`` lets restarted jobs detect changed weights."""

    model: type
    digest: str
    body: Broadcast = field(repr=False)

    def __call__(self):
        return self.model(self.body.value)


def _broadcast_model(
    spark: SparkSession, model: type, body: bytes
) -> _BroadcastModelLoader:
    if len(body) > MAX_NETWORK_BYTES:
        raise InputError(
            f"A network may have {MAX_NETWORK_BYTES} bytes; load a larger one in a factory of your own"
        )
    return _BroadcastModelLoader(
        model, hashlib.sha256(body).hexdigest(), spark.sparkContext.broadcast(body)
    )


def load_perception_from_files(
    spark: SparkSession,
    detector_path: str | None,
    embedder_path: str | None = None,
    decode: Callable[[bytes], np.ndarray] | None = None,
) -> Perception:
    """Broadcast model files to the executors, falling back to bright blob detection if no detector is given.

    Unless ``decode`` is given, frames are decoded as binary PGM or PPM for an ONNX detector, and PGM for the blob detector.
    """

    def broadcast_from_file(model: type, path: str) -> _BroadcastModelLoader:
        if not exists(spark, path):
            raise FileNotFoundError(f"No network at {path}")
        return _broadcast_model(spark, model, read_bytes(spark, path))

    return Perception(
        make_detector=(
            broadcast_from_file(OnnxDetector, detector_path)
            if detector_path
            else BrightBlobDetector
        ),
        make_embedder=(
            broadcast_from_file(OnnxEmbedder, embedder_path) if embedder_path else None
        ),
        decode=decode or (decode_netpbm if detector_path else decode_pgm),
    )


def load_perception_from_table(models_df: DataFrame) -> Perception:
    """Broadcast the ONNX ``body`` for the ``detector`` and ``appearance`` roles. Frames are decoded as PGM or PPM."""

    def broadcast_by_role(model: type, role: str) -> _BroadcastModelLoader:
        rows = (
            models_df.filter(F.col("role") == role)
            .select("body")
            .dropna()
            .distinct()
            .take(2)
        )
        if len(rows) != 1:
            raise InputError(f"There must be exactly one network with the role {role}")
        return _broadcast_model(models_df.sparkSession, model, bytes(rows[0].body))

    return Perception(
        broadcast_by_role(OnnxDetector, "detector"),
        broadcast_by_role(OnnxEmbedder, "appearance"),
        decode_netpbm,
    )

"""Decode, resize and crop uint8 images, shaped (height, width) for greyscale or (height, width, 3) for colour."""

import math
import re
from itertools import product

import numpy as np

_PNM_HEADER_PATTERN = re.compile(rb"P([56])\s+(\d{1,9})\s+(\d{1,9})\s+255\s")


def decode_netpbm(data: bytes) -> np.ndarray:
    """Decode an 8-bit binary PGM or PPM. Like all decoders, raise a descriptive ValueError on invalid input."""
    header = _PNM_HEADER_PATTERN.match(data)
    if header is None:
        raise ValueError("not a binary PGM or PPM with maximum 255")
    shape = int(header[3]), int(header[2]), *([3] if header[1] == b"6" else [])
    if not 0 < len(data) - header.end() == math.prod(shape):
        raise ValueError("pixels do not match the stated size")
    return np.frombuffer(data, np.uint8, offset=header.end()).reshape(shape)


def decode_pgm(data: bytes) -> np.ndarray:
    """Decode a binary PGM, for detectors that require greyscale images."""
    if not data.startswith(b"P5"):
        raise ValueError("not a binary PGM")
    return decode_netpbm(data)


def resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an image by bilinear interpolation between pixel centres, replicating edges and rounding half up."""
    sums = image.astype(np.int64)
    # Positions are in units of 1 / (2 * size) pixels, so all sums stay integers and rounding is exact.
    for axis, size in enumerate((height, width)):
        scale, src_size = 2 * size, image.shape[axis]
        low, frac = np.divmod(
            np.clip(
                np.arange(1, scale, 2) * src_size - size, 0, scale * (src_size - 1)
            ),
            scale,
        )
        weight = frac.reshape(-1, *[1] * (image.ndim - axis - 1))
        sums = (
            sums.take(low, axis) * (scale - weight)
            + sums.take(low + (frac > 0), axis) * weight
        )
    return ((sums + 2 * height * width) // (4 * height * width)).astype(image.dtype)


def crop_and_resize(
    images: np.ndarray,
    image_idx: np.ndarray,
    corners: np.ndarray,
    height: int,
    width: int,
) -> np.ndarray:
    """Crop a batch of boxes and resize each as :func:`resize` does. Box ``n`` is taken from ``images[image_idx[n]]``.

    A crop covers the pixels overlapped by a box with ``corners`` (x1, y1, x2, y2), or the nearest pixel if none are.
    """
    extent = np.array(images.shape[2:0:-1])
    starts = np.clip(np.floor(corners[:, :2]), 0, extent - 1).astype(int)
    lengths = np.clip(np.ceil(corners[:, 2:]), starts + 1, extent).astype(int) - starts

    def get_weighted_neighbours(
        axis: int, size: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        scale = 2 * size
        start = starts[:, [axis]]
        src_size = lengths[:, [axis]]
        low, frac = np.divmod(
            np.clip(
                np.arange(1, scale, 2) * src_size - size, 0, scale * (src_size - 1)
            ),
            scale,
        )
        return [(start + low, scale - frac), (start + low + (frac > 0), frac)]

    pixels = images.reshape(math.prod(images.shape[:3]), -1)
    sums = 0
    for (row, row_weight), (column, column_weight) in product(
        get_weighted_neighbours(1, height), get_weighted_neighbours(0, width)
    ):
        indices = ((image_idx[:, None] * extent[1] + row) * extent[0])[
            :, :, None
        ] + column[:, None]
        sums += (
            pixels.take(indices, axis=0).astype(np.int64)
            * (row_weight[:, :, None] * column_weight[:, None])[..., None]
        )
    crops = ((sums + 2 * height * width) // (4 * height * width)).astype(images.dtype)
    return crops.reshape(len(image_idx), height, width, *images.shape[3:])

"""Shared NumPy helpers for chunking, word splitting and hashing batches of UTF-8 texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewatch.arrays import expand_ranges

WHITESPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 2**20
CHUNK_ROWS = 4096

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class Words(NamedTuple):
    """Word offsets and hashes for a batch of texts. Text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_items: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Split items into consecutive slices of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        end = min(max(max_end, start + 1), start + max_items)
        yield slice(start, end)
        start = end


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch of texts into slices small enough for a few per-byte arrays to fit in memory."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    if not len(texts):
        return b"", np.zeros(1, dtype=np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, values = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return values[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at byte ``offsets`` into an Arrow binary array, without copying the values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the next eight bytes as a zero-padded uint64 for every position up to and including the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(29))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length in one pass by summing the hashes of their eight-byte blocks."""
    blocks = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_ranges = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_ranges] - 1) // 8
    range_idx, block_idx = expand_ranges(np.ones_like(extra_blocks), extra_blocks + 1)
    range_idx = long_ranges[range_idx]
    values = (
        blocks[starts[range_idx] + 8 * block_idx]
        & _LOW_BYTE_MASKS[np.minimum(sizes[range_idx] - 8 * block_idx, 8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        mix64(mix64(values) + block_idx.astype(np.uint64)),
        sizes_to_offsets(extra_blocks)[:-1],
    )
    return hashes


def find_words(data: bytes, offsets: np.ndarray, byte_classes: bytes) -> Words:
    """Split texts into maximal runs of bytes of one class. ``byte_classes`` has 256 entries; 0 marks delimiters."""
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    return Words(
        starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, offsets)
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def singleton_run_mask(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of the runs of length one, given the output of :func:`run_start_mask`."""
    mask = is_start.copy()
    mask[:-1] &= is_start[1:]
    return mask

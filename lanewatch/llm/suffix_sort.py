"""Suffix array construction for one block of text using bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lanewatch.llm import text

# Two bucket pointers and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_BLOCK_BYTES = 2**_BITS - 1
_PREFIX_BYTES = 5
_NUM_CHUNKS = 24
_WINDOWS_PER_COMPARISON = 2048


def _bucket_starts(is_start: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(is_start, indices, 0))


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are first bucketed by their leading q-gram, and each has a pointer to its bucket. A bucket with a common
    prefix of ``n`` bytes is sorted by the pointers of the suffixes ``n`` bytes later, and its sub-buckets are refined
    until they are sorted. Pointers are updated immediately, so later buckets skip ranges that earlier ones resolved.
    Adjacent buckets are refined together, one chunk at a time.
    """
    size = len(data)
    if size > MAX_BLOCK_BYTES:
        raise ValueError(f"A block may hold {MAX_BLOCK_BYTES} bytes, not {size}")
    positions = np.arange(size)
    prefixes = (
        text.sliding_uint64(data, ">")[:size] >> np.uint64(64 - 8 * _PREFIX_BYTES)
    ).astype(np.int64)
    keys = np.sort(prefixes << _BITS | positions)
    suffix_array = keys & MAX_BLOCK_BYTES
    is_start = text.run_start_mask(keys >> _BITS)
    starts = _bucket_starts(is_start, positions)
    is_unsorted = ~text.singleton_run_mask(is_start)

    # Per position: the 1-based bucket pointer and known common prefix length. Positions past the end count as sorted.
    pointers = np.zeros(size + depth + _PREFIX_BYTES, dtype=np.int32)
    prefix_lengths = np.full(len(pointers), depth, dtype=np.int32)
    pointers[suffix_array] = starts + 1
    prefix_lengths[suffix_array[is_unsorted]] = _PREFIX_BYTES

    for low, high in pairwise([*np.unique(starts[:: size // _NUM_CHUNKS + 1]), size]):
        indices = low + np.flatnonzero(is_unsorted[low:high])
        suffixes = suffix_array[indices]
        buckets = starts[indices]
        offsets = np.full(len(indices), _PREFIX_BYTES, dtype=np.int32)
        while len(indices):
            keys = np.sort(
                (buckets << _BITS | pointers[suffixes + offsets]) << _BITS | suffixes,
                kind="stable",
            )
            suffixes = keys & MAX_BLOCK_BYTES
            is_start = text.run_start_mask(keys >> _BITS)
            buckets = _bucket_starts(is_start, indices)
            offsets = np.minimum(offsets + prefix_lengths[suffixes + offsets], depth)
            offsets[text.singleton_run_mask(is_start)] = depth
            suffix_array[indices], pointers[suffixes], prefix_lengths[suffixes] = (
                suffixes,
                buckets + 1,
                offsets,
            )
            pending = np.flatnonzero(offsets < depth)
            indices = indices[pending]
            suffixes = suffixes[pending]
            buckets = buckets[pending]
            offsets = offsets[pending]
    return suffix_array


def find_duplicate_windows(
    data: bytes, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions in ``is_window`` whose next ``length`` bytes also occur at another such position."""
    suffix_array = build_suffix_array(data, length)
    suffix_array = suffix_array[is_window[suffix_array]]
    windows = sliding_window_view(np.frombuffer(data, np.uint8), length)
    is_duplicate = np.zeros(len(data), dtype=bool)
    for start in range(0, len(suffix_array), _WINDOWS_PER_COMPARISON):
        positions = suffix_array[start : start + _WINDOWS_PER_COMPARISON + 1]
        contents = windows[positions]
        matches = np.flatnonzero((contents[1:] == contents[:-1]).all(axis=1))
        is_duplicate[positions[matches]] = is_duplicate[positions[matches + 1]] = True
    return is_duplicate

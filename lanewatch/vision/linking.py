"""Link detections within a frame range of one video, by motion and appearance.

A conventional tracker carries filter state from the first frame to the last, which limits each video to one task. Here
a detection's link and box depend only on the preceding ``look_back`` frames. Any range that includes those frames
produces the same output, which lets Spark split a video into blocks or micro-batches without changing the result.
Only a chain's confirmation status depends on older frames, and the caller supplies that.

Detections are sorted by frame. Boxes are rows of centre x, centre y, width and height.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewatch.arrays import expand_ranges, first_occurrence_mask, find_roots
from lanewatch.errors import InputError
from lanewatch.schemas import BOX_COLUMNS

# Position and velocity are fitted to this many of a track's latest detections.
FIT_DETECTIONS = 6
# The search radius is this many box sizes, plus this fraction of the predicted displacement.
SEARCH_BOXES = 1.5
SEARCH_TRAVEL = 0.5
# Searches run in chunks of this size, to limit the candidate pairs held in memory.
SEARCH_CHUNK = 8_192


@dataclass(frozen=True)
class TrackerSettings:
    """Track lifecycle parameters and detection matching thresholds."""

    # A confirmed track survives this many frames without a detection.
    max_age: int = 30
    # A track is confirmed by this many detections in consecutive frames; before that, one miss ends it.
    n_init: int = 3
    max_cosine_distance: float = 0.3
    min_iou: float = 0.3

    def __post_init__(self):
        if self.max_age < 0 or self.n_init < 1:
            raise InputError(
                "The tracker needs max_age of at least 0 and n_init of at least 1"
            )

    @property
    def max_gap(self) -> int:
        """The maximum frame difference between two linked detections."""
        return self.max_age + 1

    @property
    def look_back(self) -> int:
        """The number of preceding frames that a link and a box can depend on.

        Covers a motion fit and a gap, plus a competing detection's gap, its chosen match and that match's motion fit.
        """
        return 4 * self.max_gap + 2 * self.n_init + FIT_DETECTIONS


class _DetectionArrays(NamedTuple):
    frame: np.ndarray
    boxes: np.ndarray
    # L2-normalized appearance embeddings; all NaN where the embedding is missing.
    looks: np.ndarray


def overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise intersection over union (IoU) of two arrays of boxes."""
    low = np.maximum(a[:, :2] - a[:, 2:] / 2, b[:, :2] - b[:, 2:] / 2)
    high = np.minimum(a[:, :2] + a[:, 2:] / 2, b[:, :2] + b[:, 2:] / 2)
    intersection = np.maximum(high - low, 0).prod(axis=1)
    return intersection / (a[:, 2:].prod(axis=1) + b[:, 2:].prod(axis=1) - intersection)


def _l2_normalize(embeddings: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
    vectors = np.zeros((len(lengths), lengths.max(initial=1)))
    vectors[expand_ranges(np.zeros_like(lengths), lengths)] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_motion(
    detections: _DetectionArrays, previous: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each detection's smoothed box and velocity by a linear least-squares fit to its track's latest boxes."""
    history = np.tile(np.arange(len(previous)), (FIT_DETECTIONS, 1))
    for n in range(1, FIT_DETECTIONS):
        history[n] = np.where(history[n - 1] < 0, -1, previous[history[n - 1]])
    frame_offset = (detections.frame[history] - detections.frame)[:, :, None]
    is_valid = (history >= 0)[:, :, None] & (frame_offset >= -max_gap)
    box_delta = np.where(is_valid, detections.boxes[history] - detections.boxes, 0)
    mean_offset = frame_offset.mean(axis=0, where=is_valid)
    centred_offset = np.where(is_valid, frame_offset - mean_offset, 0)
    slope = np.nan_to_num(
        (centred_offset * box_delta).sum(axis=0) / (centred_offset**2).sum(axis=0)
    )
    fitted = (
        detections.boxes + box_delta.mean(axis=0, where=is_valid) - slope * mean_offset
    )
    fitted[:, 2:] = np.maximum(fitted[:, 2:], detections.boxes[:, 2:] / 2)
    return fitted, slope[:, :2]


def _find_candidate_links(
    detections: _DetectionArrays,
    ends: np.ndarray,
    starts: np.ndarray,
    velocity: np.ndarray,
    max_gap: int,
    settings: TrackerSettings,
) -> tuple[np.ndarray, ...]:
    """Find candidate links from ``ends`` to ``starts`` up to ``max_gap`` frames later, using a sweep along x.

    Returns each link's end, start and cost, and whether its appearance distance exceeds the threshold.
    """
    frame, boxes, embeddings = detections
    # NumPy orders complex numbers by real, then imaginary part, so they work as a composite (frame, x) sort key.
    sort_keys = frame[starts] + 1j * boxes[starts, 0]
    order = np.argsort(sort_keys, kind="stable")
    starts, sort_keys = starts[order], sort_keys[order]
    candidates = []
    for chunk in np.array_split(ends, 1 + len(ends) * max_gap // SEARCH_CHUNK):
        end, gap = np.repeat(chunk, max_gap), np.tile(
            np.arange(1, max_gap + 1), len(chunk)
        )
        displacement = velocity[end] * gap[:, None]
        predicted = np.hstack([boxes[end, :2] + displacement, boxes[end, 2:]])
        radius = SEARCH_BOXES * boxes[end, 2:] + SEARCH_TRAVEL * np.abs(displacement)
        centre = frame[end] + gap + 1j * predicted[:, 0]
        query_idx, hit_idx = expand_ranges(
            *(
                np.searchsorted(sort_keys, centre + side * radius[:, 0])
                for side in (-1j, 1j)
            )
        )
        in_range = (
            np.abs(boxes[starts[hit_idx], 1] - predicted[query_idx, 1])
            <= radius[query_idx, 1]
        )
        query_idx, start = query_idx[in_range], starts[hit_idx[in_range]]
        iou = overlap(predicted[query_idx], boxes[start])
        distance = 1 - (embeddings[end[query_idx]] * embeddings[start]).sum(axis=1)
        is_similar, is_dissimilar = (
            distance <= settings.max_cosine_distance,
            distance > settings.max_cosine_distance,
        )
        is_candidate = is_similar | (
            (iou >= settings.min_iou) & (~is_dissimilar | (gap[query_idx] == 1))
        )
        cost = 1 - iou + np.nan_to_num(distance, nan=settings.max_cosine_distance)
        candidates.append(
            [
                values[is_candidate]
                for values in (end[query_idx], start, cost, is_dissimilar)
            ]
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def _link_adjacent_frames(
    detections: _DetectionArrays, settings: TrackerSettings
) -> np.ndarray:
    """Greedily match each frame's boxes to the previous frame's, lowest cost first.

    Glare can change a vehicle's appearance for a frame, so dissimilar boxes are still matched if neither has another
    candidate.
    """
    indices = np.arange(len(detections.frame))
    end, start, cost, is_dissimilar = _find_candidate_links(
        detections, indices, indices, np.zeros((len(indices), 2)), 1, settings
    )
    order = np.lexsort((start, end, cost))
    is_only_candidate = (np.bincount(end)[end] == 1) & (np.bincount(start)[start] == 1)
    order = order[(~is_dissimilar | is_only_candidate)[order]]
    end, start = end[order], start[order]
    previous = np.full(len(indices), -1)
    while len(end):
        is_mutual_best = first_occurrence_mask(end) & first_occurrence_mask(start)
        previous[start[is_mutual_best]] = end[is_mutual_best]
        is_unmatched = (previous[start] < 0) & ~np.isin(end, end[is_mutual_best])
        end = end[is_unmatched]
        start = start[is_unmatched]
    return previous


def _bridge_gaps(
    detections: _DetectionArrays, previous: np.ndarray, settings: TrackerSettings
) -> np.ndarray:
    """Link each unmatched start to the most recently lost compatible track. On conflict, keep the earliest start."""
    frame = detections.frame
    _, velocity = _fit_motion(detections, previous, settings.max_gap)
    ends = np.setdiff1d(np.arange(len(frame)), previous)
    starts = np.flatnonzero(previous < 0)
    end, start, cost, is_dissimilar = _find_candidate_links(
        detections, ends, starts, velocity, settings.max_gap, settings
    )
    proposals = np.lexsort((end, cost, -frame[end], is_dissimilar))
    proposals = proposals[first_occurrence_mask(start[proposals])]
    proposals = proposals[
        np.lexsort((start[proposals], cost[proposals], frame[start[proposals]]))
    ]
    matches = proposals[first_occurrence_mask(end[proposals])]
    bridged = previous.copy()
    bridged[start[matches]] = end[matches]
    return bridged


def _has_consecutive_hits(
    frame: np.ndarray, previous: np.ndarray, n_init: int
) -> np.ndarray:
    """Return whether each detection is the last of ``n_init`` linked detections in consecutive frames."""
    is_consecutive = (previous >= 0) & (frame[previous] == frame - 1)
    has_hit_streak = np.ones(len(frame), dtype=bool)
    ancestor = np.arange(len(frame))
    for _ in range(n_init - 1):
        has_hit_streak = has_hit_streak & is_consecutive[ancestor]
        ancestor = previous[ancestor]
    return has_hit_streak


def apply_track_lifecycle(
    frame: np.ndarray, previous: np.ndarray, confirms_chain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Confirm each chain permanently from its first ``confirms_chain`` detection, and drop earlier links across gaps.

    Returns the remaining links and a mask of confirmed detections.
    """
    is_confirmed = confirms_chain[
        find_roots(
            np.where(confirms_chain | (previous < 0), np.arange(len(frame)), previous)
        )
    ]
    return (
        np.where((frame[previous] == frame - 1) | is_confirmed[previous], previous, -1),
        is_confirmed,
    )


def link_detections(
    detections: pa.Table, settings: TrackerSettings
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Link sorted detections into chains, which :func:`apply_track_lifecycle` splits into tracks.

    Returns each detection's predecessor index (-1 for none), whether it confirms its chain, and the chain's motion
    state: the estimated box, its velocity per frame, and the number of coasting frames after this detection. Only the
    coasting count needs look-ahead, of ``max_gap`` frames.
    """
    frame = detections["frame_idx"].to_numpy()
    with np.errstate(invalid="ignore", divide="ignore"):
        boxes = np.column_stack([detections[name].to_numpy() for name in BOX_COLUMNS])
        arrays = _DetectionArrays(frame, boxes, _l2_normalize(detections["embedding"]))
        previous = _bridge_gaps(
            arrays, _link_adjacent_frames(arrays, settings), settings
        )
        fitted, velocity = _fit_motion(arrays, previous, settings.max_gap)
    is_linked = previous >= 0
    coasting_frames = np.full(len(frame), settings.max_age)
    coasting_frames[previous[is_linked]] = (
        frame[is_linked] - frame[previous[is_linked]] - 1
    )
    return (
        previous,
        _has_consecutive_hits(frame, previous, settings.n_init),
        {
            **dict(zip(BOX_COLUMNS, fitted.T)),
            "x_velocity": velocity[:, 0],
            "y_velocity": velocity[:, 1],
            "coasting_frames": coasting_frames,
        },
    )

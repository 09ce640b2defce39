"""Brute-force checks of the tracker's output invariants."""

from collections import defaultdict
from itertools import pairwise

import numpy as np


def iou(a: dict, b: dict) -> float:
    overlap_x = min(a["x1"] + a["width"], b["x1"] + b["width"]) - max(a["x1"], b["x1"])
    overlap_y = min(a["y1"] + a["height"], b["y1"] + b["height"]) - max(
        a["y1"], b["y1"]
    )
    intersection = max(overlap_x, 0) * max(overlap_y, 0)
    return intersection / (
        a["width"] * a["height"] + b["width"] * b["height"] - intersection
    )


def cosine_distance(a: dict, b: dict) -> float:
    if not a.get("embedding") or not b.get("embedding"):
        return np.inf
    u = np.array(a["embedding"])
    v = np.array(b["embedding"])
    return 1 - u @ v / np.sqrt((u @ u) * (v @ v))


def group_by_keys(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["frame_idx"], row.get("detection_id", 0))
    ):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_track_lifecycle(
    linked_detections: list[dict], max_age: int = 30, n_init: int = 3
) -> None:
    """Check track ID numbering, confirmation and maximum frame gaps for detections assigned to tracks."""
    tracks = group_by_keys(linked_detections, "video_path", "track_id")
    track_ids_by_video = defaultdict(list)
    for (video, track_id), boxes in tracks.items():
        track_ids_by_video[video].append(track_id)
        gaps = [b["frame_idx"] - a["frame_idx"] for a, b in pairwise(boxes)]
        assert all(gap == 1 for gap in gaps[: n_init - 1])
        assert all(1 <= gap <= max_age + 1 for gap in gaps)
        assert [box["is_confirmed"] for box in boxes] == [
            n >= n_init for n in range(1, len(boxes) + 1)
        ]
    for ids in track_ids_by_video.values():
        assert ids == list(range(1, len(ids) + 1))


def compute_link_quality(linked_detections: list[dict]) -> dict[str, float]:
    """Return the fractions of unambiguous matches linked, links that are plausible, and short occlusions bridged."""
    frames = group_by_keys(linked_detections, "video_path", "frame_idx")
    unambiguous_linked, occlusions_bridged = [], []
    for (video, frame), boxes in frames.items():
        next_frame_boxes = frames.get((video, frame + 1), [])
        for a in boxes:
            overlapping = [b for b in next_frame_boxes if iou(a, b) > 0]
            if (
                len(overlapping) == 1
                and iou(a, overlapping[0]) >= 0.5
                and sum(iou(c, overlapping[0]) > 0 for c in boxes) == 1
            ):
                unambiguous_linked.append(a["track_id"] == overlapping[0]["track_id"])
            lookahead_boxes = (
                b for gap in range(1, 11) for b in frames.get((video, frame + gap), [])
            )
            appearance_match = next(
                (b for b in lookahead_boxes if cosine_distance(a, b) <= 0.1), None
            )
            if appearance_match and appearance_match["frame_idx"] > frame + 1:
                occlusions_bridged.append(a["track_id"] == appearance_match["track_id"])
    links_plausible = [
        iou(a, b) >= 0.3 or cosine_distance(a, b) <= 0.3
        for boxes in group_by_keys(linked_detections, "video_path", "track_id").values()
        for a, b in pairwise(boxes)
    ]
    outcomes_by_metric = {
        "evident": unambiguous_linked,
        "plausible": links_plausible,
        "bridged": occlusions_bridged,
    }
    return {
        name: float(np.mean(outcomes))
        for name, outcomes in outcomes_by_metric.items()
        if outcomes
    }


def compute_box_quality(
    linked_detections: list[dict], track_records: list[dict], max_age: int = 30
) -> float:
    """Check each track's frame coverage; return the fraction of boxes with IoU >= 0.5 against their detection."""
    records_by_track = group_by_keys(track_records, "video_path", "track_id")
    confirmed_by_track = group_by_keys(
        [box for box in linked_detections if box["is_confirmed"]],
        "video_path",
        "track_id",
    )
    assert records_by_track.keys() == confirmed_by_track.keys()
    iou_matches = []
    for key, boxes in confirmed_by_track.items():
        first_frame = boxes[0]["frame_idx"]
        last_frame = min(boxes[-1]["frame_idx"] + max_age, boxes[0]["frame_count"])
        assert [row["frame_idx"] for row in records_by_track[key]] == list(
            range(first_frame, last_frame + 1)
        )
        assert all(
            row["time_sec"] == row["frame_idx"] / boxes[0]["fps"]
            for row in records_by_track[key]
        )
        for box in boxes:
            row = records_by_track[key][box["frame_idx"] - first_frame]
            top_left = {
                "x1": row["x_center"] - row["width"] / 2,
                "y1": row["y_center"] - row["height"] / 2,
            }
            iou_matches.append(iou(box, row | top_left) >= 0.5)
    return float(np.mean(iou_matches))

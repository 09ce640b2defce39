"""Streaming tracker. As in the batch job, frame blocks are linked independently and their tracklets then stitched."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.operators.detection import filter_valid_vehicle_boxes
from lanewatch.operators.recordings import TRACK_LATENESS_SEC, in_video
from lanewatch.operators.tracking import (
    BLOCK_FRAMES,
    LINKED_SCHEMA,
    assign_overlapping_blocks,
    link_block,
)
from lanewatch.streaming.intake import due_after
from lanewatch.streaming.service import Service, Stage, select_heartbeats
from lanewatch.streaming.state import (
    WATERMARK_COLUMNS,
    with_heartbeat_watermark,
    process_blocks_with_state,
    with_series_state,
)
from lanewatch.vision.linking import TrackerSettings


def boxes_to_link(
    detections: DataFrame, settings: TrackerSettings, block_frames: int = BLOCK_FRAMES
) -> DataFrame:
    """Assign ingested vehicle boxes to overlapping blocks, and add the due time of each box and block."""

    def due_ms(frame: Column) -> Column:
        # How long a track coasts after a detection is only known once the next max_gap frames are complete.
        return F.unix_millis(
            due_after((frame + settings.max_gap) / F.col("fps") + TRACK_LATENESS_SEC)
        )

    blocks = assign_overlapping_blocks(
        filter_valid_vehicle_boxes(detections).filter(in_video()),
        settings,
        block_frames,
        "started_at",
        "fps",
    )
    due_times = {
        "due_ms": due_ms(F.col("frame_idx")),
        "block_due_ms": due_ms((F.col("block") + 1) * block_frames - 1),
    }
    return blocks.withColumns(due_times).drop("started_at", "fps")


def _link_due_detections(
    settings: TrackerSettings, rows: pa.Table, now_ms: int
) -> tuple[pa.Table | None, pa.Table, int | None]:
    """Link the due detections owned by a block, and retain them as look-back context for later ones."""
    frames, is_owned, due_ms = (
        rows[name].to_numpy() for name in ("frame_idx", "own", "due_ms")
    )
    is_due = is_owned & (due_ms <= now_ms)
    is_pending = is_owned & (due_ms > now_ms)
    block_due_ms = rows["block_due_ms"][0].as_py()
    timeout_ms = (
        due_ms[is_pending].min(initial=block_due_ms) if block_due_ms > now_ms else None
    )
    if not is_due.any():
        return None, rows, timeout_ms
    with_ownership = partial(rows.set_column, rows.column_names.index("own"), "own")
    last_due_frame = frames[is_due][-1]
    linked = link_block(
        with_ownership([is_due]).filter(frames <= last_due_frame + settings.max_gap),
        settings,
    )
    return (
        linked,
        with_ownership([is_pending]).filter(
            frames > last_due_frame - settings.look_back
        ),
        timeout_ms,
    )


def _assign_track_ids(
    max_gap: int, memory: list | None, pieces: list[dict]
) -> tuple[list, dict]:
    """Assign a track ID to each tracklet. Per-video state holds the track count and the tracklets that may continue."""
    track_count, open_tracklets = memory or (0, [])
    tails = {tail["piece"]: tail for tail in open_tracklets}
    assignments = {}
    for tracklet in pieces:
        predecessor = tails.pop(tracklet.get("continues"), {})
        confirming_frame = predecessor.get("confirming_frame")
        is_new = not predecessor or (tracklet["bridges"] and confirming_frame is None)
        track_count += is_new
        assignments[tracklet["piece"]] = tails[tracklet["piece"]] = {
            "piece": tracklet["piece"],
            "last_frame": tracklet["last_frame"],
            "track_id": track_count if is_new else predecessor["track_id"],
            "confirming_frame": (
                tracklet.get("confirming_frame")
                if confirming_frame is None
                else confirming_frame
            ),
        }
    latest_frame = max(tracklet["last_frame"] for tracklet in pieces)
    return [
        track_count,
        [
            tail
            for tail in tails.values()
            if tail["last_frame"] + max_gap > latest_frame
        ],
    ], assignments


def live_track_states(
    service: Service, boxes: DataFrame, settings: TrackerSettings = TrackerSettings()
) -> Stage:
    """Assign each row of a :func:`boxes_to_link` stream exactly the same ``track_id`` and state as the batch tracker.

    Each block has its own state entry, so a high-volume video is linked by many tasks within one micro-batch.
    """
    sort_keys = ["frame_idx", "detection_id"]
    linked = process_blocks_with_state(
        boxes,
        ["block", "video_path"],
        sort_keys,
        partial(_link_due_detections, settings),
        LINKED_SCHEMA,
    )
    heartbeats = select_heartbeats(
        with_heartbeat_watermark(boxes).groupBy(*WATERMARK_COLUMNS).count()
    )
    linking_stage = Stage(
        "linking", linked.unionByName(heartbeats, allowMissingColumns=True)
    )
    summary = F.struct(
        F.array(*sort_keys).alias("order"),
        "continues",
        "bridges",
        "confirming_frame",
        "last_frame",
    )
    numbering_stage = with_series_state(
        service,
        linking_stage,
        name="numbering",
        keys=["video_path"],
        piece="piece",
        summary=F.when(F.col("opens"), summary),
        recall=partial(_assign_track_ids, settings.max_gap),
        answers="track_id long, confirming_frame long",
    )
    assignment = F.col("before")
    is_confirmed = F.coalesce(
        assignment["confirming_frame"] <= F.col("frame_idx"), F.lit(False)
    )
    return numbering_stage.then(
        lambda rows: rows.withColumns(
            {"track_id": assignment["track_id"], "is_confirmed": is_confirmed}
        )
    )

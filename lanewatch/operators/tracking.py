"""Track vehicles in videos of any length.

A video is split into overlapping blocks of frames, and each block's detections are linked into tracklets
independently. Spark then joins the tracklets that cross block boundaries into chains, finds when each chain was
confirmed, assigns track ids, and fills in the frames in which a confirmed vehicle was not detected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.arrays import find_roots
from lanewatch.functions.numeric import nan_to_null
from lanewatch.operators.components import connected_components
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.ordered import with_rank
from lanewatch.operators.recordings import with_frame_time
from lanewatch.schemas import BOX_COLUMNS, TRACKS
from lanewatch.session import task_count
from lanewatch.storage import materialize
from lanewatch.vision.linking import (
    TrackerSettings,
    apply_track_lifecycle,
    link_detections,
)

BLOCK_FRAMES = 1_024

_PASSTHROUGH_COLUMNS = ("detection_id", "frame_idx", "class_id", "confidence")
# Output schema of :func:`link_block`.
LINKED_SCHEMA = """
    detection_id long, frame_idx long, class_id int, confidence double,
    x_center double, y_center double, width double, height double,
    x_velocity double, y_velocity double, coasting_frames long,
    piece long, opens boolean, continues long, bridges boolean, confirming_frame long, last_frame long
"""


def _to_center_format(boxes: DataFrame) -> DataFrame:
    """Convert vehicle boxes to the tracker's input format: centre coordinates and an ``embedding`` column."""
    embedding = F.col("embedding") if "embedding" in boxes.columns else F.lit(None)
    return boxes.withColumns(
        {
            "x_center": F.col("x1") + F.col("width") / 2,
            "y_center": F.col("y1") + F.col("height") / 2,
            "embedding": embedding.cast("array<float>"),
        }
    )


def assign_overlapping_blocks(
    boxes: DataFrame, settings: TrackerSettings, block_frames: int, *extra_cols: str
) -> DataFrame:
    """Replicate each box to every ``block`` that needs it for linking. ``own`` flags the block containing its frame."""
    frame = F.col("frame_idx")
    block_ids = F.sequence(
        F.floor((frame - settings.max_gap) / block_frames),
        F.floor((frame + settings.look_back) / block_frames),
    )
    return (
        _to_center_format(boxes)
        .select(
            F.explode(block_ids).alias("block"),
            "video_path",
            *_PASSTHROUGH_COLUMNS,
            *BOX_COLUMNS,
            "embedding",
            *extra_cols,
        )
        .withColumn("own", F.col("block") == F.floor(frame / block_frames))
    )


def link_block(detections: pa.Table, settings: TrackerSettings) -> pa.Table:
    """Group a block's ``own`` detections into tracklets, each identified in ``piece`` by its last detection's id.

    ``opens`` flags a tracklet's first detection. That row holds the preceding tracklet, if any (``continues``),
    whether the link spans a gap (``bridges``), and the tracklet's first ``confirming_frame`` and its ``last_frame``.
    Tracklets end at the block boundary, and at each link across a gap that cannot be validated within the block.
    """
    detections = detections.sort_by(
        [("frame_idx", "ascending"), ("detection_id", "ascending")]
    )
    previous, confirms, motion = link_detections(detections, settings)
    ids, frames, is_owned = (
        detections[name].to_numpy() for name in ("detection_id", "frame_idx", "own")
    )
    valid_links, _ = apply_track_lifecycle(
        frames, np.where(is_owned & is_owned[previous], previous, -1), confirms
    )
    indices = np.arange(len(ids))
    sentinel_frame = frames[-1] + 1
    first = find_roots(np.where(valid_links < 0, indices, valid_links))
    last = indices.copy()
    confirming_frames = np.full(len(ids), sentinel_frame)
    np.maximum.at(last, first, indices)
    np.minimum.at(confirming_frames, first[confirms], frames[confirms])
    tracklet_cols = {
        "piece": ids[last[first]],
        "opens": first == indices,
        "continues": pa.array(ids[previous], mask=previous < 0),
        "bridges": frames - frames[previous] > 1,
        "confirming_frame": pa.array(
            confirming_frames, mask=confirming_frames == sentinel_frame
        ),
        "last_frame": frames[last[first]],
    }
    return pa.table(
        {name: detections[name] for name in _PASSTHROUGH_COLUMNS}
        | motion
        | tracklet_cols
    ).filter(is_owned)


def _link_blocks(
    boxes: DataFrame, settings: TrackerSettings, block_frames: int
) -> DataFrame:
    def link_group(detections: pa.Table) -> pa.Table:
        linked = link_block(detections, settings)
        return linked.append_column(
            "video_path", detections["video_path"][: len(linked)]
        )

    return (
        assign_overlapping_blocks(boxes, settings, block_frames)
        .repartition(task_count(boxes.sparkSession), "block", "video_path")
        .groupBy("block", "video_path")
        .applyInArrow(link_group, f"{LINKED_SCHEMA}, video_path string")
    )


def associate_tracks(
    boxes: DataFrame,
    settings: TrackerSettings = TrackerSettings(),
    block_frames: int = BLOCK_FRAMES,
) -> DataFrame:
    """Assign each distinct vehicle box a ``track_id`` and the track's state at that frame.

    A video's tracks, confirmed or not, are numbered from 1 by their first frame, then their first detection's id.
    The result does not depend on ``block_frames``.
    """
    linked = materialize(_link_blocks(boxes, settings, block_frames))
    tracklet_key = ["video_path", "piece"]
    frame = F.col("frame_idx")
    confirming_frame = F.col("confirming_frame")
    tracklets = linked.filter("opens").select(
        *tracklet_key, "continues", "bridges", confirming_frame, frame, "detection_id"
    )
    edges = tracklets.withColumnsRenamed(
        {"piece": "a", "continues": "b", "frame_idx": "position"}
    ).dropna(subset="b")
    chains = connected_components(edges, ["video_path"]).withColumnRenamed(
        "node", "piece"
    )
    chain_window = Window.partitionBy("video_path", "chain")
    was_confirmed = F.coalesce(confirming_frame < frame, F.lit(False))
    tracklets = materialize(
        tracklets.join(chains, tracklet_key, "left")
        .withColumn("chain", F.coalesce("component", "piece"))
        .withColumn("confirming_frame", F.min(confirming_frame).over(chain_window))
        .withColumn(
            "is_new", F.col("continues").isNull() | (F.col("bridges") & ~was_confirmed)
        )
    )
    block = F.floor(frame / block_frames)
    starts = with_rank(
        tracklets.filter("is_new"),
        "track_id",
        ["video_path"],
        ["frame_idx", "detection_id"],
        block=block,
    )
    track_ids = starts.unionByName(
        tracklets.filter(~F.col("is_new")), allowMissingColumns=True
    ).select(
        *tracklet_key,
        confirming_frame,
        F.max("track_id").over(chain_window.orderBy(frame)).alias("track_id"),
    )
    return (
        linked.drop("opens", "continues", "bridges", "confirming_frame", "last_frame")
        .join(track_ids, tracklet_key)
        .withColumn("is_confirmed", F.coalesce(confirming_frame <= frame, F.lit(False)))
        .drop("piece", "confirming_frame")
    )


def confirmed_tracks(track_states: DataFrame) -> DataFrame:
    """Drop tentative detections. Frames before a track's confirmation are not backfilled."""
    return track_states.filter("is_confirmed")


def _expand_to_frames(track_states: DataFrame, videos: DataFrame) -> DataFrame:
    frame_offset = F.col("ahead")
    frames = track_states.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), "coasting_frames"))
    ).withColumns(
        {
            "frame_idx": F.col("frame_idx") + frame_offset,
            "x_center": F.col("x_center") + frame_offset * F.col("x_velocity"),
            "y_center": F.col("y_center") + frame_offset * F.col("y_velocity"),
        }
    )
    return with_frame_time(frames, videos)


def build_track_records(track_states: DataFrame, videos: DataFrame) -> DataFrame:
    """Return one row per track and frame, extrapolating the box between detections and after the last one."""
    return _expand_to_frames(track_states, videos).select(*TRACKS.names)


def build_classified_track_records(
    track_states: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return the :func:`build_track_records` rows for confirmed tracks, with ``class_id`` and ``confidence``.

    A track's class is the most frequent among all its detections, with ties broken by the lowest id. ``confidence``
    comes from the frame's detection and is null on extrapolated frames.
    """
    track_key = ["video_path", "track_id"]
    votes = track_states.groupBy(*track_key, "class_id").count()
    classes = votes.groupBy(*track_key).agg(
        F.min_by("class_id", F.struct(-F.col("count"), "class_id")).alias("class_id")
    )
    classified = join_lookup(
        confirmed_tracks(track_states).drop("class_id"), materialize(classes), track_key
    )
    confidence = F.when(F.col("ahead") == 0, nan_to_null("confidence")).alias(
        "confidence"
    )
    return _expand_to_frames(classified, videos).select(
        *TRACKS.names, "class_id", confidence
    )

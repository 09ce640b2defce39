from pathlib import Path

import pytest

from lanewatch.operators.detection import prepare_vehicle_boxes
from lanewatch.operators.tracking import associate_tracks
from lanewatch.plans.footage import tracks_from_detections
from lanewatch.queries import footage
from lanewatch.queries.folder import DataFolder
from lanewatch.sources.readers import read_tracks
from lanewatch.vision.detectors import Perception
from lanewatch.vision.linking import TrackerSettings
from tests.scenes import make_crowded_scene, make_vehicle_boxes, write_scene
from tests.support import assert_same_rows, read_csv_records
from tests.tracking_rules import (
    assert_track_lifecycle,
    compute_box_quality,
    group_by_keys,
    compute_link_quality,
)

RED, BLUE = [1.0, 0.0], [0.0, 3.0]


def assign_track_ids(boxes_df, associations_df) -> list[dict]:
    join_keys = ["video_path", "detection_id"]
    tracked_boxes = (
        boxes_df.join(
            associations_df.select(*join_keys, "track_id", "is_confirmed"), join_keys
        )
        .toArrow()
        .to_pylist()
    )
    assert len(tracked_boxes) == boxes_df.count() == associations_df.count()
    return tracked_boxes


SCENES = {
    "hidden for 30 frames": [make_vehicle_boxes([1, 2, 3, 34, 35])],
    "hidden for 31 frames": [
        make_vehicle_boxes([1, 2, 3]),
        make_vehicle_boxes([35, 36]),
    ],
    "missed before being confirmed": [
        make_vehicle_boxes([1, 2]),
        make_vehicle_boxes([4, 5, 6]),
    ],
    "flickering once confirmed": [make_vehicle_boxes([1, 2, 3, *range(5, 50, 2)])],
    "look changed by glare": [
        make_vehicle_boxes([1, 2, 3], look=RED)
        + make_vehicle_boxes([4], look=BLUE)
        + make_vehicle_boxes([5, 6], look=RED)
    ],
    "stranger where a lost vehicle would be": [
        make_vehicle_boxes([1, 2, 3], look=RED),
        make_vehicle_boxes([8, 9, 10], look=BLUE),
    ],
    "look-alike far away": [
        make_vehicle_boxes([1, 2, 3], look=RED),
        make_vehicle_boxes([5, 6, 7], x=900.0, look=RED),
    ],
    "too fast to overlap itself": [
        make_vehicle_boxes(range(1, 8), speed=-110.0, look=RED)
    ],
    "passing through each other": [
        make_vehicle_boxes(range(1, 30), look=RED),
        make_vehicle_boxes(range(1, 30), y=600.0, speed=15.0, look=BLUE),
    ],
    "useless looks": [
        [
            box
            for frame, embedding in enumerate(
                [RED, [], [0.0, 0.0], [None, 1.0], None], 1
            )
            for box in make_vehicle_boxes([frame], look=embedding)
        ]
    ],
}


@pytest.mark.parametrize("scene", SCENES)
def test_assigns_one_track_per_vehicle(spark, folder, scene):
    vehicles = SCENES[scene]
    write_scene(folder, [box for boxes in vehicles for box in boxes], frame_count=100)
    associations = (
        footage.associate_detections(spark, folder).orderBy("detection_id").collect()
    )
    assert [row.track_id for row in associations] == [
        track_id for track_id, boxes in enumerate(vehicles, 1) for _ in boxes
    ]


@pytest.mark.parametrize("block_frames", [23, 1_024])
def test_track_stays_confirmed_with_intermittent_detections(
    spark, folder, block_frames
):
    confirmed_boxes = make_vehicle_boxes([1, 2, 3, *range(5, 3000, 2)])
    unconfirmed_boxes = make_vehicle_boxes(range(2, 400, 2), x=900.0)
    data = DataFolder(
        spark,
        write_scene(folder, confirmed_boxes + unconfirmed_boxes, frame_count=3_000),
    )
    associations_df = associate_tracks(
        prepare_vehicle_boxes(data.detections, data.videos), block_frames=block_frames
    )
    expected = [(1, n >= 2) for n in range(len(confirmed_boxes))] + [
        (2 + n, False) for n in range(len(unconfirmed_boxes))
    ]
    assert [
        (row.track_id, row.is_confirmed)
        for row in associations_df.orderBy("detection_id").collect()
    ] == expected


def test_confirmed_track_coasts_through_gaps_and_to_end_of_video(spark, folder):
    write_scene(
        folder,
        make_vehicle_boxes([1, 2, 3, 4, 9, 10]) + make_vehicle_boxes([1, 2], x=900.0),
        frame_count=25,
    )
    paths = f"{folder}/detections.parquet", f"{folder}/videos.parquet", f"{folder}/out"

    def make_expected_rows(frames):
        return [
            (
                "north",
                "road",
                frame,
                frame / 4,
                1,
                130.0,
                950.0 - 5 * frame,
                60.0,
                100.0,
            )
            for frame in frames
        ]

    assert_same_rows(
        tracks_from_detections(spark, *paths), make_expected_rows(range(3, 26))
    )
    tracks_from_detections(spark, *paths, TrackerSettings(max_age=5, n_init=4))
    assert_same_rows(
        read_tracks(spark, f"{folder}/out/tracks"), make_expected_rows(range(4, 16))
    )
    assert len(read_csv_records(Path(folder, "out/tracks/camera=north"))) == 12


@pytest.mark.parametrize(
    "settings",
    [TrackerSettings(), TrackerSettings(max_age=3, n_init=2)],
    ids=["default", "hasty"],
)
def test_associations_are_independent_of_block_size(spark, folder, settings):
    data = DataFolder(
        spark,
        write_scene(
            folder, make_crowded_scene(seed=1, frames=1_500), frame_count=1_600
        ),
    )
    boxes_df = prepare_vehicle_boxes(data.detections, data.videos)
    single_block_df = associate_tracks(boxes_df, settings, block_frames=10_000)
    assert_track_lifecycle(
        assign_track_ids(boxes_df, single_block_df), settings.max_age, settings.n_init
    )
    assert_same_rows(
        associate_tracks(boxes_df.repartition(5), settings, block_frames=23),
        single_block_df,
        tolerance=0,
    )


def test_sample_detections_meet_tracking_quality_thresholds(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    tracked_boxes = assign_track_ids(
        prepare_vehicle_boxes(data.detections, data.videos),
        footage.associate_detections(spark, sample_dir),
    )
    assert_track_lifecycle(tracked_boxes)
    quality = compute_link_quality(tracked_boxes)
    assert quality["evident"] >= 0.99
    assert quality["plausible"] >= 0.99
    assert quality["bridged"] >= 0.9
    assert (
        compute_box_quality(
            tracked_boxes,
            footage.tracks_from_detections(spark, sample_dir).toArrow().to_pylist(),
        )
        >= 0.99
    )


def test_sample_frames_meet_tracking_quality_thresholds_without_embeddings(
    spark, sample_dir
):
    detections_df = footage.detect_and_embed_vehicles(
        spark, sample_dir, Perception()
    ).drop("embedding")
    boxes_df = prepare_vehicle_boxes(
        detections_df, DataFolder(spark, sample_dir).videos
    )
    tracked_boxes = assign_track_ids(boxes_df, associate_tracks(boxes_df))
    assert_track_lifecycle(tracked_boxes)
    for frame_boxes in group_by_keys(tracked_boxes, "video_path", "frame_idx").values():
        assert frame_boxes == sorted(
            frame_boxes,
            key=lambda box: (box["x1"], box["y1"], box["width"], box["height"]),
        )
    assert min(compute_link_quality(tracked_boxes).values()) >= 0.99
    assert (
        compute_box_quality(
            tracked_boxes,
            footage.extract_tracks(spark, sample_dir).toArrow().to_pylist(),
        )
        >= 0.99
    )


def test_edge_case_detections_satisfy_tracking_invariants(spark, odd_dir):
    data = DataFolder(spark, odd_dir)
    tracked_boxes = assign_track_ids(
        prepare_vehicle_boxes(data.detections, data.videos),
        footage.associate_detections(spark, odd_dir),
    )
    assert_track_lifecycle(tracked_boxes)
    assert (
        compute_box_quality(
            tracked_boxes,
            footage.tracks_from_detections(spark, odd_dir).toArrow().to_pylist(),
        )
        == 1
    )

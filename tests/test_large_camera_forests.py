"""Tests for fitting per-camera forests when cameras have many windows."""

from lanewatch.ml.camera_forests import fit_camera_forests
from lanewatch.ml.training import fit_forest
from tests.support import assert_same_rows
from tests.test_forests import FEATURES, SMALL_FOREST_SETTINGS
from tests.test_large_forests import count_spark_jobs, make_noisy_windows


def test_fits_high_volume_cameras_together_in_few_spark_jobs(spark):
    train_df = make_noisy_windows(
        spark, 1, **{f"camera{n}": 1_100 + n for n in range(8)}
    )
    assert (
        count_spark_jobs(
            spark, lambda: fit_camera_forests(train_df, FEATURES, SMALL_FOREST_SETTINGS)
        )
        < 30
    )


def test_high_volume_camera_forest_matches_standalone_fit(spark):
    train_df = make_noisy_windows(spark, 1, north=5_200, east=1_500, quiet=40)
    camera_nodes_df = fit_camera_forests(
        train_df.repartition(3), FEATURES, SMALL_FOREST_SETTINGS
    ).nodes
    standalone_nodes_df = fit_forest(
        train_df.filter("camera_id = 'north'"), FEATURES, SMALL_FOREST_SETTINGS
    ).nodes
    assert_same_rows(
        camera_nodes_df.filter("camera_id = 'north'").drop("camera_id"),
        standalone_nodes_df,
        tolerance=0,
    )
    tree_counts_df = camera_nodes_df.filter("is_root").groupBy("camera_id").count()
    assert_same_rows(tree_counts_df, [("north", 12), ("east", 12), ("quiet", 12)])

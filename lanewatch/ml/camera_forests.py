"""Train one forest per camera on that camera's rows only, using the same training rules as for a single forest."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lanewatch.ml.admission import FitTask, run_within_budget
from lanewatch.ml.forest import Forest
from lanewatch.ml.splits import SEED, TEST_FRACTION, count_labels, stratified_split
from lanewatch.ml.training import (
    ForestSettings,
    assemble_examples,
    fit_trees_in_tasks,
    plan_fits,
    read_trees,
    count_training_samples,
)
from lanewatch.operators.features import get_feature_columns
from lanewatch.operators.joins import join_lookup
from lanewatch.storage import intermediates, materialize, create_scratch_folder

# Maximum training rows for a camera to use MLlib. Lower than the single-forest limit because all fits share the driver.
MLLIB_ROWS_PER_CAMERA = 1_000


def _fit_with_mllib(
    examples_df: DataFrame,
    cameras_df: DataFrame,
    feature_cols: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Fit an MLlib forest for each camera in ``cameras_df`` and return their nodes.

    The rows are partitioned by camera once, so each fit reads only its own partition. Fits start largest first, with
    concurrency limited by ``fit_memory_mb``, and their trees are offloaded from the driver as soon as they are trained.
    """
    spark = examples_df.sparkSession
    cameras_df = cameras_df.withColumn("folder", F.md5("camera_id"))
    scratch_dir = create_scratch_folder(spark, "cameras")
    lookup_df = cameras_df.select("camera_id", "folder")
    partitioned_df = join_lookup(examples_df, lookup_df, "camera_id").hint(
        "rebalance", "folder"
    )
    partitioned_df.write.parquet(f"{scratch_dir}/rows", partitionBy="folder")

    def plan_camera_fits(camera: Row) -> list[FitTask]:
        train_df = spark.read.schema(examples_df.schema).parquet(
            f"{scratch_dir}/rows/folder={camera.folder}"
        )
        label_counts = camera.windows - camera.positives, camera.positives
        return plan_fits(
            train_df,
            label_counts,
            feature_cols,
            settings,
            f"{scratch_dir}/trees/{camera.folder}",
        )

    sorted_cameras = cameras_df.orderBy(F.desc("windows")).toLocalIterator()
    run_within_budget(
        spark,
        chain.from_iterable(map(plan_camera_fits, sorted_cameras)),
        settings.fit_memory_mb,
    )
    return join_lookup(
        read_trees(spark, f"{scratch_dir}/trees/*", feature_cols), lookup_df, "folder"
    ).drop("folder")


def fit_camera_forests(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit an independent forest to the labelled windows of each camera that has both classes.

    The smallest cameras use MLlib. The rest are trained in a single Spark job, with large cameras split across tasks.
    """
    keys = ("camera_id",)
    examples_df = assemble_examples(train_df, feature_cols)
    is_small = F.col("windows") <= min(MLLIB_ROWS_PER_CAMERA, settings.rows_per_tree)
    with intermediates() as retain:
        cameras_df = materialize(count_training_samples(examples_df, settings, keys))
        nodes_df = fit_trees_in_tasks(
            examples_df, cameras_df.filter(~is_small), feature_cols, settings, keys
        )
        if not cameras_df.filter(is_small).isEmpty():
            nodes_df = nodes_df.unionByName(
                _fit_with_mllib(
                    examples_df, cameras_df.filter(is_small), feature_cols, settings
                )
            )
        return Forest(retain(nodes_df), tuple(feature_cols), keys)


def count_labels_by_camera(df: DataFrame) -> DataFrame:
    """Count windows and positives per camera. ``trained`` flags trainable cameras, which have at least two rows per class."""
    counts_df = count_labels(df, ["camera_id"])
    return counts_df.withColumn("trained", F.least("negatives", "positives") >= 2).drop(
        "negatives"
    )


def train_test_split_by_camera(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return a materialized, stratified train/test split for each trainable camera."""
    trainable_df = join_lookup(
        df,
        materialize(count_labels_by_camera(df).filter("trained")),
        "camera_id",
        "left_semi",
    )
    return materialize(
        stratified_split(trainable_df, test_fraction, seed, by=["camera_id"])
    )


def fit_balanced_camera_forests(
    split_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit each camera's forest with balanced class weights, using the rows where ``is_test`` is false."""
    return fit_camera_forests(
        split_df.filter(~F.col("is_test")), get_feature_columns(split_df), settings
    )

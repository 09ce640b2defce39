from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lanewatch.errors import InputError
from lanewatch.ml.splits import (
    with_balanced_weights,
    assign_camera_folds,
    chronological_split,
    stratified_split,
)
from lanewatch.ml.training import train_test_split
from lanewatch.plans.training import split_risk_windows
from lanewatch.queries import history_sql, models
from tests.odd_tables import START
from tests.support import assert_same_rows, to_sorted_rows, run_sql

LABELLED_SCHEMA = (
    "camera_id string, video_path string, window_start_sec long, risk_label int"
)


def make_labelled_rows(labels, camera_id="north"):
    return [(camera_id, "road", 60 * n, label) for n, label in enumerate(labels)]


def places(n_safe: int, n_risky: int) -> list[int]:
    test_size = -(-(n_safe + n_risky) * 3 // 10)
    quotas, remainders = map(
        list,
        zip(
            *(
                divmod(test_size * count, n_safe + n_risky)
                for count in (n_safe, n_risky)
            )
        ),
    )
    quotas[remainders[1] > remainders[0]] += test_size - sum(quotas)
    return quotas


def test_stratified_split_allocates_test_rows_by_largest_remainder(spark):
    class_sizes = [
        (n_safe, n_risky) for n_safe in range(2, 16) for n_risky in range(2, 16)
    ]
    rows = [
        row
        for n_safe, n_risky in class_sizes
        for row in make_labelled_rows(
            [0] * n_safe + [1] * n_risky, f"{n_safe}+{n_risky}"
        )
    ]
    split_df = stratified_split(
        spark.createDataFrame(rows, LABELLED_SCHEMA), by=["camera_id"]
    )
    test_counts = Counter(
        (row.camera_id, row.risk_label) for row in split_df.filter("is_test").collect()
    )
    assert places(7, 3) == [2, 1]
    assert test_counts == {
        (f"{n_safe}+{n_risky}", label): n
        for n_safe, n_risky in class_sizes
        for label, n in enumerate(places(n_safe, n_risky))
    }


def test_stratified_split_depends_on_seed_not_partitioning(spark):
    df = spark.createDataFrame(make_labelled_rows([0, 0, 0, 1] * 500), LABELLED_SCHEMA)
    split_rows = to_sorted_rows(stratified_split(df))
    assert (
        to_sorted_rows(
            stratified_split(df.orderBy(F.desc("window_start_sec")).repartition(3))
        )
        == split_rows
    )
    assert to_sorted_rows(stratified_split(df, seed=43)) != split_rows
    assert sum(
        is_test for _, _, start, _, is_test in split_rows if start < 60_000
    ) == pytest.approx(300, abs=40)


def test_history_split_preserves_rows_and_meets_class_quotas(spark, data_dir):
    split_df = models.stratified_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("is_test"),
        run_sql(data_dir, history_sql.LABELLED_WINDOWS).select(split_df.columns[:-1]),
    )
    counts = Counter(row[3:] for row in to_sorted_rows(split_df))
    assert [counts[0, True], counts[1, True]] == places(
        *(counts[label, True] + counts[label, False] for label in (0, 1))
    )


@pytest.mark.parametrize(
    "labels", [[0, 0, 0, 1], [1, 1, 1], [], [0, 0, 1, 1, 2], [0, 0, 1, 1, None]]
)
def test_rejects_labels_that_cannot_be_stratified(spark, labels):
    with pytest.raises(InputError, match="risk_label"):
        train_test_split(
            spark.createDataFrame(make_labelled_rows(labels), LABELLED_SCHEMA)
        )


def test_class_weights_use_training_rows_only(spark):
    split_df = spark.createDataFrame(
        make_labelled_rows([0] * 7 + [1] * 8), LABELLED_SCHEMA
    ).withColumn("is_test", F.col("window_start_sec") >= 600)
    assert_same_rows(
        with_balanced_weights(split_df).select("risk_label", "weight"),
        [(0, 10 / 14)] * 7 + [(1, 10 / 6)] * 3,
    )


def test_writes_train_and_test_sets(spark, folder):
    spark.createDataFrame(
        make_labelled_rows([0] * 7 + [1] * 3), LABELLED_SCHEMA
    ).write.parquet(f"{folder}/rows")
    split_risk_windows(spark, f"{folder}/rows", folder)
    train_df, test_df = (
        spark.read.parquet(f"{folder}/{split_name}")
        for split_name in ("training", "held_out")
    )
    assert_same_rows(
        train_df.select("risk_label", "weight"), [(0, 0.7)] * 5 + [(1, 1.75)] * 2
    )
    assert_same_rows(
        train_df.drop("weight").union(test_df), make_labelled_rows([0] * 7 + [1] * 3)
    )


def test_chronological_split_holds_out_latest_recordings_in_full(spark):
    day_offsets = {"a": 0, "b": 5, "c": 3, "Z": 3, "é": 3, "d": 1, "e": 2}
    videos_df = spark.createDataFrame(
        [(video, START + timedelta(days)) for video, days in day_offsets.items()],
        "video_path string, started_at timestamp",
    )
    df = spark.createDataFrame(
        [
            ("north", video, start, 0)
            for video in [*day_offsets, "unlisted"]
            for start in (0, 60)
        ],
        LABELLED_SCHEMA,
    )
    split_df = chronological_split(df, videos_df).select("video_path", "is_test")
    assert_same_rows(split_df, [(video, video in "béc") for video in day_offsets] * 2)


def test_camera_folds_are_assigned_round_robin_in_code_point_order(spark):
    df = spark.createDataFrame(
        [row for camera_id in "bZé1a" for row in make_labelled_rows([0, 1], camera_id)],
        LABELLED_SCHEMA,
    )
    assert_same_rows(
        assign_camera_folds(df, 3).select("camera_id", "fold"),
        list(zip("1Zabé", [0, 1, 2, 0, 1])) * 2,
    )

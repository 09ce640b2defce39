"""Check model evaluation metrics and approximate aggregations against exact results."""

import random
from collections import defaultdict

import numpy as np

from lanewatch.ml.evaluation import (
    classification_report,
    roc_auc,
    with_permuted_columns,
)
from lanewatch.operators.alerts import alert_threshold_sweep
from lanewatch.operators.track_reports import (
    daily_vehicle_sketches,
    estimate_distinct_vehicles,
)
from lanewatch.queries import history, history_sql, tracks, tracks_sql
from lanewatch.queries.folder import DataFolder
from lanewatch.schemas import FEATURE_COLUMNS
from tests.support import assert_same_rows, brute_force_auc, to_sorted_rows, run_sql


def test_classification_report_matches_hand_computed_values(spark):
    scored_df = spark.createDataFrame(
        list(zip(map(int, "0000000111"), map(int, "0000011110"))),
        "risk_label int, prediction int",
    )
    expected = [
        ("0", 0.833333, 0.714286, 0.769231, 7),
        ("1", 0.5, 0.666667, 0.571429, 3),
        ("accuracy", 0.7, 0.7, 0.7, 10),
        ("macro avg", 0.666667, 0.690476, 0.670330, 10),
        ("weighted avg", 0.733333, 0.7, 0.709890, 10),
    ]
    assert_same_rows(classification_report(scored_df), expected, 1e-6)


def test_roc_auc_matches_brute_force(spark):
    rng = random.Random(5)
    scores = [
        rng.choice([0.0, 0.5, 1.0, rng.random(), rng.random() / 1e7])
        for _ in range(900)
    ]
    rows = [
        ("mixed", int(rng.random() < 0.2 + score / 2), score) for score in scores
    ] + [("calm", 0, 0.3)]
    scored_df = spark.createDataFrame(
        rows, "camera_id string, risk_label int, risk_prob double"
    )
    assert_same_rows(
        roc_auc(scored_df, ["camera_id"]),
        [("mixed", brute_force_auc(scored_df.collect()[:-1])), ("calm", None)],
    )


def test_score_equal_to_threshold_triggers_alert(spark):
    scores = [
        float(np.nextafter(n / 100, toward))
        for n in range(101)
        for toward in (0, n / 100, 1)
    ]
    sweep_df = alert_threshold_sweep(
        spark.createDataFrame(
            [(1, score) for score in scores], "risk_label int, risk_prob double"
        )
    )
    expected = [(n, sum(score >= n / 100 for score in scores)) for n in range(1, 100)]
    assert_same_rows(sweep_df.select("threshold_pct", "true_alerts"), expected)


def test_feature_permutation_uses_each_row_exactly_once(spark):
    df = spark.range(3_000).selectExpr(
        "'north' camera_id", "'road' video_path", "id window_start_sec", "id a", "-id b"
    )
    pairs = [
        (row.a, *row.donor)
        for row in with_permuted_columns(df, ["a", "b"], 3_000).collect()
    ]
    assert sorted(pair[1:] for pair in pairs) == [(n, -n) for n in range(3_000)]
    assert abs(np.corrcoef(np.array(pairs).T)[0, 1]) < 0.1


def assert_quantiles_within_rank_error(values, quantiles: dict[float, float]) -> None:
    values = np.array(values, dtype=float)
    for quantile, estimate in quantiles.items():
        assert (values < estimate - 1e-9).sum() <= (quantile + 0.002) * len(values) + 1
        assert (values <= estimate + 1e-9).sum() >= (quantile - 0.002) * len(values) - 1


def test_speed_percentiles(spark, data_dir):
    speeds = defaultdict(list)
    for camera, *_, speed in to_sorted_rows(
        run_sql(data_dir, tracks_sql.INSTANT_SPEEDS)
    ):
        speeds[camera].append(speed * 3.6)
    result = to_sorted_rows(tracks.speed_percentiles(spark, data_dir))
    assert {camera: sample_count for camera, sample_count, *_ in result} == {
        camera: len(values) for camera, values in speeds.items()
    }
    for camera, _, *estimates in result:
        assert_quantiles_within_rank_error(
            speeds[camera], dict(zip((0.15, 0.5, 0.85), estimates))
        )


def test_feature_quantiles(spark, data_dir):
    windows = run_sql(data_dir, history_sql.RISK_WINDOWS).to_pylist()
    result = to_sorted_rows(history.feature_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (feature, label) for feature in FEATURE_COLUMNS for label in (0, 1)
    )
    for feature, label, sample_count, *estimates in result:
        values = [
            window[feature] for window in windows if window["risk_label"] == label
        ]
        assert sample_count == len(values)
        assert_quantiles_within_rank_error(
            values, dict(zip((0.05, 0.5, 0.95), estimates))
        )


def test_distinct_vehicles(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """WITH dated AS (
            SELECT t.camera_id, video_path, track_id, unnest(['all', strftime(make_timestamp(
                epoch_us(started_at) + TRY_CAST(time_sec * 1e6 AS BIGINT)), '%Y-%m-%d')]) AS period
            FROM tracks t JOIN videos USING (video_path))
        SELECT camera_id, period, count(*), count(DISTINCT (video_path, track_id)) FROM dated
        WHERE period IS NOT NULL GROUP BY ALL""",
    )
    for actual, expected in zip(
        to_sorted_rows(tracks.distinct_vehicles(spark, data_dir)),
        to_sorted_rows(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(0.03 * expected[3], 1)


def test_merges_sketches_from_separate_runs(spark, odd_dir):
    data = DataFolder(spark, odd_dir)
    first_half_df, second_half_df = (
        daily_vehicle_sketches(data.tracks.filter(predicate), data.videos)
        for predicate in ("frame_idx < 240", "frame_idx >= 240")
    )
    assert_same_rows(
        estimate_distinct_vehicles(first_half_df.union(second_half_df)),
        tracks.distinct_vehicles(spark, odd_dir),
    )

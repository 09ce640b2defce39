from collections import Counter
from itertools import permutations
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from lanewatch.errors import ModelError
from lanewatch.ml.explanation import explain_risk
from lanewatch.ml.forest import Forest, load_model
from lanewatch.queries import history_sql, monitoring, monitoring_sql
from lanewatch.schemas import FOREST_NODES, SCORE_COLUMNS, SIGNAL_NAMES, WINDOW_KEY
from tests.support import assert_same_rows, read_records, run_sql

EXPLANATION_COLUMNS = ("base_prob", *(f"{signal}_effect" for signal in SIGNAL_NAMES))


def build_reference_explainer(nodes: list[dict], windows: list[dict]):
    """Build a brute-force Shapley explainer that recurses through each tree and averages over all signal orderings."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    roots = [n for n in nodes if n["is_root"]]
    visit_counts = Counter()

    def select_child(node: dict, window: dict) -> dict:
        return nodes_by_id[
            node[
                (
                    "left_id"
                    if window[node["feature"]] <= node["threshold"]
                    else "right_id"
                )
            ]
        ]

    for window in windows:
        for node in roots:
            while node["feature"]:
                node = select_child(node, window)
                visit_counts[node["node_id"]] += 1

    def expected_value(node: dict, window: dict, coalition: tuple[str, ...]) -> float:
        if node["feature"] is None:
            return node["leaf_prob"]
        if node["feature"].startswith(coalition):
            return expected_value(select_child(node, window), window, coalition)
        children = node["left_id"], node["right_id"]
        weights = [visit_counts[child] for child in children]
        return fmean(
            [
                expected_value(nodes_by_id[child], window, coalition)
                for child in children
            ],
            weights if any(weights) else None,
        )

    def explain(window: dict) -> tuple:
        orderings = list(permutations(SIGNAL_NAMES))
        coalitions = {
            frozenset(order[:size])
            for order in orderings
            for size in range(len(order) + 1)
        }
        values = {
            coalition: fmean(
                expected_value(root, window, tuple(coalition)) for root in roots
            )
            for coalition in coalitions
        }
        predecessors = {
            signal: [frozenset(order[: order.index(signal)]) for order in orderings]
            for signal in SIGNAL_NAMES
        }
        return values[frozenset()], *(
            fmean(values[s | {signal}] - values[s] for s in predecessors[signal])
            for signal in predecessors
        )

    return explain


def test_sample_history_explanations_match_brute_force(spark, small_dir):
    explained_df = monitoring.explain_risk_scores(spark, small_dir)
    columns = [*WINDOW_KEY, *SCORE_COLUMNS]
    assert_same_rows(
        explained_df.select(columns),
        run_sql(small_dir, monitoring_sql.STORED_FOREST_SCORES).select(columns),
    )
    rows_by_key = {row[:3]: row for row in explained_df.collect()}
    mean_risk = fmean(row.risk_prob for row in rows_by_key.values())
    for row in rows_by_key.values():
        assert (row.base_prob, sum(row[-4:])) == pytest.approx(
            (mean_risk, row.risk_prob), abs=1e-12
        )

    windows = run_sql(small_dir, history_sql.WINDOW_FEATURES).to_pylist()
    explain = build_reference_explainer(
        read_records(small_dir, "forest_nodes"), windows
    )
    for window in windows[::8]:
        assert rows_by_key[tuple(window[key] for key in WINDOW_KEY)][
            -4:
        ] == pytest.approx(explain(window), abs=1e-12)


def test_explaining_trees_in_groups_matches_whole_forest(spark, small_dir):
    forest = load_model(spark, f"{small_dir}/forest_nodes.parquet")
    windows_df = spark.createDataFrame(run_sql(small_dir, history_sql.WINDOW_FEATURES))
    assert_same_rows(
        explain_risk(forest, windows_df, nodes_per_group=7_000),
        explain_risk(forest, windows_df),
    )
    assert explain_risk(forest, windows_df.limit(0)).collect() == []


def test_weights_unvisited_branches_equally_and_rejects_invalid_forests(spark):
    def make_split(node_id: int, feature: str) -> tuple:
        return (
            node_id,
            1,
            node_id == 1,
            feature,
            0.5,
            2 * node_id,
            2 * node_id + 1,
            None,
        )

    leaves = [
        (node_id, 1, False, *[None] * 4, prob)
        for node_id, prob in ((2, 0.0), (6, 0.25), (14, 0.5), (15, 1.0))
    ]
    nodes_df = spark.createDataFrame(
        [
            make_split(1, "flow_t"),
            make_split(3, "speed_t"),
            make_split(7, "occ_t"),
            *leaves,
        ],
        FOREST_NODES,
    )
    windows_df = spark.createDataFrame(
        [(0.0, 1.0, 1.0), (1.0, 0.0, 0.0)],
        "flow_t double, speed_t double, occ_t double",
    )
    window_records = windows_df.toArrow().to_pylist()
    explain = build_reference_explainer(nodes_df.toArrow().to_pylist(), window_records)
    explained_df = explain_risk(Forest(nodes_df, tuple(windows_df.columns)), windows_df)
    assert_same_rows(
        explained_df.select(*EXPLANATION_COLUMNS), map(explain, window_records)
    )

    with pytest.raises(ModelError, match="lacks a child"):
        explain_risk(
            Forest(nodes_df.filter("node_id < 15"), tuple(windows_df.columns)),
            windows_df,
        )
    with pytest.raises(ModelError, match="rain belongs to none"):
        explain_risk(
            Forest(nodes_df, (*windows_df.columns, "rain")),
            windows_df.withColumn("rain", F.lit(0.0)),
        )

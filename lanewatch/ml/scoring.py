"""Score windows with a random forest.

A forest within the size limit is broadcast and applied without a shuffle, which also works on streams. Larger forests
and per-camera forest tables stay distributed: bounded partitions of rows are cogrouped with bounded partitions of trees.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lanewatch.arrays import serialize_rows, deserialize_rows
from lanewatch.errors import ModelError, require_columns
from lanewatch.functions.risk import classify_risk, predict_label
from lanewatch.ml.forest import Forest
from lanewatch.ml.routes import SCORING_BATCH_ROWS, RoutingTable
from lanewatch.operators.features import feature_array
from lanewatch.operators.joins import join_lookup
from lanewatch.schemas import FOREST_NODES, WINDOW_KEY, extend_schema
from lanewatch.session import task_count
from lanewatch.storage import materialize

# A packed node takes 29 bytes, so a forest takes at most about 90 MB while it is prepared for broadcast.
MAX_BROADCAST_NODES = 3_000_000
NODES_PER_GROUP = 500_000
ROWS_PER_GROUP = 50_000

Trees = dict[str, np.ndarray]
Scorer = Callable[[DataFrame], DataFrame]


def pack_trees(nodes: pa.Table, features: Sequence[str]) -> Trees:
    """Validate tree nodes and pack them into arrays. Both child indices of a leaf point to the leaf itself."""
    nodes = nodes.sort_by("node_id")
    node_ids, tree_ids, is_root = (
        nodes[name].to_numpy() for name in ("node_id", "tree_id", "is_root")
    )
    threshold = nodes["threshold"].to_numpy()
    leaf_prob = nodes["leaf_prob"].to_numpy()
    is_leaf = nodes["feature"].is_null().to_numpy()
    feature_idx = (
        pc.index_in(nodes["feature"], pa.array(features)).fill_null(-1).to_numpy()
    )

    def raise_if_any(is_invalid: np.ndarray, reason: str) -> None:
        if is_invalid.any():
            raise ModelError(
                f"Tree {tree_ids[is_invalid].min()} of the forest {reason}"
            )

    def resolve_children(column: str) -> np.ndarray:
        child_ids = nodes[column].fill_null(0).to_numpy()
        idx = np.searchsorted(node_ids, child_ids).clip(max=len(node_ids) - 1)
        found = (
            nodes[column].is_valid().to_numpy()
            & (node_ids[idx] == child_ids)
            & (tree_ids[idx] == tree_ids)
        )
        raise_if_any(~is_leaf & ~found, "lacks a child")
        return np.where(is_leaf, np.arange(len(node_ids)), idx)

    tree_idx = np.unique(tree_ids, return_inverse=True)[1]
    raise_if_any(
        np.bincount(tree_idx, is_root)[tree_idx] != 1, "does not have exactly one root"
    )
    raise_if_any(~is_leaf & (feature_idx < 0), "names an unknown feature")
    raise_if_any(~is_leaf & np.isnan(threshold), "lacks a threshold")
    raise_if_any(is_leaf & np.isnan(leaf_prob), "lacks a leaf_prob")
    children = np.column_stack(
        [resolve_children("left_id"), resolve_children("right_id")]
    ).astype(np.int32)

    # Visit nodes in topological order from the leaves up; any unvisited node is on a cycle or is an ancestor of one.
    visited = is_leaf.copy()
    pending = np.flatnonzero(~is_leaf)
    while (ready := visited[children[pending]].all(axis=1)).any():
        visited[pending[ready]] = True
        pending = pending[~ready]
    raise_if_any(~visited, "has a cycle")
    return {
        "roots": np.flatnonzero(is_root),
        "is_leaf": is_leaf,
        "feature": feature_idx.clip(min=0),
        "threshold": threshold,
        "children": children.ravel(),
        "leaf_prob": leaf_prob,
    }


def _to_matrix(features: pa.Array | pa.ChunkedArray, num_features: int) -> np.ndarray:
    return (
        pc.list_flatten(features)
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), num_features)
    )


def coalesce_batches(
    batches: Iterable[pa.Array], min_rows: int
) -> Iterator[pa.ChunkedArray]:
    """Combine consecutive batches into arrays of at least ``min_rows`` rows. The last one may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.chunked_array(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.chunked_array(buffer)


def _make_broadcast_scorer(forest: Forest) -> Scorer:
    num_features = len(forest.features)
    routes = RoutingTable(
        pack_trees(forest.nodes.select(*FOREST_NODES.names).toArrow(), forest.features),
        num_features,
    )
    routes_bc = forest.nodes.sparkSession.sparkContext.broadcast(routes)

    @F.arrow_udf("double")
    def risk_prob(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Streaming batches are too small to amortize loading every tree into the CPU cache.
        for features in coalesce_batches(batches, SCORING_BATCH_ROWS):
            yield pa.array(
                routes_bc.value.leaf_sum(_to_matrix(features, num_features))
                / len(routes_bc.value.roots)
            )

    return lambda windows: windows.withColumn(
        "risk_prob", risk_prob(feature_array(forest.features))
    )


def _model_key(keys: Sequence[str]) -> Column:
    return F.to_json(F.array(*keys)).alias("model")


def _count_partitions_per_model(
    df: DataFrame, output_col: str, size: Column, partition_size: int
) -> DataFrame:
    return df.groupBy("model").agg(F.ceil(size / partition_size).alias(output_col))


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _group_nodes_by_tree(forest: Forest) -> DataFrame:
    """Serialize each tree's nodes map-side, so that Spark shuffles one or a few rows per tree instead of one per node."""
    tree_key = [*forest.keys, "tree_id"]

    def serialize_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            nodes, indexed = table.select(FOREST_NODES.names), table.append_column(
                "at", [np.arange(len(table))]
            )
            groups = indexed.group_by(tree_key, use_threads=False).aggregate(
                [("at", "list")]
            )
            bundles = [
                serialize_rows(nodes.take(indices.values))
                for indices in groups["at_list"]
            ]
            yield from groups.select(tree_key).append_column(
                "bundle", pa.array(bundles, pa.binary())
            ).to_batches()

    nodes = forest.nodes.select(*forest.keys, *FOREST_NODES.names)
    serialized = nodes.mapInArrow(
        serialize_trees,
        extend_schema(nodes.select(tree_key).schema, bundle=BinaryType()),
    )
    return serialized.select(_model_key(forest.keys), "tree_id", "bundle")


def _make_distributed_scorer(
    forest: Forest, nodes_per_group: int, rows_per_group: int
) -> Scorer:
    features = forest.features
    model_key = _model_key(forest.keys)
    bundles = _group_nodes_by_tree(forest)
    node_counts = forest.nodes.groupBy(*forest.keys).count().select(model_key, "count")
    cogroup_key = ("model", "row_part", "tree_part")

    def score_cogroup(rows: pa.Table, trees: pa.Table) -> pa.Table:
        prob_sum = np.zeros(len(rows))
        num_trees = np.full(len(rows), 0)
        if len(rows) and len(trees):
            routes = RoutingTable(
                pack_trees(deserialize_rows(trees["bundle"].to_pylist()), features),
                len(features),
            )
            prob_sum = routes.leaf_sum(_to_matrix(rows["features"], len(features)))
            num_trees = num_trees + len(routes.roots)
        return (
            rows.select(WINDOW_KEY)
            .append_column("votes", [prob_sum])
            .append_column("voters", [num_trees])
        )

    def score(windows: DataFrame) -> DataFrame:
        rows = windows.select(
            model_key, *WINDOW_KEY, feature_array(features).alias("features")
        )
        row_parts = _count_partitions_per_model(
            rows, "row_parts", F.count("*"), rows_per_group
        )
        partition_counts = materialize(
            row_parts.join(
                _count_partitions_per_model(
                    node_counts, "tree_parts", F.sum("count"), nodes_per_group
                ),
                "model",
            )
        )
        replicated_rows = (
            join_lookup(rows, partition_counts, "model")
            .withColumn("row_part", F.pmod(F.xxhash64(*WINDOW_KEY), F.col("row_parts")))
            .withColumn("tree_part", _explode_range("tree_parts"))
            .select(*cogroup_key, *WINDOW_KEY, "features")
        )
        replicated_trees = (
            join_lookup(bundles, partition_counts, "model")
            .withColumn("tree_part", F.pmod(F.xxhash64("tree_id"), F.col("tree_parts")))
            .withColumn("row_part", _explode_range("row_parts"))
            .select(*cogroup_key, "bundle")
        )
        num_tasks = task_count(windows.sparkSession)
        partial_schema = (
            windows.select(*WINDOW_KEY)
            .schema.add("votes", "double")
            .add("voters", "long")
        )
        scores = (
            replicated_rows.repartition(num_tasks, *cogroup_key)
            .groupBy(*cogroup_key)
            .cogroup(
                replicated_trees.repartition(num_tasks, *cogroup_key).groupBy(
                    *cogroup_key
                )
            )
            .applyInArrow(score_cogroup, partial_schema)
            .groupBy(*WINDOW_KEY)
            .agg((F.sum("votes") / F.sum("voters")).alias("risk_prob"))
        )
        return windows.join(scores, list(WINDOW_KEY), "left")

    return score


def make_scorer(
    forest: Forest,
    max_nodes: int = MAX_BROADCAST_NODES,
    rows_per_group: int = ROWS_PER_GROUP,
) -> Scorer:
    """Prepare a forest once and return a reusable function equivalent to :func:`predict_risk`.

    A broadcast forest is validated here. A distributed forest is validated by each task before scoring.
    """
    num_nodes = None if forest.keys else forest.nodes.count()
    if num_nodes == 0:
        raise ModelError("The forest has no trees")
    if num_nodes is not None and num_nodes <= max_nodes:
        with_probability = _make_broadcast_scorer(forest)
    else:
        with_probability = _make_distributed_scorer(
            forest, min(max_nodes, NODES_PER_GROUP), rows_per_group
        )

    def score(windows: DataFrame) -> DataFrame:
        require_columns(
            windows, (*forest.keys, *forest.features), "the windows to score"
        )
        return with_probability(windows).withColumns(
            {
                "prediction": predict_label("risk_prob"),
                "risk_class": classify_risk("risk_prob"),
            }
        )

    return score


def predict_risk(forest: Forest, windows: DataFrame) -> DataFrame:
    """Add ``risk_prob`` (the mean leaf probability across trees), ``prediction`` and ``risk_class``.

    With per-camera forests, all three are null for windows whose camera has no forest.
    """
    return make_scorer(forest)(windows)

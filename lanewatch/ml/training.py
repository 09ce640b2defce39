"""Fit a random forest to a table of any size.

MLlib passes every node through the driver, so it is used only for small forests. For larger ones, Spark distributes a
subsample to each group of trees, and executor tasks fit and store the trees.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from lanewatch.errors import InputError
from lanewatch.ml.admission import FitTask, run_within_budget
from lanewatch.ml.forest import Forest
from lanewatch.ml.splits import (
    SEED,
    TEST_FRACTION,
    count_labels,
    require_both_labels,
    stratified_sample,
    stratified_subsamples,
    stratified_split,
)
from lanewatch.ml.trees import MAX_DEPTH, NODE_BITS, grow_trees
from lanewatch.operators.features import feature_array, get_feature_columns
from lanewatch.schemas import FOREST_NODES, LABEL_COLUMN, WINDOW_KEY, extend_schema
from lanewatch.storage import intermediates, materialize, create_scratch_folder

# Maximum number of training rows for which MLlib is used.
MLLIB_ROWS = 5_000
# A few seconds of training, enough to amortize shuffling and binning the rows for a group of trees.
ROWS_TIMES_TREES_PER_SUBSAMPLE = 5_000_000
# A fit alternates between a Spark job and single-threaded bookkeeping that scales with its rows and trees. Running
# several small fits concurrently overlaps these phases. Bagged trees are independent, so they merge into one forest.
ROWS_TIMES_TREES_PER_FIT = 1_000_000
MAX_FITS = 8
# Driver memory per fit: a fixed overhead plus its nodes, which scale with its rows and trees.
FIT_BASE_MB = 16
BYTES_PER_ROW_AND_TREE = 200
# Weights are rounded to multiples of this value so that their sums are exact regardless of task completion order.
_WEIGHT_RESOLUTION = 2.0**-16


@dataclass(frozen=True)
class ForestSettings:
    """Forest training settings. Trees use Gini impurity and bootstrap samples, and grow until their leaves are pure."""

    trees: int = 200
    seed: int = SEED
    # For a quick trial: train on a seeded, stratified sample of this size. By default every training row is used.
    max_training_rows: int | None = None
    # Driver memory budget for all concurrent MLlib fits. Defaults to half the heap and does not affect results.
    fit_memory_mb: int | None = None
    # An unpruned tree's size scales with its rows, so larger datasets are subsampled to this many rows per tree, or
    # more if needed for every row to be used.
    rows_per_tree: int = 100_000

    def __post_init__(self):
        if self.trees < 1 or self.rows_used(self.rows_per_tree) < 2:
            raise InputError(
                "A forest needs at least one tree, and at least two rows to train on"
            )

    def rows_used(self, num_rows: int) -> int:
        """Return ``num_rows``, capped at ``max_training_rows`` if set."""
        return (
            num_rows
            if self.max_training_rows is None
            else min(num_rows, self.max_training_rows)
        )


def features_per_split(features: Sequence[str]) -> int:
    """Return the number of candidate features per split: the square root of the feature count, rounded down."""
    return math.isqrt(len(features))


def read_trees(
    spark: SparkSession, folder_glob: str, features: Sequence[str]
) -> DataFrame:
    """Read the nodes saved under ``folder_glob`` by the :func:`plan_fits` tasks, with each node's source ``folder``."""
    saved_nodes = spark.read.parquet(f"{folder_glob}/*/data")
    node = F.col("nodeData")
    path_parts = F.split("_metadata.file_path", "/")
    tree_id = F.col("treeID") + F.element_at(path_parts, -3).cast("long")
    is_split = node["leftChild"] >= 0
    negatives = node["impurityStats"][0]
    positives = node["impurityStats"][1]

    def to_global_id(local_id: Column) -> Column:
        return F.shiftleft(tree_id, NODE_BITS) + local_id

    return saved_nodes.select(
        to_global_id(node["id"]).alias("node_id"),
        tree_id.alias("tree_id"),
        (node["id"] == 0).alias("is_root"),
        F.when(is_split, F.lit(list(features))[node["split"]["featureIndex"]]).alias(
            "feature"
        ),
        F.when(is_split, node["split"]["leftCategoriesOrThreshold"][0]).alias(
            "threshold"
        ),
        F.when(is_split, to_global_id(node["leftChild"])).alias("left_id"),
        F.when(is_split, to_global_id(node["rightChild"])).alias("right_id"),
        F.when(
            ~is_split,
            F.coalesce(F.try_divide(positives, negatives + positives), F.lit(0.5)),
        ).alias("leaf_prob"),
        F.when(is_split, node["gain"] * (negatives + positives)).alias("gain"),
        F.element_at(path_parts, -4).alias("folder"),
    )


def assemble_examples(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the window key and label, and assemble the feature columns into one array."""
    if not features:
        raise InputError("The risk windows have no numeric column to learn from")
    return train_df.select(
        *WINDOW_KEY, LABEL_COLUMN, feature_array(features).alias("features")
    )


def plan_fits(
    examples: DataFrame,
    label_counts: tuple[int, int],
    features: Sequence[str],
    settings: ForestSettings,
    folder: str,
) -> list[FitTask]:
    """Plan the MLlib fits that train a small forest and save it to ``folder``. ``label_counts`` is (negatives, positives)."""
    examples, label_counts = stratified_sample(
        examples, label_counts, settings.rows_used(sum(label_counts)), settings.seed
    )
    num_rows = sum(label_counts)
    neg_weight, pos_weight = (
        round(num_rows / (2 * count) / _WEIGHT_RESOLUTION) * _WEIGHT_RESOLUTION
        for count in label_counts
    )
    # MLlib seeds each partition, so the partition count and contents must depend only on the data.
    sorted_df = (
        examples.repartition(1)
        .sortWithinPartitions(*WINDOW_KEY)
        .withColumn("features", array_to_vector("features"))
    )
    # Setting the number of classes in the metadata lets MLlib skip the job that would infer it.
    label = F.col(LABEL_COLUMN).alias(
        LABEL_COLUMN,
        metadata={"ml_attr": {"type": "nominal", "num_vals": len(label_counts)}},
    )
    weighted_df = sorted_df.select(
        "features",
        label,
        F.when(F.col(LABEL_COLUMN) == 1, pos_weight)
        .otherwise(neg_weight)
        .alias("weight"),
    )
    parameters = {
        "maxDepth": MAX_DEPTH,
        "featureSubsetStrategy": str(features_per_split(features)),
        "labelCol": LABEL_COLUMN,
        "weightCol": "weight",
        "cacheNodeIds": True,
    }
    num_fits = min(
        math.ceil(num_rows * settings.trees / ROWS_TIMES_TREES_PER_FIT), MAX_FITS
    )
    trees_per_fit = math.ceil(settings.trees / num_fits)

    def fit_and_save(first_tree: int, num_trees: int) -> None:
        # MLlib adds the partition index to its seed, so the seeds of different fits must be far apart.
        seed = settings.seed + (first_tree - 1) * 1_000_003
        estimator = RandomForestClassifier(numTrees=num_trees, seed=seed, **parameters)
        # ``fit`` would also create a Python wrapper for every tree, blocking all other threads for about a second.
        estimator._fit_java(weighted_df).save(f"{folder}/{first_tree}")

    def make_fit_task(first_tree: int) -> FitTask:
        num_trees = min(trees_per_fit, settings.trees + 1 - first_tree)
        return FitTask(
            FIT_BASE_MB + num_rows * num_trees * BYTES_PER_ROW_AND_TREE / 2**20,
            partial(fit_and_save, first_tree, num_trees),
        )

    return list(map(make_fit_task, range(1, settings.trees + 1, trees_per_fit)))


def count_training_samples(
    examples: DataFrame, settings: ForestSettings, keys: Sequence[str] = ()
) -> DataFrame:
    """Count the ``windows`` and ``positives`` each forest trains on, skipping groups that are missing either label."""
    num_rows = F.col("negatives") + F.col("positives")
    positives = F.col("positives")
    sample_size = F.least(num_rows, F.lit(settings.max_training_rows))
    sample_positives = F.least(
        F.greatest(F.bround(sample_size / num_rows * positives).cast("long"), F.lit(1)),
        sample_size - 1,
    )
    counts = count_labels(examples, keys).filter(F.least("negatives", positives) > 0)
    return counts.select(
        *keys, sample_size.alias("windows"), sample_positives.alias("positives")
    )


def _subsample_for_trees(
    examples: DataFrame,
    counts: DataFrame,
    settings: ForestSettings,
    keys: Sequence[str],
) -> DataFrame:
    """Build a subsample (``share``) for each group of trees, add the class ``weight`` and partition by ``task``."""
    total_rows = F.col("windows")
    label_rows = F.col("rows")
    num_subsamples = F.col("shares")
    rows_per_tree = F.least(total_rows, F.lit(settings.rows_per_tree))
    target_subsamples = F.ceil(
        F.greatest(
            rows_per_tree * settings.trees / ROWS_TIMES_TREES_PER_SUBSAMPLE,
            total_rows / rows_per_tree,
        )
    )
    per_forest = counts.withColumn(
        "shares", F.least(target_subsamples, F.lit(settings.trees))
    )
    per_label = per_forest.select(
        "*",
        F.posexplode(F.array(total_rows - F.col("positives"), "positives")).alias(
            LABEL_COLUMN, "rows"
        ),
    )
    quota = F.ceil(
        F.greatest(rows_per_tree / total_rows * label_rows, label_rows / num_subsamples)
    ).alias("quota")
    plan = materialize(
        per_label.select(
            *keys,
            LABEL_COLUMN,
            label_rows,
            num_subsamples,
            quota,
            (total_rows / (2 * label_rows)).alias("weight"),
        )
    )
    subsamples = stratified_subsamples(examples, plan, settings.seed, keys)
    # Training is CPU-bound, so use as many tasks as tree groups and put each of a forest's groups in a different task.
    num_tasks = (
        plan.filter(F.col(LABEL_COLUMN) == 1).agg(F.sum(num_subsamples)).first()[0] or 1
    )
    task_id = (
        F.pmod(F.hash(F.lit(0), *keys) + F.col("share"), num_tasks)
        .cast("int")
        .alias("task")
    )
    columns = (
        *keys,
        task_id,
        "share",
        num_subsamples,
        LABEL_COLUMN,
        "place",
        "weight",
        "features",
    )
    return subsamples.select(*columns).repartitionById(num_tasks, "task")


def fit_trees_in_tasks(
    examples: DataFrame,
    counts: DataFrame,
    features: Sequence[str],
    settings: ForestSettings,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fit one forest per row of :func:`count_training_samples` and return the nodes with their ``keys``.

    Materialize the result, or every action will refit the trees.
    """

    def fit_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by(
            [(LABEL_COLUMN, "ascending"), ("place", "ascending")]
        )
        feature_matrix = (
            pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)
        )
        labels = rows[LABEL_COLUMN].to_numpy()
        class_weights = (rows["weight"][0].as_py(), rows["weight"][-1].as_py())
        tree_ids = np.array_split(
            np.arange(1, settings.trees + 1), rows["shares"][0].as_py()
        )[key[-1].as_py()]
        for nodes in grow_trees(
            feature_matrix,
            labels,
            class_weights,
            features,
            features_per_split(features),
            tree_ids,
            settings.seed,
        ):
            for name, value in zip(keys, key):
                nodes = nodes.append_column(name, pa.repeat(value, len(nodes)))
            yield nodes

    schema = StructType(
        [
            *extend_schema(FOREST_NODES, gain=DoubleType()),
            *examples.select(*keys).schema,
        ]
    )
    return (
        _subsample_for_trees(examples, counts, settings, keys)
        .groupBy(*keys, "task", "share")
        .applyInArrow(fit_group, schema)
    )


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit a forest to labelled windows using balanced class weights.

    The result is independent of row order, partitioning and cluster size.
    """
    spark = train_df.sparkSession
    label_counts = require_both_labels(train_df, minimum=1)
    examples = assemble_examples(train_df, features)
    if settings.rows_used(sum(label_counts)) > min(MLLIB_ROWS, settings.rows_per_tree):
        with intermediates() as persist_result:
            nodes = fit_trees_in_tasks(
                examples, count_training_samples(examples, settings), features, settings
            )
            return Forest(persist_result(nodes), tuple(features))
    folder = create_scratch_folder(spark, "trees")
    fits = plan_fits(examples, label_counts, features, settings, folder)
    run_within_budget(spark, fits, settings.fit_memory_mb)
    return Forest(read_trees(spark, folder, features).drop("folder"), tuple(features))


def train_test_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return a materialized stratified split of labelled windows. Each label needs at least two rows, one per set."""
    require_both_labels(df, minimum=2)
    return materialize(stratified_split(df, test_fraction, seed))


def fit_balanced_forest(
    split_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a forest to the training rows (``is_test`` is false) using all feature columns."""
    return fit_forest(
        split_df.filter(~F.col("is_test")), get_feature_columns(split_df), settings
    )

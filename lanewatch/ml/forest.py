"""Random forests represented as a DataFrame of nodes.

Regardless of how it was trained, a model is plain data that Spark can store, inspect and apply. A single table can
hold one forest per camera, and there is no limit on model size.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.errors import ModelError, require_columns
from lanewatch.functions.numeric import ratio_or_zero
from lanewatch.schemas import FEATURE_COLUMNS, FOREST_NODES
from lanewatch.sources.writers import write_by_camera, write_table
from lanewatch.storage import find_data_file, exists, is_write_complete, glob_paths

_VERSION_GLOB = "version-" + "[0-9]" * 6


@dataclass(frozen=True)
class Forest:
    """An ensemble of decision trees and their input features.

    ``nodes`` follows the ``FOREST_NODES`` schema: values less than or equal to a split's threshold go left, and leaves
    have no feature. Forests trained by this package also record each split's ``gain`` in weighted Gini impurity.
    If ``keys`` is set, the table holds a separate forest for each value of those columns. A published forest may set
    ``in_force_from``, the effective time from which live services should use it for scoring.
    """

    nodes: DataFrame
    features: tuple[str, ...] = FEATURE_COLUMNS
    keys: tuple[str, ...] = ()
    in_force_from: datetime | None = None


def save_model(forest: Forest, path: str) -> None:
    """Save a forest to the directory ``path``, overwriting any existing model but leaving other files untouched.

    The feature list is stored as schema metadata, so nodes and features are committed in a single write.
    """
    metadata = {"features": list(forest.features), "keys": list(forest.keys)}
    if forest.in_force_from:
        metadata["in_force_from"] = forest.in_force_from.astimezone(UTC).isoformat()
    nodes_df = forest.nodes.withMetadata("feature", metadata)
    if "camera_id" in forest.keys:
        write_by_camera(nodes_df, f"{path}/nodes", ["node_id"])
    else:
        write_table(nodes_df, f"{path}/nodes")


def publish_model(
    forest: Forest, path: str, in_force_from: datetime | None = None
) -> None:
    """Publish a forest as the next version under ``path``. Readers see the previous version until the write completes."""
    version_dirs = glob_paths(forest.nodes.sparkSession, f"{path}/{_VERSION_GLOB}")
    next_version = int(version_dirs[-1][-6:]) + 1 if version_dirs else 1
    save_model(
        replace(forest, in_force_from=in_force_from),
        f"{path}/version-{next_version:06d}",
    )


def list_published_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the directories of the fully written versions under ``path``, keyed by version number."""
    markers = glob_paths(spark, f"{path}/{_VERSION_GLOB}/nodes/_SUCCESS")
    return {
        int(version_dir[-6:]): version_dir
        for version_dir in (
            marker.removesuffix("/nodes/_SUCCESS") for marker in markers
        )
    }


def load_model(spark: SparkSession, path: str) -> Forest:
    """Load the latest published forest, a saved forest, or a plain node table (assumed to use the default features)."""
    if versions := list_published_versions(spark, path):
        path = versions[max(versions)]
    if exists(spark, f"{path}/nodes"):
        table_path = f"{path}/nodes"
        is_loadable = is_write_complete(spark, f"{path}/nodes")
    else:
        table_path = path
        is_loadable = exists(spark, path) and find_data_file(spark, path)
    if not is_loadable:
        raise FileNotFoundError(f"No model has been saved at {path}")
    nodes_df = spark.read.parquet(table_path, recursiveFileLookup=True)
    require_columns(nodes_df, FOREST_NODES.names, f"the model at {path}")
    metadata = nodes_df.schema["feature"].metadata
    in_force_from = (
        datetime.fromisoformat(metadata["in_force_from"])
        if "in_force_from" in metadata
        else None
    )
    return Forest(
        nodes_df,
        tuple(metadata.get("features", FEATURE_COLUMNS)),
        tuple(metadata.get("keys", ())),
        in_force_from,
    )


def top_importances(forest: Forest, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` features by importance: their fraction of each tree's total gain, averaged over the trees.

    Importances sum to 1 across all features. Ties are broken by position in the feature list.
    """
    if "gain" not in forest.nodes.columns:
        raise ModelError(
            "This forest was stored without gains, so it has no importances"
        )
    gains = [
        F.sum(F.when(F.col("feature") == name, F.col("gain")))
        for name in forest.features
    ]
    tree_importances_df = (
        forest.nodes.filter(F.col("gain") > 0)
        .groupBy(*forest.keys, "tree_id")
        .agg(
            F.array(*(ratio_or_zero(gain, F.sum("gain")) for gain in gains)).alias(
                "shares"
            )
        )
    )
    importances = [
        F.zeroifnull(F.avg(F.col("shares")[i])) for i in range(len(forest.features))
    ]
    entries = [
        F.struct(
            (-importance).alias("order"),
            F.lit(i).alias("position"),
            importance.alias("importance"),
        )
        for i, importance in enumerate(importances)
    ]
    return (
        tree_importances_df.groupBy(*forest.keys)
        .agg(F.slice(F.sort_array(F.array(*entries)), 1, top_n).alias("top"))
        .select(*forest.keys, F.posexplode("top").alias("place", "entry"))
        .select(
            *forest.keys,
            (F.col("place") + 1).alias("rank"),
            F.lit(list(forest.features))[F.col("entry.position")].alias("feature"),
            "entry.importance",
        )
    )

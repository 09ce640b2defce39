"""Versioned forest models that a running service uses to score windows."""

from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.ml.forest import load_model, list_published_versions
from lanewatch.ml.scoring import make_scorer

# After a model rollout, windows for both the old and the new version keep closing for a while.
_MODEL_CACHE_SIZE = 2


class ServingModels:
    """Serve the model versions published under a path, refreshed every micro-batch. An unversioned model is version 1.

    Each window is scored by the highest version effective at its ``window_time``, falling back to the earliest, so
    scores do not depend on batch boundaries or restarts. A version published without an effective time scores all
    windows once it is discovered. An invalid model stops the service before it scores anything; supersede it by
    publishing another version with the same effective time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._forest = lru_cache(None)(lambda model_dir: load_model(spark, model_dir))
        self._scorer = lru_cache(_MODEL_CACHE_SIZE)(
            lambda model_dir: make_scorer(self._forest(model_dir))
        )
        versions = self._versions()
        self._scorer(versions[max(versions)])

    def _versions(self) -> dict[int, str]:
        """Map each version that can still apply to a window to its directory, highest version first."""
        versions = {}
        for version, model_dir in sorted(
            list_published_versions(self._spark, self._path).items(), reverse=True
        ):
            versions[version] = model_dir
            if self._forest(model_dir).in_force_from is None:
                break
        return versions or {1: self._path}

    def score(self, windows: DataFrame) -> DataFrame:
        """Add the score and the ``forest_version`` used. The windows must have features and a ``window_time``."""
        versions = self._versions()
        *newer_versions, base_version = versions
        version_cases = [
            F.when(F.col("window_time") >= self._forest(versions[v]).in_force_from, v)
            for v in newer_versions
        ]
        windows = windows.withColumn(
            "forest_version", F.coalesce(*version_cases, F.lit(base_version))
        )
        version_col = F.col("forest_version")
        required_versions = newer_versions and [
            version for (version,) in windows.select(version_col).distinct().collect()
        ]
        scored_dfs = [
            self._scorer(versions[v])(windows.filter(version_col == v))
            for v in required_versions or [max(versions)]
        ]
        return reduce(DataFrame.unionByName, scored_dfs)

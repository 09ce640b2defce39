"""Process a table in batches of files, so an interruption loses at most one batch and no committed file is reread."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lanewatch.sources.writers import write_table
from lanewatch.storage import glob_paths, materialize

# Limits the number of paths in a commit's query plan, regardless of file size.
MAX_FILES_PER_COMMIT = 10_000

_FILE_KEY = ["file_path", "file_size", "modified_ms"]


def _groups(files: Iterable[Row], target_bytes: int) -> Iterator[list[Row]]:
    batch, batch_bytes = [], 0
    for file in files:
        batch.append(file)
        batch_bytes += file.file_size
        if batch_bytes >= target_bytes or len(batch) == MAX_FILES_PER_COMMIT:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


class Manifest:
    """Tracks a run's processed input files and the numbered commits in ``folder`` that hold their results.

    A commit consists of its output ``rows`` and a list of source ``files``, which is written last. It is valid only
    for the run that wrote it, and only while all its source files exist unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, run_id: str):
        self._spark = spark
        self._folder = folder
        self._run_id = run_id

    def work_through(
        self,
        path: str,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        bytes_per_commit: int,
    ) -> list[str]:
        """Apply ``transform`` in batches to the files of ``df``, read from ``path``, that have no valid commit.

        Returns the output folders of all valid commits, which together cover every input file.
        """
        listing = self._spark.read.load(
            path, format="binaryFile", recursiveFileLookup=True
        ).select("_metadata.*")
        files = listing.withColumn(
            "modified_ms", F.unix_millis("file_modification_time")
        ).select(_FILE_KEY)
        pending_files, commit_validity = self._sorted_out(files)
        batches = _groups(
            pending_files.orderBy("file_path").toLocalIterator(), bytes_per_commit
        )
        for commit_id, batch in enumerate(batches, len(commit_validity)):
            # Spark prunes its file listing with this predicate, so only the batch's files are opened.
            batch_df = df.filter(
                F.col("_metadata.file_path").isin([file.file_path for file in batch])
            )
            write_table(transform(batch_df), f"{self._folder}/{commit_id}/rows")
            entries = [
                file.asDict() | {"run_id": self._run_id, "commit": commit_id}
                for file in batch
            ]
            processed_files = self._spark.createDataFrame(pa.Table.from_pylist(entries))
            write_table(
                processed_files.coalesce(1), f"{self._folder}/{commit_id}/files"
            )
            commit_validity[commit_id] = True
        return [
            f"{self._folder}/{commit_id}/rows"
            for commit_id, is_valid in sorted(commit_validity.items())
            if is_valid
        ]

    def _sorted_out(self, files: DataFrame) -> tuple[DataFrame, dict[int, bool]]:
        """Return the pending files and a mapping from this run's commit ids to whether each is still valid."""
        if not (
            manifest_paths := glob_paths(
                self._spark, f"{self._folder}/[0-9]*/files/part-*"
            )
        ):
            return files, {}
        entries = self._spark.read.parquet(*manifest_paths).filter(
            F.col("run_id") == self._run_id
        )
        joined = entries.join(files.withColumn("found", F.lit(True)), _FILE_KEY, "left")
        commit_validity = materialize(
            joined.groupBy("commit").agg(
                F.every(F.col("found").isNotNull()).alias("counts")
            )
        )
        processed_files = entries.join(commit_validity.filter("counts"), "commit")
        return files.join(processed_files, _FILE_KEY, "left_anti"), dict(
            commit_validity.collect()
        )

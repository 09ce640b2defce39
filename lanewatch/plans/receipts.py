"""Completion markers that let a restarted job skip steps that have already completed."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lanewatch.storage import exists, glob_paths, read_text, write_text


def fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the file metadata under ``paths`` to detect added, removed or rewritten files without opening them."""
    if not paths:
        return None
    if missing := [path for path in paths if not glob_paths(spark, path)]:
        raise FileNotFoundError(f"No such file or folder: {', '.join(missing)}")
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


class CompletionMarker:
    """A marker file, written after a step's output, that records the inputs and settings (``origin``) used."""

    def __init__(self, spark: SparkSession, path: str, *origin: object):
        self._spark = spark
        self._path = path
        self._origin = repr(origin)

    def run_id(self) -> str | None:
        """Return the id of the run that completed this step with the same ``origin``, or None if there is none."""
        if not exists(self._spark, self._path):
            return None
        run_id, _, stored_origin = read_text(self._spark, self._path).partition("\n")
        return run_id if stored_origin == self._origin else None

    def void(self) -> None:
        """Invalidate the marker so the output is not reused. Call this before modifying the output."""
        write_text(self._spark, self._path, "")

    def issue(self) -> None:
        """Mark the step as complete under a new run id."""
        write_text(self._spark, self._path, f"{uuid.uuid4().hex}\n{self._origin}")

    def ensure(self, step: Callable[[], object]) -> str:
        """Run ``step`` unless it already completed with the same ``origin``, and return the completing run's id."""
        if not self.run_id():
            self.void()
            step()
            self.issue()
        return self.run_id()


@contextmanager
def resumable(spark: SparkSession, folder: str, *origin: object) -> Iterator[str]:
    """Yield the id of an interrupted run in ``folder`` with the same ``origin``, or a new id. A clean exit ends the run."""
    marker = CompletionMarker(spark, f"{folder}/_RUN", *origin)
    yield marker.ensure(lambda: None)
    marker.void()

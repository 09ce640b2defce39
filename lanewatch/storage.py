"""Hadoop file system helpers and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanewatch.errors import InputError
from lanewatch.session import setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CleanupCallback = Callable[[], object]

# Cleanup callbacks to run when the innermost ``intermediates`` block exits.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and working directory that Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of one data file that Spark would read from ``path``, or None if there are none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def find_first_file(status) -> str | None:
        if status.isFile():
            return status.getPath().getName()
        for child in fs.listStatus(status.getPath()):
            if not child.getPath().getName().startswith(("_", ".")) and (
                name := find_first_file(child)
            ):
                return name
        return None

    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"No such file or folder: {path}")
    return next(filter(None, map(find_first_file, matches)), None)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into another folder on the same file system with a single rename."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, f"{folder}/{hadoop_path.getName()}")[1]
    ):
        raise OSError(f"Could not move {path} into {folder}")


def _make_cleanup_callback(spark: SparkSession, path: str) -> CleanupCallback:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return partial(fs.delete, hadoop_path, True)


@contextmanager
def drafted(
    spark: SparkSession,
    folder: str,
    name: str,
    on_placed: Callable[[CleanupCallback], object] = lambda cleanup: None,
) -> Iterator[str]:
    """Yield a hidden staging folder in which to write the entry ``name`` for ``folder``. It is deleted on exit.

    If the block succeeds and creates the entry, the entry is first moved into ``folder``, unless it already exists.
    ``on_placed`` receives a delete callback only after that move, so a pre-existing entry can never be deleted.
    """
    staging_folder = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_folder
        if exists(spark, f"{staging_folder}/{name}") and not exists(
            spark, f"{folder}/{name}"
        ):
            move(spark, f"{staging_folder}/{name}", folder)
            on_placed(_make_cleanup_callback(spark, f"{folder}/{name}"))
    finally:
        _make_cleanup_callback(spark, staging_folder)()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InputError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lanewatch-"))
    return sc.getCheckpointDir()


def _create_temp_folder(
    spark: SparkSession, prefix: str, cleanup_stack: ExitStack | None
) -> str:
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if cleanup_stack is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary folder under the cluster's checkpoint directory.

    It is deleted when the enclosing :func:`intermediates` block exits, or at application exit if there is none.
    """
    return _create_temp_folder(spark, prefix, _cleanup_stack.get())


def _checkpoint_to_parquet(
    table: DataFrame, cleanup_stack: ExitStack | None
) -> DataFrame:
    spark = table.sparkSession
    folder = _create_temp_folder(spark, "table", cleanup_stack)
    # A checkpointed table's shuffle files are never read again, so delete them without waiting for garbage collection.
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        table.write.parquet(f"{folder}/rows")
    return spark.read.schema(table.schema).parquet(f"{folder}/rows")


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to a scratch folder, which truncates its lineage and survives executor loss."""
    return _checkpoint_to_parquet(table, _cleanup_stack.get())


@contextmanager
def intermediates() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created within the block, or the decorated function, on exit.

    Yields a function that materializes a result in the enclosing scope so that it outlives the block.
    """
    outer_stack = _cleanup_stack.get()
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield lambda table: _checkpoint_to_parquet(table, outer_stack)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()

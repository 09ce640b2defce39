"""A Parquet table that supports atomic replacement of rows by key."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewatch.operators.joins import join_lookup
from lanewatch.sources.writers import write_by_camera, write_table
from lanewatch.storage import exists, glob_paths, write_text

# Each delta adds an anti join to every read, so beyond this limit deltas are compacted into a new snapshot.
MAX_DELTAS = 8


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as a snapshot and subsequent deltas, each in a versioned folder.

    A delta holds the keys it replaces and their new rows, so its cost scales with the change, it can delete a key,
    and it never modifies an existing file. It takes effect once its keys, written last, are complete: a job that
    fails earlier leaves the table unchanged. Concurrent writers are not supported. Versions older than the
    latest snapshot are no longer read and can be archived.

    If ``camera_order`` is set, rows are partitioned by camera and sorted by those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    camera_order: Sequence[str] | None = None

    def exists(self) -> bool:
        """Return whether a complete snapshot has been written."""
        return bool(self._complete("snapshot"))

    def read(self) -> DataFrame:
        """Read the current version of the table. Later deltas do not affect the returned DataFrame."""
        snapshot_version, delta_versions = self._history()
        df = self._read(snapshot_version, "snapshot", self.schema.names)
        for version in delta_versions:
            unchanged_df = join_lookup(
                df, self._read(version, "keys", self.keys), self.keys, "left_anti"
            )
            df = self._read(version, "rows", self.schema.names).unionByName(
                unchanged_df
            )
        return df

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        self._write(df, self._folder(self._next_version(), "snapshot"))

    def replace(self, keys: DataFrame, updates_df: DataFrame) -> None:
        """Replace all rows matching ``keys`` with ``updates_df``."""
        if not self.exists():
            self.overwrite(updates_df)
            return
        self._write_correction(keys, updates_df)
        self._fold_if_long()

    def _write_correction(
        self, keys: DataFrame, updates_df: DataFrame, commit: str | None = None
    ) -> None:
        version = self._next_version()
        if commit:
            write_text(self.spark, self._folder(version, f"awaits-{commit}"), "")
        self._write(updates_df, self._folder(version, "rows"))
        write_table(keys.select(*self.keys).distinct(), self._folder(version, "keys"))

    def _fold_if_long(self) -> None:
        if len(self._history()[1]) > MAX_DELTAS:
            self.overwrite(self.read())

    def _commit_marker(self, commit: str) -> str:
        return f"{self.path.rpartition('/')[0]}/_commits/{commit}"

    def _is_committed(self, version: int) -> bool:
        await_markers = glob_paths(self.spark, self._folder(version, "awaits-*"))
        return all(
            exists(self.spark, self._commit_marker(path.rpartition("-")[2]))
            for path in await_markers
        )

    def _history(self) -> tuple[int, list[int]]:
        snapshot_versions = self._complete("snapshot")
        if not snapshot_versions:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        delta_versions = [
            version
            for version in self._complete("keys")
            if version > snapshot_versions[-1]
        ]
        return snapshot_versions[-1], list(filter(self._is_committed, delta_versions))

    def _complete(self, part: str) -> list[int]:
        success_markers = glob_paths(self.spark, f"{self.path}/[0-9]*/{part}/_SUCCESS")
        return sorted(int(marker.split("/")[-3]) for marker in success_markers)

    def _next_version(self) -> int:
        version_folders = glob_paths(self.spark, f"{self.path}/[0-9]*")
        return 1 + max(
            (int(folder.split("/")[-1]) for folder in version_folders), default=0
        )

    def _folder(self, version: int, part: str) -> str:
        return f"{self.path}/{version:08d}/{part}"

    def _read(self, version: int, part: str, columns: Sequence[str]) -> DataFrame:
        schema = StructType([self.schema[name] for name in columns])
        return self.spark.read.schema(schema).parquet(
            self._folder(version, part), recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        missing_columns = {
            field.name: F.lit(None)
            for field in self.schema
            if field.name not in df.columns
        }
        df = df.withColumns(missing_columns).select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self.camera_order is None:
            write_table(df, folder)
        else:
            write_by_camera(df, folder, self.camera_order)


def replace_atomically(*changes: tuple[KeyedTable, DataFrame, DataFrame]) -> None:
    """Atomically replace rows by key across several existing tables that share a parent folder.

    All deltas depend on one commit marker, which is stored alongside the tables and written last.
    """
    commit = uuid.uuid4().hex
    tables = [table for table, _, _ in changes]
    for table, keys, updates_df in changes:
        table._write_correction(keys, updates_df, commit)
    write_text(tables[0].spark, tables[0]._commit_marker(commit), "")
    for table in tables:
        table._fold_if_long()

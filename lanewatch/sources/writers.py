"""Output writers. Each overwrites previous Spark output at the target path, but fails if it finds other files there."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from lanewatch.errors import InputError
from lanewatch.session import task_count
from lanewatch.storage import find_data_file, exists

CAMERA_PARTITION_COLUMN = "camera"
# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _build_writer(table: DataFrame, path: str, file_format: str) -> DataFrameWriter:
    # Checking one file is enough to distinguish inputs from Spark output, and avoids listing a large folder in full.
    existing_file = exists(table.sparkSession, path) and find_data_file(
        table.sparkSession, path
    )
    if existing_file and not existing_file.startswith("part-"):
        raise InputError(
            f"{path} holds {existing_file}, which is not an earlier result. Choose another output folder"
        )
    options = CSV_DIALECT if file_format == "csv" else {}
    # Force static overwrite, regardless of session config, to also remove camera partitions that no longer have rows.
    return (
        table.write.format(file_format)
        .options(**options, partitionOverwriteMode="static")
        .mode("overwrite")
    )


def write_table(table: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a table as Parquet, or as CSV with a header."""
    _build_writer(table, path, file_format).save(path)


def materialize_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and read it back, so that downstream steps do not recompute it."""
    write_table(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_in_groups(table: DataFrame, path: str, group: Column) -> None:
    """Write independently readable ``group=<value>`` Parquet partitions. Large groups are split across tasks."""
    rebalanced_df = table.withColumn("group", group).hint("rebalance", "group")
    _build_writer(rebalanced_df, path, "parquet").partitionBy("group").save(path)


def _camera_partition_value() -> Column:
    """Return the camera ID if it is a portable folder name, otherwise its MD5 hash."""
    camera_id = F.col("camera_id")
    return F.when(camera_id.rlike(r"\A[\w.-]{1,100}\z"), camera_id).otherwise(
        F.md5(camera_id)
    )


def write_by_camera(
    table: DataFrame,
    path: str,
    sort_columns: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Write one partition per camera, sorted by ``sort_columns`` across files in name order. Files keep ``camera_id``.

    Range partitioning spreads a skewed camera across tasks. It samples ``table`` first, so pass a materialized one.
    """
    sorted_df = (
        table.withColumn(CAMERA_PARTITION_COLUMN, _camera_partition_value())
        .repartitionByRange(
            task_count(table.sparkSession), CAMERA_PARTITION_COLUMN, *sort_columns
        )
        .sortWithinPartitions(CAMERA_PARTITION_COLUMN, *sort_columns)
    )
    _build_writer(sorted_df, path, file_format).partitionBy(
        CAMERA_PARTITION_COLUMN
    ).save(path)
    if find_data_file(table.sparkSession, path) is None:
        # An empty table produces no partitions, so write an empty file to preserve the schema for readers.
        write_table(table, path, file_format)

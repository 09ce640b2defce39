"""Read Parquet, CSV or JSON into a declared schema, matching columns by name.

Single-camera files often lack ``camera_id`` and ``video_path``. Readers therefore accept a
``recording`` mapping with default values for key columns missing from the file.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lanewatch import schemas
from lanewatch.errors import require_columns
from lanewatch.functions.numeric import named
from lanewatch.sources.writers import CAMERA_PARTITION_COLUMN, CSV_DIALECT
from lanewatch.storage import find_data_file

RecordingKeys = Mapping[str, str] | None

_NUMBER_PATTERN = (
    r"(?i)\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity) *\z"
)
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"


def _infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each given string column to double or boolean if all its non-null values parse as that type."""
    numeric_bit, boolean_bit, string_bit = 1, 2, 4

    def get_type_bit(value: Column) -> Column:
        return (
            F.when(value.rlike(_NUMBER_PATTERN), numeric_bit)
            .when(value.rlike(_BOOLEAN_PATTERN), boolean_bit)
            .when(value.isNotNull(), string_bit)
        )

    type_masks = df.agg(
        *(F.bit_or(get_type_bit(named(name))).alias(name) for name in columns)
    ).first()
    type_by_mask = {None: "double", numeric_bit: "double", boolean_bit: "boolean"}
    return df.withColumns(
        {
            name: named(name).cast(type_by_mask.get(type_masks[name], "string"))
            for name in columns
        }
    )


def _read_csv(
    spark: SparkSession, path: str, schema: StructType, infer_extra_types: bool
) -> DataFrame:
    df = (
        spark.read.options(**CSV_DIALECT)
        .csv(path, multiLine=True, enforceSchema=False)
        .drop(CAMERA_PARTITION_COLUMN)
    )
    # Only infer types for undeclared columns; otherwise camera ID 007 would become the number 7.
    if infer_extra_types and (
        extra_columns := [name for name in df.columns if name not in schema.names]
    ):
        df = _infer_types(df, extra_columns)
    return df.fillna("", [key for key in schemas.RECORDING_KEY if key in df.columns])


def _cast(source_field: StructField, target_type: DataType) -> Column:
    column = F.col(source_field.name)
    if isinstance(target_type, StructType):
        return F.struct(
            *(
                column[field.name].cast(field.dataType).alias(field.name)
                for field in target_type
            )
        )
    if isinstance(target_type, IntegralType) and isinstance(
        source_field.dataType, StringType
    ):
        # Spreadsheets and DataFrame libraries write the integer 2 as 2.0 when its column contains nulls.
        column = column.cast("decimal(38, 9)")
    return column.cast(target_type)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Collection[str] = (),
    recording: RecordingKeys = None,
    keep_others: bool = False,
) -> DataFrame:
    """Read a file, folder or glob, raising an error if the path or a column not listed in ``optional`` is missing.

    The format is inferred from the file extension. ``keep_others`` retains undeclared columns, in file order.
    """
    file_name = find_data_file(spark, path)
    if file_name is None:
        return spark.createDataFrame([], schema).limit(0)
    extensions = file_name.lower().split(".")[1:]
    if "csv" in extensions:
        df = _read_csv(spark, path, schema, keep_others)
    elif "json" in extensions:
        df = spark.read.json(path, multiLine=True, mode="FAILFAST")
    else:
        df = spark.read.parquet(path)
    if missing_keys := [
        F.lit(value).alias(key)
        for key, value in (recording or {}).items()
        if key not in df.columns
    ]:
        df = df.select(*missing_keys, "*")
    require_columns(
        df, [column for column in schema.names if column not in optional], path
    )
    present_columns = [column for column in schema.names if column in df.columns]
    if columns_to_cast := [
        column
        for column in present_columns
        if df.schema[column].dataType != schema[column].dataType
    ]:
        df = df.withColumns(
            {
                column: _cast(df.schema[column], schema[column].dataType)
                for column in columns_to_cast
            }
        )
    return (
        df.drop(CAMERA_PARTITION_COLUMN) if keep_others else df.select(*present_columns)
    )


def read_camera_config(
    spark: SparkSession, path: str, recording: RecordingKeys = None
) -> DataFrame:
    """Read calibrations from a table with one row per camera, or from a single camera's JSON file."""
    return read_table(spark, path, schemas.CAMERA_CONFIG, recording=recording)


def read_videos(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue of recordings."""
    return read_table(spark, path, schemas.VIDEOS)


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read decoded images, one row per frame."""
    return read_table(spark, path, schemas.FRAMES)


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """Read detected bounding boxes with optional appearance embeddings."""
    return read_table(spark, path, schemas.DETECTIONS, optional=["embedding"])


def read_tracks(
    spark: SparkSession, path: str, recording: RecordingKeys = None
) -> DataFrame:
    """Read tracks, with one bounding box per tracked vehicle and frame."""
    return read_table(spark, path, schemas.TRACKS, recording=recording)


def read_timeseries(
    spark: SparkSession, path: str, recording: RecordingKeys = None
) -> DataFrame:
    """Read an indicator time series with either speed column. Extra columns are kept; numeric ones become features."""
    speed_columns = ("speed_mean_mps", "speed_mean_kmh")
    return read_table(
        spark, path, schemas.TIMESERIES, speed_columns, recording, keep_others=True
    )


def read_accidents(
    spark: SparkSession, path: str, recording: RecordingKeys = None
) -> DataFrame:
    """Read accident reports. The accident time is required; ID, description and severity are optional."""
    return read_table(
        spark,
        path,
        schemas.ACCIDENTS,
        ("accident_id", "description", "severity"),
        recording,
    )


def read_risk_windows(
    spark: SparkSession, path: str, recording: RecordingKeys = None
) -> DataFrame:
    """Read risk windows with all their feature columns and the label, if present."""
    return read_table(
        spark,
        path,
        schemas.LABELLED_KEYS,
        [schemas.LABEL_COLUMN],
        recording,
        keep_others=True,
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read patrol requests for point-in-time risk assessments."""
    return read_table(spark, path, schemas.RISK_REQUESTS)

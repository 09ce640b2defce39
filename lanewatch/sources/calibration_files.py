"""Parse incoming JSON calibration files into typed, validated settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from lanewatch.operators.calibration import calibration_status
from lanewatch.schemas import CALIBRATION

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ENVELOPE_SCHEMA = (
    StructType()
    .add("values", ArrayType(CALIBRATION))
    .add("closed", BooleanType())
    .add("corrupt", StringType())
)


def parse_calibration_files(files_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each file and, if it is ``ok``, the parsed calibration. Invalid files never fail the job.

    The error statuses are ``malformed`` (not a single JSON object, or a value of the wrong type), ``missing_key``,
    ``bad_roi`` and ``bad_window``.
    """
    # Spark ignores anything after the first JSON value. Wrapping the body makes trailing text a parse error.
    array_envelope = F.concat(
        F.lit('{"values": ['), F.col("body"), F.lit('], "closed": true}')
    )
    # A malformed body can close one envelope early, but cannot escape both an array and an object.
    object_envelope = F.concat(
        F.lit('{"body": '), F.col("body"), F.lit(', "closed": true}')
    )
    object_envelope_valid = F.from_json(
        object_envelope, _ENVELOPE_SCHEMA, _STRICT_JSON
    )["corrupt"].isNull()
    parsed = F.col("parsed")
    settings = F.get(parsed["values"], 0)
    well_formed = (
        parsed["corrupt"].isNull()
        & parsed["closed"]
        & (F.size(parsed["values"]) == 1)
        & settings.isNotNull()
    )
    status = F.when(
        well_formed & object_envelope_valid, calibration_status("missing_key")
    ).otherwise("malformed")
    return (
        files_df.withColumn(
            "parsed", F.from_json(array_envelope, _ENVELOPE_SCHEMA, _STRICT_JSON)
        )
        .withColumns({name: settings[name] for name in CALIBRATION.names})
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", F.col(name))
                for name in CALIBRATION.names
            }
        )
        .drop("parsed")
    )


def get_rejected_calibration_files(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid files with their rejection ``reason`` and raw text."""
    rejected_df = parsed_df.filter(F.col("status") != "ok")
    return rejected_df.select(
        "file_path", "camera_id", F.col("status").alias("reason"), "body"
    )

"""Persistent tables for a camera network, updated by key when corrections arrive."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType

from lanewatch import schemas
from lanewatch.schemas import RECORDING_KEY, WINDOW_ORDER
from lanewatch.sources.keyed_table import KeyedTable


class Warehouse:
    """A set of :class:`KeyedTable` objects under one folder. ``source_file`` is a row's input file, if any."""

    def __init__(self, spark: SparkSession, path: str):
        calibrations_schema = schemas.extend_schema(
            schemas.CAMERA_CONFIG, source_file=StringType()
        )
        history_schema = schemas.extend_schema(
            schemas.TIMESERIES, source_file=StringType()
        )

        self.calibrations = KeyedTable(
            spark, f"{path}/calibrations", calibrations_schema, ["camera_id"]
        )
        # Indicators that can be recomputed because their source tracks are retained.
        self.timeseries = KeyedTable(
            spark, f"{path}/timeseries", schemas.TIMESERIES, RECORDING_KEY, WINDOW_ORDER
        )
        # Indicators whose source tracks are no longer available.
        self.history = KeyedTable(
            spark, f"{path}/history", history_schema, RECORDING_KEY
        )
        self.accidents = KeyedTable(
            spark, f"{path}/accidents", schemas.ACCIDENTS, RECORDING_KEY
        )
        self.risk_windows = KeyedTable(
            spark, f"{path}/risk_windows", schemas.RISK_WINDOWS, RECORDING_KEY
        )
        self.ratings = KeyedTable(
            spark, f"{path}/ratings", schemas.RISK_SCORES, RECORDING_KEY
        )
        # The latest file applied by the nightly run per recording, tracked separately for time series and accidents.
        self.applied_files = KeyedTable(
            spark,
            f"{path}/applied_files",
            schemas.APPLIED_FILES,
            (*RECORDING_KEY, "subject"),
        )

"""Access to the tables in a data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lanewatch.ml.forest import Forest, save_model
from lanewatch.ml.training import fit_balanced_forest, train_test_split
from lanewatch.operators import features, steps
from lanewatch.sources import readers
from lanewatch.sources.writers import write_table
from lanewatch.storage import create_scratch_folder
from lanewatch.vision.detectors import Perception
from lanewatch.vision.networks import load_perception_from_table


class DataFolder:
    """Lazy access to the source tables and derived datasets of a single query."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.root}/{table}.parquet"

    def paths(self, *tables: str) -> list[str]:
        """Return the Parquet paths of the given tables."""
        return [self.path(table) for table in tables]

    @cached_property
    def output(self) -> str:
        """The scratch folder for job output, created on first access."""
        return create_scratch_folder(self.spark, "query")

    @property
    def warehouse(self) -> str:
        """The warehouse path for the tables that the query updates."""
        return f"{self.output}/warehouse"

    def hand_over(self, df: DataFrame, name: str) -> str:
        """Write an intermediate DataFrame for a downstream job to read, and return its path."""
        path = f"{self.output}/{name}"
        write_table(df, path)
        return path

    @cached_property
    def camera_config(self) -> DataFrame:
        """The current camera calibrations."""
        return readers.read_camera_config(self.spark, self.path("camera_config"))

    @cached_property
    def videos(self) -> DataFrame:
        """The catalogue of recordings."""
        return readers.read_videos(self.spark, self.path("videos"))

    @cached_property
    def perception(self) -> Perception:
        """The stored object detection and appearance embedding networks."""
        return load_perception_from_table(
            self.spark.read.parquet(self.path("networks"))
        )

    @cached_property
    def detections(self) -> DataFrame:
        """Stored detections, including duplicates."""
        return readers.read_detections(self.spark, self.path("detections"))

    @cached_property
    def tracks(self) -> DataFrame:
        """Track rows, including duplicates."""
        return readers.read_tracks(self.spark, self.path("tracks"))

    @cached_property
    def accidents(self) -> DataFrame:
        """Accident reports."""
        return readers.read_accidents(self.spark, self.path("accidents"))

    @cached_property
    def history(self) -> DataFrame:
        """The raw indicator history, including duplicates and NaN values."""
        return readers.read_timeseries(self.spark, self.path("traffic_windows"))

    @property
    def kept(self) -> DataFrame:
        """Track rows filtered to their camera's ROI."""
        return steps.filter_roi(self.tracks, self.camera_config)

    @property
    def steps(self) -> DataFrame:
        """ROI-filtered track rows, each paired with the previous row of its track."""
        return steps.track_steps(self.kept)

    @property
    def windows(self) -> DataFrame:
        """Deduplicated windows from the indicator history."""
        return features.clean_windows(self.history)

    @property
    def risk_windows(self) -> DataFrame:
        """Deduplicated windows with labels and features."""
        return features.risk_windows(self.windows, self.accidents)

    @cached_property
    def stored_risk_windows(self) -> str:
        """The path of a stored copy of :attr:`risk_windows`."""
        return self.hand_over(self.risk_windows, "risk_windows")

    @cached_property
    def split(self) -> DataFrame:
        """The train/test split of the risk windows, with ``is_test`` marking the test set."""
        return train_test_split(
            readers.read_risk_windows(self.spark, self.stored_risk_windows)
        )

    @cached_property
    def forest(self) -> Forest:
        """The random forest fitted on the training set, as in the training job."""
        return fit_balanced_forest(self.split)

    @cached_property
    def saved_model(self) -> str:
        """The path of a saved copy of :attr:`forest`."""
        path = f"{self.output}/model"
        save_model(self.forest, path)
        return path

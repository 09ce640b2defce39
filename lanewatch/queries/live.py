"""Queries that replay a stored table through a streaming service and return its output."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.queries.folder import DataFolder
from lanewatch.streaming import services
from lanewatch.streaming.feed import Feed, replay


def _replay_table(data: DataFolder, table: str, order: str = "sent_at") -> Feed:
    return replay(
        data.spark.read.parquet(data.path(table)), f"{data.output}/feed", order
    )


def stream_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build confirmed vehicle tracks from on-time detections."""
    data = DataFolder(spark, data_dir)
    service = services.stream_tracks(
        spark, _replay_table(data, "detections"), data.path("videos"), data.output
    )
    return service.wait().read("tracks")


def stream_track_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed and first-crossing flag for each on-time track row."""
    data = DataFolder(spark, data_dir)
    lookup_paths = data.paths("videos", "camera_config")
    return (
        services.stream_track_events(
            spark, _replay_table(data, "tracks"), *lookup_paths, data.output
        )
        .wait()
        .read("events")
    )


def stream_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flow, speed and occupancy from on-time track rows."""
    data = DataFolder(spark, data_dir)
    lookup_paths = data.paths("videos", "camera_config")
    return (
        services.stream_timeseries(
            spark, _replay_table(data, "tracks"), *lookup_paths, data.output
        )
        .wait()
        .read("timeseries")
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features for on-time windows."""
    data = DataFolder(spark, data_dir)
    feed = _replay_table(data, "traffic_windows")
    return (
        services.stream_rolling_features(spark, feed, data.path("videos"), data.output)
        .wait()
        .read("features")
    )


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score on-time windows as they arrive, using a previously trained and saved forest."""
    data = DataFolder(spark, data_dir)
    model_path = data.saved_model
    feed = _replay_table(data, "traffic_windows")
    return (
        services.stream_risk_alerts(
            spark, feed, data.path("videos"), model_path, data.output
        )
        .wait()
        .read("scores")
    )


def stream_tracks_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Medium and High alerts that the production forest raises from streaming tracks."""
    data = DataFolder(spark, data_dir)
    lookup_paths = data.paths("videos", "camera_config", "forest_nodes")
    service = services.stream_tracks_to_alerts(
        spark, _replay_table(data, "tracks"), *lookup_paths, data.output
    )
    return service.wait().read("alerts")


def stream_footage_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window of on-time footage as it closes, using the production forest."""
    data = DataFolder(spark, data_dir)
    feed = _replay_table(data, "footage_frames")
    lookup_paths = data.paths("footage_videos", "camera_config", "forest_nodes")
    return (
        services.stream_footage_to_alerts(
            spark, feed, *lookup_paths, data.output, data.perception
        )
        .wait()
        .read("scores")
    )


def stream_camera_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control room's status table with each camera's latest reading and running totals."""
    data = DataFolder(spark, data_dir)
    services.stream_camera_status(
        spark, _replay_table(data, "traffic_windows"), data.path("videos"), data.output
    ).wait()
    return services.camera_status_table(spark, data.output).read()


def stream_inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each inbox file once and return the ingestion ledger."""
    data = DataFolder(spark, data_dir)
    feed = _replay_table(data, "inbox_files", order="saved_at")
    return services.stream_inbox_ingest(spark, feed, data.output).wait().read("ledger")

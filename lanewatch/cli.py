"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewatch.errors import InputError
from lanewatch.plans import (
    assessment,
    corrections,
    end_to_end,
    footage,
    ingest,
    nightly,
    series,
    training,
)
from lanewatch.schemas import RECORDING_KEY
from lanewatch.session import build_session
from lanewatch.streaming import services
from lanewatch.streaming.feed import Feed, close_feed, send_heartbeat
from lanewatch.streaming.service import Service
from lanewatch.vision.networks import load_perception_from_files

JOBS = (
    footage.detect_objects,
    footage.extract_tracks,
    footage.tracks_from_detections,
    footage.traffic_by_vehicle_class,
    series.validate_recordings,
    series.build_timeseries,
    series.build_risk_windows,
    series.tracks_to_risk_windows,
    series.count_vehicles,
    training.split_risk_windows,
    training.train_risk_model,
    training.train_camera_models,
    training.validate_on_later_recordings,
    training.validate_on_unseen_cameras,
    training.refresh_service_forest,
    training.publish_forest,
    assessment.assess_risk,
    assessment.assess_requests,
    assessment.assess_with_camera_models,
    assessment.score_windows,
    assessment.explain_risk_scores,
    assessment.log_alerts,
    end_to_end.tracks_to_assessment,
    end_to_end.footage_to_assessment,
    ingest.load_camera_configs,
    ingest.load_track_files,
    ingest.load_timeseries_files,
    ingest.load_accident_files,
    corrections.store_calibrations,
    corrections.store_timeseries,
    corrections.store_history,
    corrections.store_risk_windows,
    corrections.upsert_camera_configs,
    corrections.recalibrate_timeseries,
    corrections.merge_late_tracks,
    corrections.merge_timeseries_files,
    corrections.relabel_from_accident_files,
    nightly.store_ratings,
    nightly.inbox_to_risk_scores,
    services.stream_tracks,
    services.stream_track_events,
    services.stream_timeseries,
    services.stream_rolling_features,
    services.stream_risk_alerts,
    services.stream_tracks_to_alerts,
    services.stream_alerts_with_updates,
    services.stream_footage_to_alerts,
    services.stream_camera_status,
    services.stream_inbox_ingest,
    send_heartbeat,
    close_feed,
)

# Resolves one job argument from the parsed command-line options.
ArgumentResolver = Callable[[SparkSession, argparse.Namespace], object]


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_scalar_argument(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    arg_type, *optional = typing.get_args(annotation) or (annotation,)
    if arg_type is bool:
        parser.add_argument(_to_flag(name), action="store_true")
    elif default is inspect.Parameter.empty:
        parser.add_argument(
            _to_flag(name), type=arg_type, required=True, metavar="PATH"
        )
    else:

        def parse_value(text: str) -> object:
            return None if optional and text == "none" else arg_type(text)

        parser.add_argument(
            _to_flag(name),
            type=parse_value,
            default=default,
            help=f"default: {str(default).lower()}",
        )


def _add_options(
    parser: argparse.ArgumentParser, param: inspect.Parameter
) -> ArgumentResolver:
    name, arg_type = param.name, param.annotation
    if name == "perception":
        parser.add_argument(
            "--detector", metavar="ONNX_FILE", help="default: detect bright blobs"
        )
        parser.add_argument(
            "--embedder",
            metavar="ONNX_FILE",
            help="default: follow vehicles by motion alone",
        )
        help_text = "turns an image's bytes into a NumPy array; default: read binary PGM, and PPM too for a network"
        parser.add_argument(
            "--decoder",
            type=pkgutil.resolve_name,
            metavar="MODULE:FUNCTION",
            help=help_text,
        )
        return lambda spark, args: load_perception_from_files(
            spark, args.detector, args.embedder, args.decoder
        )
    if name == "recording":
        for key in RECORDING_KEY:
            parser.add_argument(
                _to_flag(key), help="for input files that have no such column"
            )
        return (
            lambda _, args: {
                key: value for key in RECORDING_KEY if (value := getattr(args, key))
            }
            or None
        )
    if name == "class_ids":
        parser.add_argument(
            _to_flag(name), type=int, nargs="+", help="default: all classes"
        )
    elif dataclasses.is_dataclass(arg_type):
        optional_fields = [
            field
            for field in dataclasses.fields(arg_type)
            if field.default is not dataclasses.MISSING
        ]
        if arg_type is Feed:
            parser.add_argument(
                _to_flag(name), dest="path", required=True, metavar="FOLDER"
            )
        for field in optional_fields:
            _add_scalar_argument(parser, field.name, field.type, field.default)
        return lambda _, args: arg_type(
            **{f.name: getattr(args, f.name) for f in dataclasses.fields(arg_type)}
        )
    else:
        _add_scalar_argument(parser, name, arg_type, param.default)
    return lambda _, args: getattr(args, name)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lanewatch", description="Road-camera analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        _session, *params = inspect.signature(job).parameters.values()
        subparser.set_defaults(
            job=job,
            bindings={param.name: _add_options(subparser, param) for param in params},
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. A batch job shows the first rows of its result; a service runs until it ends or is interrupted."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lanewatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = args.job(
            spark,
            **{name: resolve(spark, args) for name, resolve in args.bindings.items()},
        )
    except (InputError, FileNotFoundError) as error:
        raise SystemExit(f"lanewatch: {error}") from error
    if isinstance(result, Service):
        result.wait()
    elif isinstance(result, DataFrame):
        result.show(truncate=48)

"""Keys and declared schemas of the tables that the jobs read and write.

A *recording* is one video from one camera. Frame indices, time offsets and track IDs restart in each recording.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORDING_KEY = ("camera_id", "video_path")
TRACK_KEY = (*RECORDING_KEY, "track_id")
WINDOW_START = "window_start_sec"
WINDOW_KEY = (*RECORDING_KEY, WINDOW_START)
# Sort order for the windows of a single camera.
WINDOW_ORDER = ("video_path", WINDOW_START)
LABEL_COLUMN = "risk_label"
SCORE_COLUMNS = ("risk_prob", "risk_class")

BOX_COLUMNS = ("x_center", "y_center", "width", "height")
CORNER_COLUMNS = ("x1", "y1", "x2", "y2")
ROI_EDGES = ("x_min", "x_max", "y_min", "y_max")
CAMERA_SETTING_COLUMNS = ("meters_per_pixel_y", "counting_line_y", "time_window_sec")

# The model's features in order: the raw measures, the three signals, and each signal's rolling statistics.
MEASURE_COLUMNS = ("flow_count", "speed_mean_mps", "occupancy_mean", "speed_mean_kmh")
SIGNAL_NAMES = ("flow", "speed", "occ")
SIGNAL_COLUMNS = tuple(f"{signal}_t" for signal in SIGNAL_NAMES)
ROLLING_COLUMNS = tuple(
    f"{signal}_{stat}"
    for signal in SIGNAL_NAMES
    for stat in ("mean_3", "std_3", "cv_3", "delta_1")
)
FEATURE_COLUMNS = (*MEASURE_COLUMNS, *SIGNAL_COLUMNS, *ROLLING_COLUMNS)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType([*schema, *_struct(**columns)])


def with_sent_at(schema: StructType) -> StructType:
    """Return the schema with a ``sent_at`` column, the time a roadside unit first sent each row."""
    return extend_schema(schema, sent_at=_TIMESTAMP)


CALIBRATION = _struct(
    roi=_struct(**dict.fromkeys(ROI_EDGES, _DOUBLE)),
    meters_per_pixel_y=_DOUBLE,
    counting_line_y=_DOUBLE,
    time_window_sec=_LONG,
)
CAMERA_CONFIG = StructType([StructField("camera_id", _STRING), *CALIBRATION.fields])
CONFIG_FILES = _struct(
    file_path=_STRING, camera_id=_STRING, saved_at=_TIMESTAMP, body=_STRING
)
INBOX_FILES = _struct(
    file_path=_STRING,
    kind=_STRING,
    camera_id=_STRING,
    video_path=_STRING,
    saved_at=_TIMESTAMP,
    body=_STRING,
)
VIDEOS = _struct(
    video_path=_STRING,
    camera_id=_STRING,
    started_at=_TIMESTAMP,
    fps=_DOUBLE,
    frame_count=_LONG,
    frame_width=_INT,
)
FRAMES = _struct(video_path=_STRING, frame_idx=_LONG, image=BinaryType())
DETECTIONS = _struct(
    detection_id=_LONG,
    video_path=_STRING,
    frame_idx=_LONG,
    **dict.fromkeys(CORNER_COLUMNS, _DOUBLE),
    class_id=_INT,
    confidence=_DOUBLE,
    embedding=ArrayType(FloatType()),
)
TRACKS = _struct(
    camera_id=_STRING,
    video_path=_STRING,
    frame_idx=_LONG,
    time_sec=_DOUBLE,
    track_id=_LONG,
    **dict.fromkeys(BOX_COLUMNS, _DOUBLE),
)
_WINDOW_KEY_SCHEMA = _struct(
    camera_id=_STRING, video_path=_STRING, window_start_sec=_LONG
)
_MEASURE_TYPES = dict.fromkeys(MEASURE_COLUMNS, _DOUBLE) | {"flow_count": _LONG}
TIMESERIES = extend_schema(_WINDOW_KEY_SCHEMA, **_MEASURE_TYPES)
LABELLED_KEYS = extend_schema(_WINDOW_KEY_SCHEMA, risk_label=_INT)
RISK_WINDOWS = extend_schema(
    TIMESERIES,
    risk_label=_INT,
    **dict.fromkeys((*SIGNAL_COLUMNS, *ROLLING_COLUMNS), _DOUBLE),
)
RISK_SCORES = extend_schema(
    _WINDOW_KEY_SCHEMA,
    source_file=_STRING,
    risk_label=_INT,
    **dict.fromkeys(SIGNAL_COLUMNS, _DOUBLE),
    risk_prob=_DOUBLE,
    risk_class=_STRING,
)
APPLIED_FILES = _struct(
    camera_id=_STRING,
    video_path=_STRING,
    subject=_STRING,
    saved_at=_TIMESTAMP,
    file_path=_STRING,
)
ACCIDENTS = _struct(
    camera_id=_STRING,
    video_path=_STRING,
    accident_id=_LONG,
    accident_time_sec=_DOUBLE,
    description=_STRING,
    severity=_STRING,
)
CAMERA_STATUS = extend_schema(
    _WINDOW_KEY_SCHEMA,
    window_time=_TIMESTAMP,
    **_MEASURE_TYPES,
    windows=_LONG,
    vehicles=_LONG,
)
RISK_REQUESTS = _struct(
    request_id=_LONG, camera_id=_STRING, video_path=_STRING, target_sec=_DOUBLE
)
FOREST_NODES = _struct(
    node_id=_LONG,
    tree_id=_LONG,
    is_root=BooleanType(),
    feature=_STRING,
    threshold=_DOUBLE,
    left_id=_LONG,
    right_id=_LONG,
    leaf_prob=_DOUBLE,
)

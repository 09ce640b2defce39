import random
from datetime import UTC, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from lanewatch.functions.clock import (
    calendar_day,
    hour_of_day,
    truncate_to_hour,
    is_within_lateness,
    to_event_time,
)
from lanewatch.functions.formatting import format_metric, format_mmss
from lanewatch.functions.risk import classify_risk, predict_label
from lanewatch.functions.traffic import window_start


def apply(spark, column_fn, values, data_type="double"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_risk_class_lower_bounds_are_inclusive(spark):
    classes = apply(spark, classify_risk, [0.399, 0.4, 0.799, 0.8, nan, None])
    assert classes == ["Low", "Medium", "Medium", "High", "Low", None]


def test_probability_of_one_half_predicts_no_accident(spark):
    assert apply(spark, predict_label, [0.5, 0.5001, None]) == [0, 1, None]


def test_window_start_floors_negative_times(spark):
    assert apply(
        spark, lambda time: window_start(time, 60), [-0.1, 0.0, 59.999, 60.0]
    ) == [-60, 0, 0, 60]


def test_format_mmss_does_not_wrap_minutes(spark):
    assert apply(spark, format_mmss, [0, 185, 6000, None], "long") == [
        "00:00",
        "03:05",
        "100:00",
        None,
    ]


@pytest.mark.parametrize("digits", [2, 3, 4])
def test_format_metric_matches_python_formatting(spark, digits):
    rng = random.Random(digits)
    values = [n / (2 * 10**digits) for n in range(-2_000, 20_000)] + [
        rng.uniform(-9, 900) for _ in range(5_000)
    ]
    values += [0.0, -0.0, 1e-300, 123456789.125, 1e12 + 0.375]
    assert apply(spark, lambda value: format_metric(value, digits), values) == [
        f"{v:.{digits}f}" for v in values
    ]


def test_timestamp_parts_use_utc(spark):
    def extract_parts(offset_sec):
        ts = to_event_time(F.lit(datetime(2025, 3, 9, 23, 59, tzinfo=UTC)), offset_sec)
        return F.struct(
            calendar_day(ts).cast("string"),
            hour_of_day(ts),
            F.unix_seconds(truncate_to_hour(ts)),
        )

    assert apply(spark, extract_parts, [59.9, 60.0, inf, nan]) == [
        ("2025-03-09", 23, 1741561200),
        ("2025-03-10", 0, 1741564800),
        (None, None, None),
        (None, None, None),
    ]


def test_allowed_lateness_bounds_are_inclusive(spark):
    started_at = F.lit(datetime(2025, 3, 9, tzinfo=UTC))

    def is_on_time(sent_sec):
        return is_within_lateness(
            to_event_time(started_at, sent_sec),
            to_event_time(started_at, F.lit(8.3)),
            120,
        )

    assert apply(spark, is_on_time, [8.299, 8.3, 128.3, 128.301, None]) == [
        False,
        True,
        True,
        False,
        False,
    ]

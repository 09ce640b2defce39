"""Conversions from video offsets to wall-clock time. Results are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.functions.numeric import ColumnOrName, as_column

_MICROS = 1_000_000
_HOUR_SEC = 3_600
_DAY_SEC = 86_400


def to_event_time(started_at: ColumnOrName, offset_sec: ColumnOrName) -> Column:
    """Add ``offset_sec`` to a video's start time, with microsecond precision. Invalid input or overflow yields null."""
    offset_micros = F.rint(as_column(offset_sec).cast("double") * _MICROS).try_cast(
        "long"
    )
    return F.timestamp_micros(F.try_add(F.unix_micros(started_at), offset_micros))


def is_within_lateness(
    sent_at: ColumnOrName, event_time: Column, lateness_sec: float
) -> Column:
    """Check whether a row was sent 0 to ``lateness_sec`` seconds after its event time. The result is never null."""
    delay_micros = F.try_subtract(F.unix_micros(sent_at), F.unix_micros(event_time))
    return F.coalesce(
        delay_micros.between(0, int(lateness_sec * _MICROS)), F.lit(False)
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _HOUR_SEC) * _HOUR_SEC
    )


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(_DAY_SEC)) / _HOUR_SEC).cast(
        "int"
    )


def calendar_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SEC).cast("int")
    )

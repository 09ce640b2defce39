"""Build training and scoring features from the indicator time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from lanewatch.errors import InputError, require_columns
from lanewatch.functions.numeric import named, nan_to_null
from lanewatch.functions.rolling import delta, rolling_cv, rolling_mean, rolling_std
from lanewatch.functions.traffic import mps_to_kmh
from lanewatch.operators.labels import LEAD_TIME_SEC, label_risky_windows
from lanewatch.operators.ordered import with_previous
from lanewatch.schemas import (
    LABEL_COLUMN,
    MEASURE_COLUMNS,
    RECORDING_KEY,
    SIGNAL_NAMES,
    SIGNAL_COLUMNS,
    WINDOW_KEY,
    WINDOW_START,
)

# Rolling statistics cover the current row and the two preceding rows.
ROLLING_ROWS = 3

# Keys, the label and training metadata are never features, regardless of type.
NON_FEATURE_COLUMNS = (*WINDOW_KEY, LABEL_COLUMN, "is_test", "weight", "fold")


def clean_windows(timeseries: DataFrame) -> DataFrame:
    """Deduplicate by window key and replace NaN measures with null. Roadside units send duplicate rows."""
    measure_columns = [name for name in MEASURE_COLUMNS if name in timeseries.columns]
    deduplicated = timeseries.drop("sent_at").dropDuplicates(list(WINDOW_KEY))
    return deduplicated.withColumns(
        {name: nan_to_null(name) for name in measure_columns}
    )


def with_base_signals(timeseries: DataFrame) -> DataFrame:
    """Add ``flow_t``, ``speed_t`` (km/h) and ``occ_t``. The speed column is chosen from the schema, not per row."""
    require_columns(timeseries, ("flow_count", "occupancy_mean"), "the time series")
    if not {"speed_mean_kmh", "speed_mean_mps"} & set(timeseries.columns):
        raise InputError(
            "The time series has no speed column: it needs speed_mean_kmh or speed_mean_mps"
        )
    speed_kmh = (
        F.col("speed_mean_kmh")
        if "speed_mean_kmh" in timeseries.columns
        else mps_to_kmh("speed_mean_mps")
    )
    return timeseries.withColumns(
        {
            "flow_t": F.col("flow_count").cast("double"),
            "speed_t": speed_kmh,
            "occ_t": F.col("occupancy_mean"),
        }
    )


def with_rolling_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``previous_<n>`` lag structs with each signal's rolling mean, std, CV and delta."""
    lag_columns = [f"previous_{n}" for n in range(1, ROLLING_ROWS)]
    features = {}
    for name, signal in zip(SIGNAL_NAMES, SIGNAL_COLUMNS):
        recent_values = [
            F.col(signal),
            *(F.col(f"{lag_column}.{signal}") for lag_column in lag_columns),
        ]
        mean = rolling_mean(recent_values)
        std = rolling_std(recent_values)
        features |= {
            f"{name}_mean_{ROLLING_ROWS}": mean,
            f"{name}_std_{ROLLING_ROWS}": std,
            f"{name}_cv_{ROLLING_ROWS}": rolling_cv(std, mean),
            f"{name}_delta_1": delta(recent_values),
        }
    return df.withColumns(features).drop(*lag_columns)


def fill_missing(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Fill null and NaN in every numeric column. Do this last: filling earlier would change the statistics."""
    return df.fillna(value)


def with_window_features(
    windows: DataFrame, series: Sequence[str] = RECORDING_KEY
) -> DataFrame:
    """Add signals and rolling features to deduplicated windows. Lags are row-based, so they span gaps in time."""
    lagged = with_previous(
        with_base_signals(windows),
        series,
        WINDOW_START,
        SIGNAL_COLUMNS,
        ROLLING_ROWS - 1,
    )
    return fill_missing(with_rolling_statistics(lagged))


def risk_windows(
    windows: DataFrame, accidents: DataFrame, lead_time_sec: float = LEAD_TIME_SEC
) -> DataFrame:
    """Build training data by adding the risk label and features to deduplicated windows."""
    return with_window_features(label_risky_windows(windows, accidents, lead_time_sec))


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric and boolean column names not in ``NON_FEATURE_COLUMNS``, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
        and field.name not in NON_FEATURE_COLUMNS
    ]


def feature_array(feature_columns: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, replacing null and NaN with 0."""
    zero = F.lit(0.0)
    return F.array(
        *(
            F.nanvl(F.coalesce(named(name).cast("double"), zero), zero)
            for name in feature_columns
        )
    )


def feature_matrix(df: DataFrame) -> DataFrame:
    """Return the key, label and ``features`` array of each labelled window."""
    require_columns(df, (*WINDOW_KEY, LABEL_COLUMN), "the risk windows")
    return df.select(
        *WINDOW_KEY,
        LABEL_COLUMN,
        feature_array(get_feature_columns(df)).alias("features"),
    )


def order_by_time(windows: DataFrame) -> DataFrame:
    """Sort windows by recording and start time."""
    return windows.orderBy(*WINDOW_KEY)


def preview(windows: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` windows, ordered by recording and start time."""
    return order_by_time(windows).limit(num_rows)

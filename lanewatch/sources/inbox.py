"""Parse incoming CSV files, stored as text in an inbox table, into typed records.

Spark's CSV source uses one header for all files and cannot read text from a column, but each incoming file has its
own header. File bodies are therefore split into records and fields with column expressions, and fields are mapped
to columns per file. Nothing is dropped: invalid input is returned with a ``reason``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.numeric import any_of, is_finite
from lanewatch.functions.traffic import KMH_PER_MPS
from lanewatch.schemas import BOX_COLUMNS, MEASURE_COLUMNS, RECORDING_KEY, WINDOW_START

SOURCE_COLUMNS = ("file_path", *RECORDING_KEY)


@dataclass(frozen=True)
class FileLayout:
    """The schema and validation rules for one kind of file."""

    kind: str
    # Column names and their SQL types.
    columns: Mapping[str, str]
    # The header must contain at least one name from each of these groups.
    header_needs: Sequence[Sequence[str]]
    # Fields that must be non-empty in every record.
    filled: Sequence[str]
    # Fallbacks for columns missing from the header, as (source column, multiplier).
    derived: Mapping[str, tuple[str, float]] = field(default_factory=dict)


TRACK_LAYOUT = FileLayout(
    kind="tracks",
    columns={
        "frame_idx": "bigint",
        "time_sec": "double",
        "track_id": "bigint",
        **dict.fromkeys(BOX_COLUMNS, "double"),
        "class_id": "int",
        "confidence": "double",
    },
    header_needs=[
        [name] for name in ("track_id", "frame_idx", "time_sec", *BOX_COLUMNS)
    ],
    filled=("track_id", "frame_idx", "time_sec"),
)
TIMESERIES_LAYOUT = FileLayout(
    kind="timeseries",
    columns={
        "window_start_sec": "bigint",
        "flow_count": "bigint",
        "speed_mean_mps": "double",
        "occupancy_mean": "double",
        "speed_mean_kmh": "double",
    },
    header_needs=[
        ["window_start_sec"],
        ["flow_count"],
        ["occupancy_mean"],
        ["speed_mean_mps", "speed_mean_kmh"],
    ],
    filled=("window_start_sec",),
    derived={"speed_mean_kmh": ("speed_mean_mps", KMH_PER_MPS)},
)
ACCIDENT_LAYOUT = FileLayout(
    kind="accidents",
    columns={
        "accident_id": "bigint",
        "accident_time_sec": "double",
        "description": "string",
        "severity": "string",
    },
    header_needs=[["accident_time_sec"]],
    filled=("accident_time_sec",),
)
LAYOUTS = (TRACK_LAYOUT, TIMESERIES_LAYOUT, ACCIDENT_LAYOUT)

# RFC 4180 with LF or CRLF. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"


def _split_records(body: Column) -> Column:
    text = F.regexp_replace(body, r"\A﻿", "")
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "")


def _split_fields(record: Column) -> Column:
    def unquote(raw_value: Column) -> Column:
        unescaped = F.replace(
            F.substr(raw_value, F.lit(2), F.length(raw_value) - 2),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(
            raw_value.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped
        ).otherwise(raw_value)

    fields = F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
        ),
        unquote,
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def _cast_field(raw_value: Column, sql_type: str) -> Column:
    """Cast a field to ``sql_type``. Numeric fields become null unless they are finite decimals that fit the type."""
    if sql_type == "string":
        return raw_value
    if sql_type == "double":
        double_value = raw_value.try_cast("double")
        return F.when(
            raw_value.rlike(_DECIMAL_PATTERN) & is_finite(double_value), double_value
        )
    decimal_value = raw_value.try_cast("decimal(38, 18)")
    return F.when(
        raw_value.rlike(_INTEGER_PATTERN),
        F.substring_index(raw_value, ".", 1).try_cast(sql_type),
    ).when(
        raw_value.rlike(_DECIMAL_PATTERN) & (decimal_value % 1 == 0),
        decimal_value.try_cast(sql_type),
    )


def _first_matching_reason(checks: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in checks.items())
    )


def parse_files(inbox_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one row per file of the layout's kind (``record_no`` 0), plus one per record of each accepted file.

    For a rejected file or record, ``reason`` gives the cause and ``record`` holds the offending text.
    Materialize or cache the result before deriving several DataFrames from it.
    """
    header = F.col("header")
    position = F.col("position")
    file_checks = {"no header": header.isNull()} | {
        f"header lacks {' or '.join(names)}": ~any_of(
            position[name] > 0 for name in names
        )
        for names in layout.header_needs
    }
    files_df = (
        inbox_df.filter(F.col("kind") == layout.kind)
        .withColumn("records", _split_records(F.col("body")))
        .withColumn("header", _split_fields(F.get("records", 0)))
        .withColumn(
            "position",
            F.struct(
                *(F.array_position(header, name).alias(name) for name in layout.columns)
            ),
        )
        .withColumns(
            {
                "cell_count": F.size(header),
                "refusal": _first_matching_reason(file_checks),
            }
        )
    )

    metadata_columns = (*SOURCE_COLUMNS, "kind", "saved_at")
    records = F.when(F.col("refusal").isNull(), F.col("records")).otherwise(
        F.array(F.get("records", 0))
    )
    fields = {name: F.col(f"{name}_cell") for name in layout.columns}
    records_df = (
        files_df.select(
            *metadata_columns,
            position,
            "cell_count",
            "refusal",
            F.posexplode(records).alias("record_no", "record"),
        )
        .withColumn("cells", _split_fields(F.col("record")))
        .withColumns(
            {
                f"{name}_cell": F.nullif(
                    F.get("cells", (position[name] - 1).cast("int")), F.lit("")
                )
                for name in fields
            }
        )
        .withColumns(
            {
                name: _cast_field(fields[name], sql_type)
                for name, sql_type in layout.columns.items()
            }
        )
    )

    record_checks = (
        {"wrong number of cells": F.size("cells") != F.col("cell_count")}
        | {f"{name} is empty": fields[name].isNull() for name in layout.filled}
        | {
            f"{name} is not a valid number": fields[name].isNotNull()
            & F.col(name).isNull()
            for name in fields
        }
    )
    reason = F.when(F.col("record_no") == 0, F.col("refusal")).otherwise(
        _first_matching_reason(record_checks)
    )
    value_columns = {name: F.col(name) for name in layout.columns} | {
        name: F.when(position[name] > 0, F.col(name))
        .otherwise(F.col(source_column) * factor)
        .alias(name)
        for name, (source_column, factor) in layout.derived.items()
    }
    invalid_record = F.when(F.col("reason").isNotNull(), F.col("record")).alias(
        "record"
    )
    return records_df.withColumn("reason", reason).select(
        *metadata_columns,
        "record_no",
        "reason",
        invalid_record,
        *value_columns.values(),
    )


def parse_all_files(inbox_df: DataFrame) -> DataFrame:
    """Run :func:`parse_files` for every layout and union the results by name. Files of unknown kind are rejected."""
    unknown_kind_df = inbox_df.filter(
        ~F.col("kind").isin(*(layout.kind for layout in LAYOUTS))
    )
    parsed_df = unknown_kind_df.drop("body").withColumns(
        {"record_no": F.lit(0), "reason": F.lit("unknown kind")}
    )
    for layout in LAYOUTS:
        parsed_df = parsed_df.unionByName(
            parse_files(inbox_df, layout), allowMissingColumns=True
        )
    return parsed_df


def get_accepted_records(parsed_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the valid records of the layout's kind, including duplicates."""
    is_accepted = (
        (F.col("kind") == layout.kind)
        & (F.col("record_no") > 0)
        & F.col("reason").isNull()
    )
    return parsed_df.filter(is_accepted).select(*SOURCE_COLUMNS, *layout.columns)


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files and records with their rejection reason and raw text."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *SOURCE_COLUMNS, "kind", "record_no", "reason", "record"
    )


def build_ingest_ledger(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its load status and its accepted and rejected record counts."""
    is_record = F.col("record_no") > 0
    is_invalid = F.col("reason").isNotNull()
    return parsed_df.groupBy("file_path", "kind").agg(
        F.when(F.bool_or(is_invalid & ~is_record), "refused")
        .otherwise("loaded")
        .alias("status"),
        F.count_if(is_record & ~is_invalid).alias("accepted"),
        F.count_if(is_record & is_invalid).alias("rejected"),
    )


def get_loaded_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row per accepted file."""
    return parsed_df.filter((F.col("record_no") == 0) & F.col("reason").isNull())


def get_latest_files(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each recording's latest accepted file, breaking ties by greatest path."""
    latest_path = F.max_by("file_path", F.struct("saved_at", "file_path")).alias(
        "file_path"
    )
    return get_loaded_files(parsed_df).groupBy(*RECORDING_KEY).agg(latest_path)


def deduplicate_file_windows(records_df: DataFrame) -> DataFrame:
    """Deduplicate accepted time series records by file and window, setting ``conflicting`` where values differ."""
    return (
        records_df.distinct()
        .groupBy(*SOURCE_COLUMNS, WINDOW_START)
        .agg(
            *(F.first(name).alias(name) for name in MEASURE_COLUMNS),
            (F.count("*") > 1).alias("conflicting"),
        )
    )

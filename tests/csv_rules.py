"""Reference implementation of the CSV ingestion rules, using Python's ``csv`` module."""

import csv
import io
import math
import re
from decimal import Decimal

from lanewatch.sources.inbox import FileLayout


def _parse_field(raw_value: str, data_type: str):
    if raw_value == "" or data_type == "string":
        return raw_value or None
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", raw_value
    ) or math.isinf(float(raw_value)):
        raise ValueError(raw_value)
    if data_type == "double":
        return float(raw_value)
    number = Decimal(raw_value)
    limit = 2 ** (63 if data_type == "bigint" else 31)
    if number != int(number) or not -limit <= number < limit:
        raise ValueError(raw_value)
    return int(number)


def read_file(body: str, layout: FileLayout) -> tuple[list[tuple], int] | None:
    """Return the valid records and the rejected record count, or None if the header lacks required columns."""
    header, *records = [
        row
        for row in csv.reader(io.StringIO(body.removeprefix("﻿"), newline=""))
        if row
    ] or [[]]
    if not all(set(names) & set(header) for names in layout.header_needs):
        return None
    valid_records = []
    for record in records:
        try:
            raw_values = dict(zip(header, record, strict=True))
            values = {
                name: _parse_field(raw_values.get(name, ""), data_type)
                for name, data_type in layout.columns.items()
            }
        except ValueError:
            continue
        if "speed_mean_kmh" not in header and values.get("speed_mean_mps") is not None:
            values["speed_mean_kmh"] = values["speed_mean_mps"] * 3.6
        if all(values[name] is not None for name in layout.filled):
            valid_records.append(tuple(values.values()))
    return valid_records, len(records) - len(valid_records)


def read_inbox(files: list[dict], layout: FileLayout) -> list[tuple[dict, list[tuple]]]:
    """Return each accepted file matching ``layout.kind`` with its valid records, oldest file first."""
    sorted_files = sorted(files, key=lambda file: (file["saved_at"], file["file_path"]))
    results = [
        (file, read_file(file["body"], layout))
        for file in sorted_files
        if file["kind"] == layout.kind
    ]
    return [(file, result[0]) for file, result in results if result]

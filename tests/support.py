"""Helpers for comparing tables."""

import csv
import io
import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_records(csv_dir: Path) -> list[dict]:
    """Read the records of all CSV files under ``csv_dir``, in file path order."""
    return [
        row
        for file in sorted(csv_dir.rglob("*.csv"))
        for row in csv.DictReader(io.StringIO(file.read_text()))
    ]


def _strip_timezone(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_strip_timezone, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [f"{value:.6f}" for value in row if isinstance(value, float)]


def to_sorted_rows(table) -> list[tuple]:
    """Convert a Spark DataFrame, Arrow table or list of rows to a sorted list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(
        map(
            _strip_timezone, table.to_pylist() if isinstance(table, pa.Table) else table
        ),
        key=_sort_key,
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order. NaN and null are treated as distinct."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"[{_type_name(data_type.value_type)}]"
    if pa.types.is_struct(data_type):
        return str([(field.name, _type_name(field.type)) for field in data_type])
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables are non-empty and have the same column names, types and rows."""
    result = actual.toArrow()
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (result, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"\n     got {actual_schema}\nexpected {expected_schema}"
    assert_same_rows(result, expected)
    assert result.num_rows, "the comparison says nothing without rows"


def brute_force_auc(rows) -> float:
    """Compute ROC AUC as the fraction of positive/negative pairs that ``risk_prob`` ranks correctly (ties count 0.5)."""
    negatives, positives = (
        np.array([row["risk_prob"] for row in rows if row["risk_label"] == label])
        for label in (0, 1)
    )
    return float((np.sign(positives[:, None] - negatives) + 1).mean() / 2)

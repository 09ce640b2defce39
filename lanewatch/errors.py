"""Exceptions and validation helpers for job input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when a job's input data or configuration is invalid."""


class ModelError(InputError):
    """Raised when a forest model's nodes do not form valid trees."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`InputError` if ``df`` lacks any of ``columns``. ``table_name`` is used in the error message."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"Missing column(s) in {table_name}: {', '.join(missing)}")

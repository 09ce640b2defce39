"""Numeric column helpers that treat NaN as missing. Spark itself orders NaN above every number."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since names from input files may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Propagates nulls and supports Parquet predicate pushdown."""
    number = as_column(value)
    return (number > float("-inf")) & (number < float("inf"))


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a value is greater than zero and not NaN."""
    return (as_column(value) > 0) & ~F.isnan(value)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentiles(value: Column, percents: Iterable[int]) -> Column:
    """Aggregate a column into an array of approximate percentiles, using a mergeable sketch of bounded size."""
    return F.percentile_approx(
        value, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))

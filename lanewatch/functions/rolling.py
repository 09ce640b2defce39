"""Rolling statistics over a signal's lag columns, ordered newest first.

A null value occupies a position in the window but is excluded from the statistic.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.functions.numeric import total


def _count_non_null(values: Sequence[Column]) -> Column:
    return total(value.isNotNull().cast("int") for value in values)


def rolling_mean(values: Sequence[Column]) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return F.try_divide(total(map(F.zeroifnull, values)), _count_non_null(values))


def rolling_std(values: Sequence[Column]) -> Column:
    """Return the sample standard deviation, or null if there are fewer than two non-null values.

    Uses pairwise differences so that a constant signal yields exactly 0.
    """
    sum_squared_diffs = total(
        F.zeroifnull(F.pow(a - b, 2)) for a, b in combinations(values, 2)
    )
    count = _count_non_null(values)
    return F.sqrt(F.try_divide(sum_squared_diffs, count * (count - 1)))


def rolling_cv(std: Column, mean: Column) -> Column:
    """Return the coefficient of variation, or null if the mean is 0."""
    return F.try_divide(std, mean)


def delta(values: Sequence[Column]) -> Column:
    """Return the latest value minus the previous one, or null if either is null."""
    return values[0] - values[1]

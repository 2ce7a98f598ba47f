"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(value: Column | str) -> Column:
    """Return the mean of decimals as a double, using an exact sum; ``avg`` keeps only six places."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def mean_excess(value: Column | str, threshold: int) -> Column:
    """Return a decimal with the sign of ``mean(value) - threshold``, for exact boundary checks."""
    return F.sum(value) - F.count(value) * threshold


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true."""
    return F.count_if(condition) / F.count("*")


def null_outside_bounds(col_name: str, bounds: tuple[int, int]) -> Column:
    """Return the column's value if it is within ``bounds`` (inclusive), otherwise null."""
    return F.when(F.col(col_name).between(*bounds), F.col(col_name))


def total_rain() -> Column:
    """Sum precipitation, excluding negative values because they indicate gauge faults."""
    precipitation = F.col("precipitation_mm")
    return F.sum(F.when(precipitation >= 0, precipitation)).cast("decimal(20,2)")

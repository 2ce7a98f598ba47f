"""Exact order statistics computed from value counts.

Sensor values and delays have low cardinality regardless of row count. The counts are partially
aggregated before the shuffle, and the subsequent sort can spill, unlike Spark's exact percentile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(value_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the cumulative ``rank`` and the group ``total`` to rows of ``value`` and ``count``.

    Null values are excluded from both.
    """
    window = Window.partitionBy(*group_cols).orderBy("value")
    non_null_count = F.sum(F.when(F.col("value").isNotNull(), F.col("count")))
    start = Window.unboundedPreceding
    return value_counts.withColumns(
        {
            "rank": non_null_count.over(window.rowsBetween(start, Window.currentRow)),
            "total": non_null_count.over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate for the ``rank``-th smallest value of a group from :func:`with_ranks`."""
    return F.min(F.when(F.col("rank") >= rank, F.col("value")))


def percentile(percent: int) -> Column:
    """Return an aggregate for a group's ``percent``-th percentile, using the nearest-rank method."""
    return F.min(
        F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col("value"))
    )

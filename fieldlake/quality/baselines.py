"""Per-sensor baseline mean and standard deviation, computed by iterative sigma clipping.

The algorithm runs on counts per distinct value, scaled to hundredths. A series' inliers always form
one contiguous range, so each iteration only needs to carry forward that range and three sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.metrics import GRADUAL_METRICS
from fieldlake.operators.joins import join_summary
from fieldlake.operators.records import to_series_points
from fieldlake.schemas import SENSOR_KEY
from fieldlake.sources.folders import ScratchFolder

_SENSOR_COLUMNS = list(SENSOR_KEY)


def compute_clipped_baselines(
    readings: DataFrame, scratch: ScratchFolder, max_sigma: float = 3.5
) -> DataFrame:
    """Return each series' ``kept`` and ``dropped`` counts and its inliers' mean and stddev."""
    value_counts = scratch.save(
        to_series_points(readings, GRADUAL_METRICS)
        .groupBy(*_SENSOR_COLUMNS, "value")
        .count()
        .withColumn("value", (F.col("value") * 100).cast("double"))
    )

    def is_inlier(column: str) -> Column:
        scaled_deviation = F.col("kept") * (F.col(column) - F.col("origin")) - F.col(
            "total"
        )
        return scaled_deviation**2 <= F.col("scatter") * max_sigma**2

    initial_stats = value_counts.groupBy(_SENSOR_COLUMNS).agg(
        F.sum("count").alias("points"), F.round(F.avg("value")).alias("origin")
    )
    has_converged = is_inlier("lowest") & is_inlier("highest")
    iterations = [
        scratch.save(
            _aggregate_sums(join_summary(value_counts, initial_stats, _SENSOR_COLUMNS))
        )
    ]
    while not (unconverged := iterations[-1].filter(~has_converged)).isEmpty():
        inliers = (
            value_counts.join(unconverged, _SENSOR_COLUMNS)
            .filter(F.expr("value BETWEEN lowest AND highest") & is_inlier("value"))
            .withColumn("origin", F.round(_mean()))
        )
        iterations.append(scratch.save(_aggregate_sums(inliers)))
    return _compute_baseline_stats(
        reduce(DataFrame.unionByName, iterations).filter(has_converged)
    )


def _aggregate_sums(value_counts: DataFrame) -> DataFrame:
    """Aggregate each series' value range and the sums used by :func:`_compute_baseline_stats`."""
    count = F.col("count")
    offset = F.col("value") - F.col("origin")
    inlier_count = F.sum(count)
    offset_sum = F.sum(count * offset)
    return value_counts.groupBy(*_SENSOR_COLUMNS, "points", "origin").agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        inlier_count.alias("kept"),
        offset_sum.alias("total"),
        (inlier_count * F.sum(count * offset**2) - offset_sum**2).alias("scatter"),
    )


def _mean() -> Column:
    return F.col("origin") + F.col("total") / F.col("kept")


def _compute_baseline_stats(series_sums: DataFrame) -> DataFrame:
    """Derive statistics from ``total``, the sum of the inliers' offsets from a nearby ``origin``.

    ``scatter`` is the inliers' variance times their squared count. These integer-valued sums let
    the outlier test avoid division and square roots, so a value exactly at the threshold is kept.
    """
    inlier_count = F.col("kept")
    return series_sums.select(
        *_SENSOR_COLUMNS,
        inlier_count,
        (F.col("points") - inlier_count).alias("dropped"),
        (_mean() / 100).alias("mean_value"),
        (F.sqrt("scatter") / inlier_count / 100).alias("stddev_value"),
    )

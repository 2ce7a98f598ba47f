"""Agronomic status labels."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.metrics import (
    CRITICAL_HIGH,
    CRITICAL_LOW,
    METRICS,
    STRESS_METRICS,
    UNKNOWN,
    Metric,
)


def classify_status(metric: Metric, value: Column | None = None) -> Column:
    """Return the status of the band containing ``value``, which defaults to the metric's column."""
    value = F.col(metric.column) if value is None else value
    *bounded_bands, last_band = metric.bands
    status = F.when(value.isNull(), UNKNOWN)
    for band in bounded_bands:
        in_band = value <= band.up_to if band.below is None else value < band.below
        status = status.when(in_band, band.status)
    return status.otherwise(last_band.status)


def is_critical(status: Column) -> Column:
    return status.isin(CRITICAL_LOW, CRITICAL_HIGH)


def is_metric_in(metrics: Iterable[Metric] = METRICS) -> Column:
    """Check whether a long-format reading's measurement type matches one of ``metrics``."""
    return F.col("measurement_type").isin([metric.type for metric in metrics])


def per_metric(
    value_fn: Callable[[Metric], object], metrics: Iterable[Metric] = METRICS
) -> Column:
    """Return ``value_fn(metric)`` for a long-format reading's metric, or null if none matches."""
    return F.coalesce(
        *(
            F.when(F.col("measurement_type") == metric.type, value_fn(metric))
            for metric in metrics
        )
    )


def stress_status() -> Column:
    """Return the status of a long-format air temperature or soil moisture reading."""
    return per_metric(
        lambda metric: classify_status(metric, F.col("value")), STRESS_METRICS
    )


def extreme_value(status: Column, min_value: Column, max_value: Column) -> Column:
    """Return ``min_value`` for a critically low status, otherwise ``max_value``."""
    return F.when(status == CRITICAL_LOW, min_value).otherwise(max_value)

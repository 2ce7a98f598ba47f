"""Pivot long-format readings into records: one row per field and timestamp, one column per metric.

Duplicate measurements resolve to the maximum value. Units are not converted and no plausibility
filter is applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.status import is_metric_in, per_metric, classify_status
from fieldlake.functions.times import LOGGER_STEP, floor_time
from fieldlake.metrics import LABELLED_METRICS, METRIC_COLUMNS, METRICS, Metric
from fieldlake.operators.joins import join_summary
from fieldlake.operators.reshape import unpivot_metrics
from fieldlake.schemas import RECORD_KEY

STATUS_COLUMNS = tuple(metric.status_column for metric in LABELLED_METRICS)
CONDITION_COLUMNS = (
    *RECORD_KEY,
    *METRIC_COLUMNS,
    *STATUS_COLUMNS,
    "reading_count",
    "is_record_complete",
)


def max_per_metric(metrics: Sequence[Metric] = METRICS) -> list[Column]:
    """Return the max aggregates that pivot a group of readings into one column per metric."""
    measurement_type = F.col("measurement_type")
    return [
        F.max(F.when(measurement_type == m.type, F.col("value"))).alias(m.column)
        for m in metrics
    ]


def known_types_bitmask() -> Column:
    """Return an aggregate that sets one bit per known measurement type present in a group."""
    return F.bit_or(
        F.coalesce(per_metric(lambda metric: 1 << METRICS.index(metric)), F.lit(0))
    )


def is_complete(distinct_type_count: Column) -> Column:
    """Check for exactly six distinct measurement types, known or not, regardless of their values."""
    return distinct_type_count == len(METRICS)


def pivot_readings(readings: DataFrame) -> DataFrame:
    """Pivot readings into records with six metric columns, keeping records where all are null."""
    return readings.groupBy(*RECORD_KEY).agg(*max_per_metric())


def filter_non_null_readings(
    readings: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Return the readings with a non-null value for one of ``metrics``."""
    return readings.filter(is_metric_in(metrics) & F.col("value").isNotNull())


def pivot_non_null_readings(readings: DataFrame, *metrics: Metric) -> DataFrame:
    """Pivot only the non-null readings of ``metrics``, so the scan can skip the rest."""
    return (
        filter_non_null_readings(readings, metrics)
        .groupBy(*RECORD_KEY)
        .agg(*max_per_metric(metrics))
    )


def to_series_points(readings: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return one ``value`` per sensor and timestamp.

    Pivoting first packs a record's metrics into a single row.
    """
    return unpivot_metrics(
        pivot_non_null_readings(readings, *metrics), RECORD_KEY, metrics
    )


def pivot_with_completeness(readings: DataFrame) -> DataFrame:
    """Pivot as in :func:`pivot_readings`, adding ``reading_count`` and ``is_record_complete``."""
    return _flag_completeness(_pivot_with_type_bitmask(readings), readings, RECORD_KEY)


def with_statuses(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {m.status_column: classify_status(m) for m in LABELLED_METRICS}
    )


def field_conditions(readings: DataFrame) -> DataFrame:
    """Return every record with its metrics, statuses, reading count and completeness flag."""
    return with_statuses(pivot_with_completeness(readings)).select(*CONDITION_COLUMNS)


def align_to_clock(readings: DataFrame, step: timedelta = LOGGER_STEP) -> DataFrame:
    """Aggregate records by clock-aligned ``slot``, so minor clock skew does not split a record."""
    slot = floor_time(F.col("event_timestamp"), step)
    key_cols = ("field_id", "slot")
    slot_records = (
        _pivot_with_type_bitmask(readings)
        .withColumn("slot", slot)
        .groupBy(*key_cols)
        .agg(
            *(F.max(name).alias(name) for name in METRIC_COLUMNS),
            F.count("*").alias("merged_times"),
            F.bit_or("known_types").alias("known_types"),
        )
    )
    return _flag_completeness(slot_records, readings.withColumn("slot", slot), key_cols)


def filter_affected_rows(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the records or readings in ``df`` whose field and timestamp occur in ``readings``."""
    key_cols = list(RECORD_KEY)
    return join_summary(df, readings.select(key_cols).distinct(), key_cols, "left_semi")


def _pivot_with_type_bitmask(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*RECORD_KEY).agg(
        *max_per_metric(),
        F.count("*").alias("reading_count"),
        known_types_bitmask().alias("known_types"),
    )


def _flag_completeness(
    records: DataFrame, readings: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``is_record_complete`` based on each record's count of distinct measurement types.

    A distinct count would shuffle every reading. Known types are instead tracked in a bitmask, which
    is partially aggregated before the shuffle, and only unknown types need a distinct count.
    """
    unknown_type_counts = (
        readings.filter(~is_metric_in())
        .groupBy(*key_cols)
        .agg(F.count_distinct("measurement_type").alias("other_types"))
    )
    distinct_type_count = F.bit_count("known_types") + F.coalesce(
        "other_types", F.lit(0)
    )
    return (
        records.join(unknown_type_counts, list(key_cols), "left")
        .withColumn("is_record_complete", is_complete(distinct_type_count))
        .drop("known_types", "other_types")
    )

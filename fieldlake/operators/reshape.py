"""Reshape wide data logger exports into RAW's long format and normalize units."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.status import is_metric_in, per_metric
from fieldlake.functions.text import stable_uuid
from fieldlake.metrics import METRICS, Metric
from fieldlake.operators.conform import Clock, apply_defaults
from fieldlake.schemas import RAW, RECORD_KEY

# Conversions keyed by (source unit, standard unit), using exact decimal arithmetic.
UNIT_CONVERSIONS = {
    ("°F", "°C"): lambda value: (value - 32) * 5 / 9,
    ("in", "mm"): lambda value: value * F.lit(Decimal("25.4")),
    ("kW/m²", "W/m²"): lambda value: value * 1000,
}


def unpivot_metrics(
    wide_df: DataFrame, id_columns: Sequence[str], metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Unpivot metric columns into ``measurement_type`` and ``value`` rows.

    Null values are dropped, because they would otherwise count towards record completeness.
    """
    value_columns = [F.col(metric.column).alias(metric.type) for metric in metrics]
    long_df = wide_df.unpivot(
        list(id_columns), value_columns, "measurement_type", "value"
    )
    return long_df.filter(F.col("value").isNotNull())


def with_standard_unit(readings: DataFrame) -> DataFrame:
    return readings.withColumn("unit", per_metric(lambda metric: metric.unit))


def clamp_and_round(wide_df: DataFrame) -> DataFrame:
    """Clamp metrics to their physical bounds, round them, and add a ``clamped_cells`` count."""
    clamped = {metric.column: _clamp_metric(metric) for metric in METRICS}
    clamp_flags = [
        (~value.eqNullSafe(F.col(name))).cast("int") for name, value in clamped.items()
    ]
    rounded = {name: value.cast("decimal(10,2)") for name, value in clamped.items()}
    return wide_df.withColumns({**rounded, "clamped_cells": sum(clamp_flags)})


def _clamp_metric(metric: Metric) -> Column:
    value = F.col(metric.column)
    clamped = F.least(F.greatest(value, F.lit(metric.lowest)), F.lit(metric.highest))
    return F.when(value.isNotNull(), clamped)


def extract_measurements(wide_df: DataFrame) -> DataFrame:
    """Unpivot and round the measurements of rows that have a field id and a timestamp."""
    valid_df = wide_df.filter(
        (F.col("field_id") != "") & F.col("event_timestamp").isNotNull()
    )
    long_df = unpivot_metrics(valid_df, RECORD_KEY)
    return long_df.withColumn("value", F.col("value").cast("decimal(10,2)"))


def build_readings(wide_df: DataFrame, clock: Clock) -> DataFrame:
    """Convert wide rows to deduplicated readings with the full RAW schema.

    Reading ids are deterministic, so RAW rejects an export that is converted twice.
    """
    measurement_type = F.col("measurement_type")
    value = F.col("value")
    readings = with_standard_unit(extract_measurements(wide_df).distinct()).withColumns(
        {
            "reading_id": stable_uuid(*map(F.col, RECORD_KEY), measurement_type, value),
            "source_type": F.lit("sensor"),
            "source_name": F.concat(F.lit("sensor_"), measurement_type),
            "raw_payload": F.to_json(
                F.struct(value, "unit", measurement_type.alias("sensor"))
            ),
        }
    )
    return apply_defaults(readings, RAW, clock)


def normalize_units(readings: DataFrame) -> DataFrame:
    """Convert readings of known types to standard units and report each ``outcome``."""
    converted = with_standard_value(readings.filter(is_metric_in()))
    return converted[
        "reading_id", "measurement_type", "standard_value", "standard_unit", "outcome"
    ]


def with_standard_value(readings: DataFrame) -> DataFrame:
    """Add ``standard_unit``, the converted ``standard_value`` and the conversion ``outcome``."""
    unit = F.col("unit")
    standard_unit = F.col("standard_unit")
    value = F.col("value")
    converted = F.when(unit.isNull() | (unit == standard_unit), value)
    outcome = F.when(unit.isNull(), "assumed").when(unit == standard_unit, "standard")
    for (source_unit, target_unit), convert in UNIT_CONVERSIONS.items():
        units_match = (unit == source_unit) & (standard_unit == target_unit)
        converted = converted.when(units_match, convert(value).cast("decimal(14,2)"))
        outcome = outcome.when(units_match, "converted")
    return readings.withColumn(
        "standard_unit", per_metric(lambda metric: metric.unit)
    ).withColumns(
        {"standard_value": converted, "outcome": outcome.otherwise("unknown_unit")}
    )

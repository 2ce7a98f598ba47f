"""Build the clean layer, which follows TRUSTED's layout but uses only validated readings.

TRUSTED stores values as received. This layer first normalizes measurement types and units, then
writes any reading that is still invalid to a quarantine table with its rejection reason.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.agronomy.phases import with_observed_phase
from fieldlake.functions.status import is_metric_in, per_metric
from fieldlake.metrics import (
    AIR_HUMIDITY,
    AIR_TEMPERATURE,
    METRIC_COLUMNS,
    PLAUSIBLE_CELSIUS,
    PLAUSIBLE_PERCENT,
    PRECIPITATION,
    SOIL_MOISTURE,
    SOIL_TEMPERATURE,
    SOLAR_RADIATION,
    Metric,
)
from fieldlake.operators.records import STATUS_COLUMNS, max_per_metric, with_statuses
from fieldlake.operators.reshape import with_standard_value
from fieldlake.schemas import RAW, RECORD_KEY, TRUSTED, TableSpec, unconstrained_columns
from fieldlake.session import run_concurrently
from fieldlake.sources.tables import Table, Warehouse

# The plausible (min, max) range of each metric, in its standard unit.
Limits = Mapping[Metric, tuple[float, float]]
LIMITS: Limits = {
    AIR_TEMPERATURE: PLAUSIBLE_CELSIUS,
    AIR_HUMIDITY: PLAUSIBLE_PERCENT,
    SOIL_TEMPERATURE: PLAUSIBLE_CELSIUS,
    SOIL_MOISTURE: PLAUSIBLE_PERCENT,
    PRECIPITATION: (0, 200),
    SOLAR_RADIATION: (0, 1500),
}

REJECTION_REASONS = ("unknown_type", "no_value", "unknown_unit", "implausible")

CLEAN = TableSpec(
    name="clean_sensor_readings",
    comment="One row per field and time from its believable readings, with place and growth stage.",
    columns=(
        *map(TRUSTED.column, RECORD_KEY),
        *unconstrained_columns(location_name="string"),
        *map(TRUSTED.column, ("phenological_phase", *METRIC_COLUMNS, *STATUS_COLUMNS)),
        *unconstrained_columns(
            **dict.fromkeys(("accepted", *REJECTION_REASONS), "bigint")
        ),
    ),
    key=RECORD_KEY,
)

QUARANTINE = replace(
    RAW,
    name="quarantined_readings",
    comment="The readings that the clean layer leaves out, unchanged and with the first reason.",
    columns=(*RAW.columns, *unconstrained_columns(reason="string")),
    side_tables=(),
)


def build_clean_layer(
    warehouse: Warehouse,
    registry: DataFrame,
    observations: DataFrame,
    limits: Limits = LIMITS,
) -> Table:
    """Build the clean and quarantine tables from all of RAW, and return the clean table.

    A rerun overwrites only the partitions it has rows for. After widening ``limits``, drop the
    quarantine table first, or hours that no longer have rejected readings will keep stale rows.
    """
    validated_df = _validate_readings(warehouse.raw.read(), limits)
    reason = F.col("reason")
    records = validated_df.groupBy(*RECORD_KEY).agg(
        *max_per_metric(),
        F.count_if(reason.isNull()).alias("accepted"),
        *(F.count_if(reason == name).alias(name) for name in REJECTION_REASONS),
    )
    enriched_df = with_observed_phase(records, observations).join(
        registry, "field_id", "left"
    )
    clean_df = with_statuses(enriched_df).select(
        *(F.col(c.name).cast(c.type) for c in CLEAN.columns)
    )
    rejected_df = validated_df.filter(reason.isNotNull()).select("reading.*", reason)

    clean = warehouse.table(CLEAN)
    quarantine = warehouse.table(QUARANTINE)
    writes = partial(clean.replace_slices, clean_df), partial(
        quarantine.replace_slices, rejected_df
    )
    run_concurrently(warehouse.spark, *writes)
    return clean


def _validate_readings(readings: DataFrame, limits: Limits) -> DataFrame:
    """Normalize measurement types and set either a rejection ``reason`` or the converted ``value``.

    The original row is preserved in the ``reading`` struct.
    """
    normalized_type = F.lower(F.trim("measurement_type"))
    standard_value = F.col("standard_value")
    rejection_conditions = (
        ~is_metric_in(),
        F.col("value").isNull(),
        standard_value.isNull(),
        ~per_metric(lambda metric: standard_value.between(*limits[metric])),
    )
    normalized_df = readings.withColumns(
        {"reading": F.struct(*RAW.names), "measurement_type": normalized_type}
    )
    return (
        with_standard_value(normalized_df)
        .withColumn(
            "reason", F.coalesce(*map(F.when, rejection_conditions, REJECTION_REASONS))
        )
        .withColumn("value", F.when(F.col("reason").isNull(), standard_value))
    )

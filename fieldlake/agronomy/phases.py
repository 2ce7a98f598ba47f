"""Growth stages reported by scouts during field visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.aggregates import total_rain
from fieldlake.functions.status import classify_status
from fieldlake.metrics import (
    AIR_TEMPERATURE,
    CRITICAL_HIGH,
    CRITICAL_LOW,
    DEFAULT_PHASE,
    SOIL_MOISTURE,
)
from fieldlake.operators.joins import as_of_join
from fieldlake.operators.records import pivot_readings


def deduplicate_visits(observations: DataFrame) -> DataFrame:
    """Return the most recently recorded observation per field and visit as a ``fact`` struct."""
    phase = F.lower(F.trim("phenological_phase"))
    return (
        observations.filter(phase != "")
        .groupBy("field_id", F.col("observed_at").alias("event_timestamp"))
        .agg(
            F.max(
                F.struct("recorded_at", "observation_id", phase.alias("phase"))
            ).alias("fact")
        )
    )


def with_observed_phase(records: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the field's phase as of each record, or the default phase, and the observation id."""
    return as_of_join(
        records, deduplicate_visits(observations), ["field_id"], "event_timestamp"
    ).select(
        *records.columns,
        F.coalesce("fact.phase", F.lit(DEFAULT_PHASE)).alias("phenological_phase"),
        "fact.observation_id",
    )


def phase_summary(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Summarise heat, drought and rainfall per field and growth stage."""
    return (
        with_observed_phase(pivot_readings(readings), observations)
        .groupBy("field_id", "phenological_phase")
        .agg(
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            F.count("*").alias("records"),
            F.count_if(classify_status(AIR_TEMPERATURE) == CRITICAL_HIGH).alias(
                "heat_records"
            ),
            F.count_if(classify_status(SOIL_MOISTURE) == CRITICAL_LOW).alias(
                "drought_records"
            ),
            total_rain().alias("rain_mm"),
        )
    )

"""Checks for data entry errors in field IDs and observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.agronomy.phases import deduplicate_visits
from fieldlake.metrics import PHASES
from fieldlake.operators.series import with_neighbours


def unregistered_fields(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Find field IDs with readings but no registry row, which location-based reports exclude.

    ``probable_field_id`` is set if exactly one registered ID matches, ignoring case and surrounding
    spaces.
    """
    normalised_id = F.lower(F.trim("field_id")).alias("spelling")
    id_lookup = registry.groupBy(normalised_id).agg(
        F.when(F.count("*") == 1, F.max("field_id")).alias("probable_field_id")
    )
    return (
        readings.groupBy("field_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
        .join(registry, "field_id", "left_anti")
        .select("*", normalised_id)
        .join(id_lookup, "spelling", "left")
        .drop("spelling")
    )


def phase_regressions(observations: DataFrame) -> DataFrame:
    """Find invalid transitions where a visit has an earlier phase than the field's previous visit."""
    phase_index, previous_phase_index = (
        F.array_position(F.lit(list(PHASES)), F.col(phase_column))
        for phase_column in ("fact.phase", "previous.fact.phase")
    )
    regressions = with_neighbours(
        deduplicate_visits(observations),
        ["field_id"],
        ["event_timestamp", "fact"],
        {"previous": -1},
        keep=phase_index.between(1, previous_phase_index - 1),
    )
    return regressions.select(
        "field_id",
        "fact.observation_id",
        F.col("event_timestamp").alias("observed_at"),
        F.col("fact.phase").alias("phenological_phase"),
        F.col("previous.event_timestamp").alias("previous_observed_at"),
        F.col("previous.fact.phase").alias("previous_phase"),
    )

"""Resample irregular readings onto regular time grids."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.times import (
    LOGGER_STEP,
    MICROSECOND,
    ceil_time,
    interval_to_seconds,
    count_whole_steps,
)
from fieldlake.metrics import STRESS_METRICS, Metric
from fieldlake.operators.joins import join_summary
from fieldlake.operators.records import to_series_points
from fieldlake.operators.series import explode_steps, with_neighbours
from fieldlake.schemas import RECORD_KEY, SENSOR_KEY


def time_grid(readings: DataFrame, step: timedelta = LOGGER_STEP) -> DataFrame:
    """Count readings per field and time slot, including empty slots.

    Each field's grid spans its first to last reading and is aligned to the first, not the clock.
    """
    event_time = F.col("event_timestamp")
    first_time = F.col("first")
    reading_counts = readings.groupBy(*RECORD_KEY).count()
    time_ranges = readings.groupBy("field_id").agg(
        F.min(event_time).alias("first"), F.max(event_time).alias("last")
    )
    observed_slots = join_summary(reading_counts, time_ranges, "field_id").select(
        "field_id",
        (
            first_time + F.lit(step) * count_whole_steps(event_time - first_time, step)
        ).alias("slot"),
        "count",
    )
    expected_slots = explode_steps(
        time_ranges,
        "slot",
        first_time,
        count_whole_steps(F.col("last") - first_time, step) + 1,
        step,
    ).select("field_id", "slot", F.lit(0).alias("count"))
    return (
        observed_slots.unionByName(expected_slots)
        .groupBy("field_id", "slot")
        .agg(F.sum("count").alias("reading_count"))
        .withColumn("observed", F.col("reading_count") > 0)
    )


def interpolate_gaps(
    readings: DataFrame,
    metrics: Sequence[Metric] = STRESS_METRICS,
    step: timedelta = LOGGER_STEP,
    max_gap: timedelta = timedelta(minutes=90),
) -> DataFrame:
    """Resample each series to a clock-aligned grid, linearly interpolating gaps up to ``max_gap``.

    ``origin`` indicates whether a slot's value is observed, interpolated or missing.
    """
    event_time = F.col("event_timestamp")
    value = F.col("value")
    slot = F.col("slot")
    next_time = F.col("next.event_timestamp")
    next_value = F.col("next.value")
    points = with_neighbours(
        to_series_points(readings, metrics),
        SENSOR_KEY,
        ["event_timestamp", "value"],
        {"next": 1},
    ).withColumn("first_mark", ceil_time(event_time, step))

    # Each point generates the slots from its timestamp (inclusive) to the next point (exclusive).
    end_time = F.coalesce(next_time - F.lit(MICROSECOND), event_time)
    slot_count = count_whole_steps(end_time - F.col("first_mark"), step) + 1
    gap = next_time - event_time
    first_slot_offset = F.col("first_mark") - event_time
    slope = (next_value - value).cast("double") / interval_to_seconds(gap)
    segments = points.withColumns(
        {
            "value": value.cast("double"),
            "lead_in": interval_to_seconds(first_slot_offset),
            "per_second": F.when(gap <= F.lit(max_gap), slope),
        }
    )

    elapsed_seconds = F.col("lead_in") + F.col("step_index") * step.total_seconds()
    is_observed = elapsed_seconds == 0
    interpolated = value + F.col("per_second") * elapsed_seconds
    origin = F.when(is_observed, "observed").when(interpolated.isNull(), "missing")
    return explode_steps(
        segments, "slot", F.col("first_mark"), slot_count, step
    ).select(
        *SENSOR_KEY,
        slot,
        F.when(is_observed, value).otherwise(interpolated).alias("value"),
        origin.otherwise("interpolated").alias("origin"),
    )

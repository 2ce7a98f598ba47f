"""Heat, cold, drought and waterlogging indicators from air temperature and soil moisture bands."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.status import (
    extreme_value,
    is_critical,
    classify_status,
    stress_status,
)
from fieldlake.functions.times import (
    HOUR,
    LOGGER_STEP,
    MINUTE,
    event_date,
    interval_to_seconds,
)
from fieldlake.metrics import STRESS_METRICS
from fieldlake.operators.records import pivot_readings, to_series_points
from fieldlake.operators.series import find_runs, with_neighbours
from fieldlake.schemas import FIELD_DAY_KEY, RECORD_KEY, SENSOR_KEY


def get_latest_status(
    readings: DataFrame, stale_after: timedelta = 3 * HOUR
) -> DataFrame:
    """Return each field's latest air temperature and soil moisture, with a staleness flag."""
    event_time = F.col("event_timestamp")
    aggregates = [F.max(event_time).alias("last_event")]
    columns = ["field_id", "last_event"]
    for metric in STRESS_METRICS:
        measured_at = F.when(F.col(metric.column).isNotNull(), event_time)
        aggregates += [
            F.max_by(metric.column, measured_at).alias(metric.column),
            F.max(measured_at).alias(f"{metric.type}_at"),
        ]
        status = classify_status(metric).alias(metric.status_column)
        columns += [metric.column, f"{metric.type}_at", status]
    last_event_age = readings.agg(F.max(event_time)).scalar() - F.col("last_event")
    latest_per_field = pivot_readings(readings).groupBy("field_id").agg(*aggregates)
    return latest_per_field.select(
        *columns, (last_event_age > F.lit(stale_after)).alias("stale")
    )


def time_in_status(readings: DataFrame) -> DataFrame:
    """Compute the minutes spent in each status band per field and day.

    A status applies until the next record, up to one hour. The last record covers one logger step.
    """
    event_time = F.col("event_timestamp")
    next_time = F.col("next.event_timestamp")
    metric_types = [metric.type for metric in STRESS_METRICS]
    statuses = pivot_readings(readings).select(
        *RECORD_KEY,
        *(classify_status(metric).alias(metric.type) for metric in STRESS_METRICS),
    )
    duration = F.when(next_time.isNull(), F.lit(LOGGER_STEP)).otherwise(
        F.least(next_time - event_time, F.lit(HOUR))
    )
    record_date = event_time.cast("date")
    before_midnight = F.least(
        duration, (record_date + 1).cast("timestamp_ntz") - event_time
    )
    daily_spans = F.array(
        F.struct(record_date.alias("event_date"), before_midnight.alias("span")),
        F.struct(
            (record_date + 1).alias("event_date"),
            (duration - before_midnight).alias("span"),
        ),
    )
    return (
        with_neighbours(statuses, ["field_id"], ["event_timestamp"], {"next": 1})
        .select("field_id", *metric_types, F.inline(daily_spans))
        .filter(F.col("span") > F.lit(timedelta(0)))
        .unpivot([*FIELD_DAY_KEY, "span"], metric_types, "measurement_type", "status")
        .groupBy(*FIELD_DAY_KEY, "measurement_type", "status")
        .agg((interval_to_seconds(F.sum("span")) / 60).alias("minutes"))
    )


def critical_spells(readings: DataFrame, max_gap: timedelta = 90 * MINUTE) -> DataFrame:
    """Detect runs of consecutive points in the same critical band, at most ``max_gap`` apart."""
    value, status = F.col("value"), F.col("status")
    points = to_series_points(readings, STRESS_METRICS).withColumns(
        {
            "status": stress_status(),
            "points": F.lit(1),
            "lowest": value,
            "highest": value,
        }
    )
    aggregates = {"points": F.sum, "lowest": F.min, "highest": F.max}
    spells = find_runs(
        points, SENSOR_KEY, "status", aggregates, max_gap, keep=is_critical(status)
    )
    extreme = extreme_value(status, F.col("lowest"), F.col("highest")).alias(
        "extreme_value"
    )
    return spells.select(
        *SENSOR_KEY, "started_at", "ended_at", status, "points", extreme
    )


def most_stressed_fields(
    readings: DataFrame, registry: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` fields by fraction of critical records, per location and day."""
    any_critical = F.greatest(
        *(is_critical(classify_status(metric)) for metric in STRESS_METRICS)
    )
    critical_count = F.col("critical_records")
    rank_window = Window.partitionBy("location_name", "event_date").orderBy(
        (critical_count / F.col("records")).desc(), critical_count.desc(), "field_id"
    )
    return (
        pivot_readings(readings)
        .groupBy("field_id", event_date())
        .agg(
            F.count("*").alias("records"),
            F.count_if(any_critical).alias("critical_records"),
        )
        .filter(critical_count > 0)
        .join(registry.filter(F.col("location_name").isNotNull()), "field_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "location_name",
            "event_date",
            "place",
            "field_id",
            "records",
            critical_count,
        )
    )

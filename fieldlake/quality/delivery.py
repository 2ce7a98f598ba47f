"""Feed completeness and latency checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.times import (
    FORECAST_STEP,
    MINUTE,
    SECOND,
    event_date,
    floor_time,
    count_whole_steps,
)
from fieldlake.operators.forecasts import parse_responses, is_accepted
from fieldlake.operators.quantiles import percentile, with_ranks
from fieldlake.operators.records import filter_non_null_readings
from fieldlake.operators.series import explode_steps, find_bursts
from fieldlake.schemas import FIELD_DAY_KEY, SENSOR_KEY


def sensor_outages(
    readings: DataFrame, gap_threshold: timedelta = 90 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` in each sensor's values, including ongoing outages."""
    sensor_window = Window.partitionBy(*SENSOR_KEY).orderBy("period")
    latest_event = readings.agg(F.max("event_timestamp")).scalar()
    gap = F.coalesce("next_seen", latest_event) - F.col("last_seen")
    return (
        find_bursts(filter_non_null_readings(readings), SENSOR_KEY, gap_threshold, {})
        .select(
            *SENSOR_KEY,
            F.col("ended_at").alias("last_seen"),
            F.lead("started_at").over(sensor_window).alias("next_seen"),
        )
        .filter(gap > F.lit(gap_threshold))
        .withColumn("silent_minutes", count_whole_steps(gap, MINUTE))
    )


def ingestion_lag(
    readings: DataFrame, late_threshold: timedelta = 2 * FORECAST_STEP
) -> DataFrame:
    """Summarise the lag from event time to ingestion time, in seconds, per field and day."""
    lag = F.col("value")

    def count_readings_if(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    lag_seconds = count_whole_steps(
        F.col("ingestion_timestamp") - F.col("event_timestamp"), SECOND
    )
    lag_counts = readings.groupBy(
        "field_id", event_date(), lag_seconds.alias("value")
    ).count()
    return (
        with_ranks(lag_counts, FIELD_DAY_KEY)
        .groupBy(*FIELD_DAY_KEY)
        .agg(
            F.sum("count").alias("readings"),
            count_readings_if(lag.isNull()).alias("unstamped"),
            count_readings_if(lag < 0).alias("early"),
            count_readings_if(lag > late_threshold // SECOND).alias("late"),
            percentile(50).alias("median_lag_s"),
            percentile(95).alias("p95_lag_s"),
            F.max(lag).alias("max_lag_s"),
        )
    )


def missed_forecast_runs(responses: DataFrame) -> DataFrame:
    """Find runs between a location's first and last fetch that produced no usable forecast."""
    run_start = F.col("fetched_in")
    runs = (
        parse_responses(responses.filter(F.col("location_name").isNotNull()))
        .withColumn("fetched_in", floor_time(F.col("fetched_at"), FORECAST_STEP))
        .groupBy("location_name", run_start)
        .agg(
            F.count_distinct("response_id").alias("fetches"),
            F.max(F.when(is_accepted(), F.size("elements"))).alias("most_elements"),
        )
        .withColumn(
            "next_run",
            F.lead(run_start).over(
                Window.partitionBy("location_name").orderBy(run_start)
            ),
        )
    )
    # Fill gaps by expanding each fetched run into itself and the unfetched runs that follow it.
    steps_to_next_run = F.coalesce(
        count_whole_steps(F.col("next_run") - run_start, FORECAST_STEP), F.lit(1)
    )
    was_fetched = F.col("run_at") == run_start
    max_elements = F.col("most_elements")
    reason = (
        F.when(~was_fetched, "not_fetched")
        .when(max_elements.isNull(), "refused")
        .when(max_elements == 0, "empty")
    )
    return (
        explode_steps(runs, "run_at", run_start, steps_to_next_run, FORECAST_STEP)
        .select(
            "location_name",
            "run_at",
            F.when(was_fetched, F.col("fetches")).otherwise(0).alias("responses"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )

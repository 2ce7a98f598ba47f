"""Analyses that require the full forecast history rather than only the latest version."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.times import (
    DAY,
    FORECAST_STEP,
    MICROSECOND,
    floor_time,
    utc_offset,
    count_whole_steps,
)
from fieldlake.metrics import AIR_TEMPERATURE, PLAUSIBLE_CELSIUS, PRECIPITATION
from fieldlake.operators.records import pivot_readings, pivot_non_null_readings
from fieldlake.operators.series import slice_number, with_neighbours
from fieldlake.schemas import FORECAST_KEY, RECORD_KEY
from fieldlake.weather.comparison import LOCATION_WINDOW_KEYS, aggregate_by_window


def forecast_revisions(history: DataFrame) -> DataFrame:
    """Summarise forecast changes between fetches for each location and forecast timestamp."""
    order_cols = ("fetched_at", "response_id")
    versions = with_neighbours(
        history,
        FORECAST_KEY,
        ["temperature_c", "rain_mm_3h"],
        {"previous": -1},
        order_cols,
    )
    version = F.struct(*order_cols, "temperature_c")
    rain_flag_changed = (F.col("rain_mm_3h") > 0) != (F.col("previous.rain_mm_3h") > 0)
    return versions.groupBy(*FORECAST_KEY).agg(
        F.count("*").alias("versions"),
        F.min(version)["temperature_c"].alias("first_temperature_c"),
        F.max(version)["temperature_c"].alias("last_temperature_c"),
        F.max(F.abs(F.col("temperature_c") - F.col("previous.temperature_c"))).alias(
            "largest_step_c"
        ),
        F.count_if(rain_flag_changed).alias("rain_flips"),
    )


def compute_error_by_lead_time(
    readings: DataFrame, registry: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute temperature forecast bias, MAE and RMSE by location and lead time in days.

    The metrics cover all matching pairs of forecasts and field measurements without materialising
    them. Both inputs are unioned and sorted by temperature, and each forecast's errors are derived
    from the cumulative sums of the measurements below and above it.
    """
    temp_col = AIR_TEMPERATURE.column
    mean_temp = F.col(f"{AIR_TEMPERATURE.column}.mean")
    records = pivot_non_null_readings(readings, AIR_TEMPERATURE).filter(
        F.col(temp_col).between(*PLAUSIBLE_CELSIUS)
    )
    # Forecasts have two decimal places, so measurements in the same 0.01 bucket need no sorting.
    measurements = (
        aggregate_by_window(
            records, registry.filter(F.col("location_name").isNotNull()), [temp_col]
        )
        .groupBy(*LOCATION_WINDOW_KEYS, F.ceil(mean_temp * 100).alias("hundredths"))
        .agg(
            F.count("*").alias("fields"),
            F.sum(mean_temp).alias("total"),
            F.sum(mean_temp * mean_temp).alias("squares"),
        )
    )
    lead_days = count_whole_steps(
        F.col("forecast_timestamp") - F.col("fetched_at"), DAY
    ).cast("int")
    forecasts = (
        history.filter((lead_days >= 0) & F.col("temperature_c").isNotNull())
        .groupBy(
            "location_name",
            F.col("forecast_timestamp").alias("window_start"),
            (F.col("temperature_c") * 100).cast("bigint").alias("hundredths"),
            lead_days.alias("lead_days"),
        )
        .agg(F.count("*").alias("copies"))
    )

    cumulative_window = Window.partitionBy(LOCATION_WINDOW_KEYS).orderBy("hundredths")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_sums = measurements.unionByName(
        forecasts, allowMissingColumns=True
    ).withColumns(
        {
            "fields_below": F.coalesce(
                F.sum("fields").over(cumulative_window), F.lit(0)
            ),
            "total_below": F.coalesce(
                F.sum("total").over(cumulative_window), F.lit(0.0)
            ),
            **{
                name: F.sum(name).over(full_window)
                for name in ("fields", "total", "squares")
            },
        }
    )
    forecast_temp = F.col("hundredths") / 100
    field_count = F.col("fields")
    temp_sum = F.col("total")
    error_sum = forecast_temp * field_count - temp_sum
    positive_error_sum = forecast_temp * F.col("fields_below") - F.col("total_below")
    squared_deviation_sum = F.greatest(
        F.col("squares") - temp_sum * temp_sum / field_count, F.lit(0.0)
    )
    forecast_count = F.col("copies")
    pair_count = F.sum(forecast_count * field_count)
    return (
        with_sums.dropna(subset=["copies", "fields"])
        .groupBy("location_name", "lead_days")
        .agg(
            pair_count.alias("pairs"),
            (F.sum(forecast_count * error_sum) / pair_count).alias("bias_c"),
            (
                F.sum(forecast_count * (2 * positive_error_sum - error_sum))
                / pair_count
            ).alias("mae_c"),
            F.sqrt(
                F.sum(
                    forecast_count
                    * (error_sum * error_sum / field_count + squared_deviation_sum)
                )
                / pair_count
            ).alias("rmse_c"),
        )
    )


def join_forecast_as_of(
    readings: DataFrame,
    registry: DataFrame,
    history: DataFrame,
    min_lead_time: timedelta = DAY,
) -> DataFrame:
    """Join each record to its latest forecast fetched at least ``min_lead_time`` earlier.

    Uses a regular equi-join on location and time slice, so Spark can split the work for a
    location of any size.
    """
    fields = registry.dropna(subset=["location_name", "utc_offset_minutes"])
    event_time_utc = F.col("event_timestamp") - utc_offset()
    # Records without a location or UTC offset never match, so hash their join key to avoid skew.
    slice_key = F.coalesce(
        slice_number(readings.sparkSession, event_time_utc), F.xxhash64(*RECORD_KEY)
    )
    records = pivot_readings(readings).join(fields, "field_id", "left")
    join_condition = (
        (F.col("location_name") == F.col("place"))
        & (slice_key == F.col("slice"))
        & (event_time_utc >= F.col("valid_from"))
        & (event_time_utc < F.col("valid_until"))
    )
    return records.join(
        _build_validity_intervals(history, min_lead_time), join_condition, "left"
    ).select(
        *RECORD_KEY,
        AIR_TEMPERATURE.column,
        PRECIPITATION.column,
        "version.response_id",
        "version.temperature_c",
        "version.rain_mm_3h",
    )


def _build_validity_intervals(
    history: DataFrame, min_lead_time: timedelta
) -> DataFrame:
    """Return the interval in which each ``version`` is the latest, with one row per ``slice``.

    Intervals are clipped to the forecast window. Of the versions already available at the start
    of the window, only the latest is kept.
    """
    spark = history.sparkSession
    start = F.col("forecast_timestamp")
    end = start + F.lit(FORECAST_STEP)
    available_at = F.col("fetched_at") + F.lit(min_lead_time)
    version = F.struct("fetched_at", "response_id", "temperature_c", "rain_mm_3h")
    version_window = Window.partitionBy("place", start).orderBy("valid_from")
    inclusive_bounds = F.col("valid_from"), F.col("valid_until") - F.lit(MICROSECOND)
    return (
        history.filter(
            (start == floor_time(start, FORECAST_STEP)) & (available_at < end)
        )
        .withColumnRenamed("location_name", "place")
        .groupBy("place", start, F.greatest(available_at, start).alias("valid_from"))
        .agg(F.max(version).alias("version"))
        .withColumn(
            "valid_until", F.coalesce(F.lead("valid_from").over(version_window), end)
        )
        .withColumn(
            "slice",
            F.explode(
                F.sequence(*(slice_number(spark, bound) for bound in inclusive_bounds))
            ),
        )
    )

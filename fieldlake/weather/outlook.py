"""Per-field summaries that combine sensor readings with the weather forecast."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.aggregates import total_rain
from fieldlake.functions.status import is_critical, classify_status
from fieldlake.functions.times import event_date, in_period, utc_offset
from fieldlake.metrics import AIR_TEMPERATURE, SOIL_MOISTURE, STRESS_METRICS
from fieldlake.operators.joins import join_summary
from fieldlake.operators.records import filter_non_null_readings

HEAT_THRESHOLD_C = 30


def field_outlook(
    readings: DataFrame,
    registry: DataFrame,
    forecast: DataFrame,
    start: datetime | str,
    end: datetime | str,
) -> DataFrame:
    """Return each registered field's latest soil moisture and the period's rain and heat forecast."""
    forecast_time, rain, temperature = map(
        F.col, ("forecast_timestamp", "rain_mm_3h", "temperature_c")
    )
    latest_moisture = (
        filter_non_null_readings(readings, [SOIL_MOISTURE])
        .groupBy("field_id")
        .agg(
            F.max(F.struct("event_timestamp", "value"))["value"].alias(
                SOIL_MOISTURE.column
            )
        )
    )
    aggregations = {
        "forecast_steps": F.count("*"),
        "hot_steps": F.count_if(temperature > HEAT_THRESHOLD_C),
        "rain_mm": F.sum(rain).cast("decimal(20,2)"),
        "max_temperature_c": F.max(temperature),
        "first_rain_at": F.min(F.when(rain > 0, forecast_time)),
    }
    forecast_summary = (
        forecast.filter(in_period(forecast_time, start, end))
        .groupBy("location_name")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    fields = registry.join(latest_moisture, "field_id", "left")
    status = classify_status(SOIL_MOISTURE).alias(SOIL_MOISTURE.status_column)
    return (
        join_summary(fields, forecast_summary, "location_name", "left")
        .select("field_id", SOIL_MOISTURE.column, status, *aggregations)
        .fillna({"forecast_steps": 0, "hot_steps": 0})
    )


def build_daily_conditions(
    trusted: DataFrame, forecast: DataFrame, registry: DataFrame
) -> DataFrame:
    """Aggregate TRUSTED by field and day, and join the forecast for the same local date.

    The forecast is aggregated once per location and UTC offset, however many fields share them.
    """
    any_critical = F.greatest(
        *(is_critical(F.col(m.status_column)) for m in STRESS_METRICS)
    )
    daily_measurements = trusted.groupBy("field_id", event_date()).agg(
        F.count("*").alias("records"),
        F.count_if("is_record_complete").alias("complete_records"),
        F.count_if(any_critical).alias("critical_records"),
        F.max(AIR_TEMPERATURE.column).alias("max_air_temperature_c"),
        total_rain().alias("rain_mm"),
    )
    location_keys = ["location_name", "utc_offset_minutes"]
    local_date = (F.col("forecast_timestamp") + utc_offset()).cast("date")
    daily_forecast = (
        forecast.join(
            registry.select(location_keys).dropna().distinct(), "location_name"
        )
        .groupBy(*location_keys, local_date.alias("event_date"))
        .agg(
            F.max("temperature_c").alias("forecast_max_temperature_c"),
            F.sum("rain_mm_3h").cast("decimal(20,2)").alias("forecast_rain_mm"),
        )
    )
    with_location = daily_measurements.join(
        registry.select("field_id", *location_keys), "field_id", "left"
    )
    return join_summary(
        with_location, daily_forecast, [*location_keys, "event_date"], "left"
    ).select(
        *daily_measurements.columns, "forecast_max_temperature_c", "forecast_rain_mm"
    )

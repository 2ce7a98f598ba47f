"""Indicators per field and day.

Records are aggregated by hour or day before any per-field window runs, so window partition size is
bounded by the date range even for heavily skewed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.aggregates import mean, mean_excess, fraction_where, total_rain
from fieldlake.functions.status import classify_status
from fieldlake.functions.times import HOUR, event_date, step_number
from fieldlake.metrics import (
    AIR_HUMIDITY,
    AIR_TEMPERATURE,
    IDEAL,
    PLAUSIBLE_CELSIUS,
    PLAUSIBLE_PERCENT,
    SOIL_MOISTURE,
    SOIL_TEMPERATURE,
    SOLAR_RADIATION,
    Metric,
)
from fieldlake.operators.records import pivot_with_completeness, pivot_non_null_readings
from fieldlake.schemas import FIELD_DAY_KEY

# Air temperature range for soybean development, in degrees Celsius.
GDD_BASE_C = 10
GDD_UPPER_LIMIT_C = 30

# Minimum hourly humidity (percent) and temperature range (Celsius) that favour leaf disease.
DISEASE_HUMIDITY_PCT = 90
DISEASE_RANGE_C = (15, 28)


def compute_daily_kpis(readings: DataFrame) -> DataFrame:
    """Compute dashboard KPIs per field and day, weighting all records equally."""

    def mean_agg(metric: Metric) -> Column:
        return mean(metric.column).alias(f"mean_{metric.column}")

    def min_mean_max_aggs(metric: Metric) -> list[Column]:
        name = metric.column
        return [
            F.min(name).alias(f"min_{name}"),
            mean_agg(metric),
            F.max(name).alias(f"max_{name}"),
        ]

    return (
        pivot_with_completeness(readings)
        .groupBy("field_id", event_date())
        .agg(
            F.count("*").alias("records"),
            fraction_where(F.col("is_record_complete")).alias("complete_share"),
            fraction_where(classify_status(AIR_TEMPERATURE) == IDEAL).alias(
                "ideal_air_share"
            ),
            fraction_where(classify_status(SOIL_MOISTURE) == IDEAL).alias(
                "ideal_soil_share"
            ),
            *min_mean_max_aggs(AIR_TEMPERATURE),
            mean_agg(AIR_HUMIDITY),
            mean_agg(SOIL_TEMPERATURE),
            *min_mean_max_aggs(SOIL_MOISTURE),
            mean_agg(SOLAR_RADIATION),
            total_rain().alias("rain_mm"),
        )
    )


def compute_growing_degree_days(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute daily and cumulative GDD since sowing (McMaster and Wilhelm, 1997, method 2)."""

    def clamp_temperature(name: str) -> Column:
        return F.least(F.greatest(name, F.lit(GDD_BASE_C)), F.lit(GDD_UPPER_LIMIT_C))

    gdd = (
        (clamp_temperature("min_c") + clamp_temperature("max_c")) / 2 - GDD_BASE_C
    ).cast("decimal(6,3)")
    cumulative_window = Window.partitionBy("field_id").orderBy("event_date")
    air_temp = F.col(AIR_TEMPERATURE.column)
    sown_on = F.col("sown_on")
    return (
        pivot_non_null_readings(readings, AIR_TEMPERATURE)
        .groupBy("field_id", event_date())
        .agg(F.min(air_temp).alias("min_c"), F.max(air_temp).alias("max_c"))
        .join(registry, "field_id", "left")
        .filter(sown_on.isNull() | (F.col("event_date") >= sown_on))
        .select(*FIELD_DAY_KEY, "min_c", "max_c", gdd.alias("gdd"))
        .withColumn("cumulative_gdd", F.sum("gdd").over(cumulative_window))
    )


def compute_vapour_pressure_deficit(readings: DataFrame) -> DataFrame:
    """Compute daily VPD in kPa from plausible temperatures and humidities (Tetens equation)."""
    air_temp, humidity = (
        F.col(m.column).cast("double") for m in (AIR_TEMPERATURE, AIR_HUMIDITY)
    )
    saturation_kpa = 0.6108 * F.exp(17.27 * air_temp / (air_temp + 237.3))
    return (
        pivot_non_null_readings(readings, AIR_TEMPERATURE, AIR_HUMIDITY)
        .filter(
            air_temp.between(*PLAUSIBLE_CELSIUS) & humidity.between(*PLAUSIBLE_PERCENT)
        )
        .withColumn("deficit", saturation_kpa * (1 - humidity / 100))
        .groupBy("field_id", event_date())
        .agg(
            F.count("*").alias("records"),
            F.avg("deficit").alias("mean_vpd_kpa"),
            F.max("deficit").alias("max_vpd_kpa"),
        )
    )


def compute_disease_weather_hours(readings: DataFrame) -> DataFrame:
    """Count warm, humid hours per field and day, with the longest streak reached on that day."""
    air_temp = AIR_TEMPERATURE.column
    humidity = AIR_HUMIDITY.column
    min_temp, max_temp = DISEASE_RANGE_C
    is_warm_and_humid = (
        (mean_excess(humidity, DISEASE_HUMIDITY_PCT) >= 0)
        & (mean_excess(air_temp, min_temp) >= 0)
        & (mean_excess(air_temp, max_temp) <= 0)
    )
    hourly_conditions = (
        pivot_non_null_readings(readings, AIR_TEMPERATURE, AIR_HUMIDITY)
        .withColumn("hour", step_number(F.col("event_timestamp"), HOUR))
        .groupBy("field_id", event_date(), "hour")
        .agg(
            (F.least(F.count(air_temp), F.count(humidity)) > 0).alias("observed"),
            is_warm_and_humid.alias("favourable"),
        )
        .filter("observed")
    )
    hour = F.col("hour")
    is_favourable = F.col("favourable")
    field_window = Window.partitionBy("field_id").orderBy(hour)
    continues_run = (
        F.lag(F.when(is_favourable, hour)).over(field_window).eqNullSafe(hour - 1)
    )
    return (
        hourly_conditions.withColumn("start", F.when(~continues_run, hour))
        .withColumn("run", hour - F.max("start").over(field_window) + 1)
        .groupBy(*FIELD_DAY_KEY)
        .agg(
            F.count("*").cast("int").alias("observed_hours"),
            F.count_if(is_favourable).cast("int").alias("favourable_hours"),
            F.max(F.when(is_favourable, F.col("run")).otherwise(0))
            .cast("int")
            .alias("longest_run"),
        )
    )

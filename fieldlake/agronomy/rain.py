"""Rain events, rolling rainfall, soil moisture response and soil water balance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.aggregates import mean, total_rain, null_outside_bounds
from fieldlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    event_date,
    floor_time,
    count_whole_steps,
)
from fieldlake.metrics import (
    AIR_TEMPERATURE,
    PLAUSIBLE_CELSIUS,
    PRECIPITATION,
    SOIL_MOISTURE,
    SOLAR_RADIATION,
)
from fieldlake.operators.records import pivot_readings, pivot_non_null_readings
from fieldlake.operators.series import explode_steps, find_episodes
from fieldlake.schemas import FIELD_DAY_KEY

EVENT_GAP = 6 * HOUR
RAINY_DAY_MM = 1
SOIL_CAPACITY_MM = 100.0


def rain_events(readings: DataFrame, max_gap: timedelta = EVENT_GAP) -> DataFrame:
    """Sessionise each field's positive rain readings into events, with the preceding dry period."""
    rain = F.col(PRECIPITATION.column)
    wet_records = pivot_non_null_readings(
        readings.filter(F.col("value") > 0), PRECIPITATION
    ).withColumns({"wet_records": F.lit(1), "total_mm": rain, "peak_mm": rain})
    aggregates = {"wet_records": F.sum, "total_mm": F.sum, "peak_mm": F.max}
    previous_end = F.lag("ended_at").over(
        Window.partitionBy("field_id").orderBy("started_at")
    )
    return find_episodes(wet_records, ["field_id"], max_gap, aggregates).withColumns(
        {
            "total_mm": F.col("total_mm").cast("decimal(20,2)"),
            "dry_minutes_before": count_whole_steps(
                F.col("started_at") - previous_end, MINUTE
            ),
        }
    )


def compute_soil_response(
    readings: DataFrame,
    look_back: timedelta = 3 * HOUR,
    look_ahead: timedelta = 12 * HOUR,
) -> DataFrame:
    """Return the soil moisture just before each rain event and the peak during or after it.

    The range join uses hourly bins. Events are hours apart, so each reading matches only a few.
    """
    event_time = F.col("event_timestamp")
    moisture = F.col(SOIL_MOISTURE.column)
    rain_start = F.col("started_at")
    range_start = rain_start - F.lit(look_back)
    range_end = F.col("ended_at") + F.lit(look_ahead)
    first_hour = floor_time(range_start, HOUR)
    event_hours = explode_steps(
        rain_events(readings),
        "hour",
        first_hour,
        count_whole_steps(range_end - first_hour, HOUR) + 1,
        HOUR,
    )
    moisture_readings = pivot_non_null_readings(readings, SOIL_MOISTURE).withColumn(
        "hour", floor_time(event_time, HOUR)
    )

    baseline = F.max(
        F.when(
            (event_time >= range_start) & (event_time < rain_start),
            F.struct(event_time, moisture),
        )
    )
    peak = F.min(
        F.when(
            event_time.between(rain_start, range_end),
            F.struct(-moisture, event_time, moisture),
        )
    )
    return (
        event_hours.join(moisture_readings, ["field_id", "hour"], "left")
        .groupBy("field_id", rain_start, "total_mm")
        .agg(
            baseline[SOIL_MOISTURE.column].alias("moisture_before"),
            peak[SOIL_MOISTURE.column].alias("moisture_peak"),
            peak["event_timestamp"].alias("peak_at"),
        )
        .withColumn("rise", F.col("moisture_peak") - F.col("moisture_before"))
    )


def rolling_rainfall(readings: DataFrame) -> DataFrame:
    """Compute 1-, 3- and 7-day rainfall and days since rain per field, filling in missing dates."""
    day = F.col("event_date")
    recorded_on = F.col("recorded_on")
    rain = F.col("rain_mm")
    next_recorded_on = F.lead(recorded_on).over(
        Window.partitionBy("field_id").orderBy(recorded_on)
    )
    daily_rain = (
        pivot_readings(readings)
        .groupBy("field_id", event_date().alias("recorded_on"))
        .agg(total_rain().alias("rain_mm"))
        .withColumn(
            "until_next",
            F.coalesce(F.datediff(next_recorded_on, recorded_on), F.lit(1)),
        )
    )
    date_spine = (
        explode_steps(
            daily_rain,
            "midnight",
            recorded_on.cast("timestamp_ntz"),
            F.col("until_next"),
            DAY,
        )
        .withColumn("event_date", F.col("midnight").cast("date"))
        .select(*FIELD_DAY_KEY, F.when(day == recorded_on, rain).alias("rain_mm"))
    )
    field_window = Window.partitionBy("field_id").orderBy(day)
    last_rainy_day = F.max(F.when(rain >= RAINY_DAY_MM, day)).over(field_window)

    def rolling_sum(num_days: int) -> Column:
        return (
            F.sum(rain)
            .over(field_window.rowsBetween(1 - num_days, 0))
            .cast("decimal(20,2)")
        )

    return date_spine.withColumns(
        {
            "rain_3d_mm": rolling_sum(3),
            "rain_7d_mm": rolling_sum(7),
            "days_since_rain": F.datediff(day, last_rainy_day),
        }
    )


def soil_water_balance(
    readings: DataFrame, capacity_mm: float = SOIL_CAPACITY_MM
) -> DataFrame:
    """Compute the daily root-zone water balance, starting at full capacity.

    Rain adds to storage, crop uptake is proportional to the remaining storage, and excess drains.
    Each day depends on the previous one, so this folds over a per-field array, one entry per date.
    """
    radiation = F.col(SOLAR_RADIATION.column)
    demand = _estimate_evapotranspiration(
        mean(null_outside_bounds(AIR_TEMPERATURE.column, PLAUSIBLE_CELSIUS)),
        mean(F.when(radiation >= 0, radiation)),
    )
    field_series = (
        pivot_readings(readings)
        .groupBy("field_id", event_date())
        .agg(
            F.coalesce(total_rain(), F.lit(0)).alias("rain_mm"),
            demand.alias("demand_mm"),
        )
        .groupBy("field_id")
        .agg(
            F.collect_list(F.struct("event_date", "rain_mm", "demand_mm")).alias("days")
        )
        .withColumn("days", F.sort_array("days"))
    )

    def clamp_storage(balance: Column) -> Column:
        return F.least(F.greatest(balance, F.lit(0.0)), F.lit(capacity_mm))

    def append_daily_balance(acc: Column, day: Column) -> Column:
        storage = clamp_storage(
            F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(capacity_mm))
        )
        uptake = day["demand_mm"] * storage / capacity_mm
        return F.concat(acc, F.array(storage + day["rain_mm"].cast("double") - uptake))

    balances = F.aggregate(
        "days", F.array().cast("array<double>"), append_daily_balance
    ).alias("water")
    balance = F.col("water")
    return field_series.select(
        "field_id", F.inline(F.arrays_zip("days", balances))
    ).select(
        "field_id",
        "days.*",
        clamp_storage(balance).alias("storage_mm"),
        F.greatest(balance - capacity_mm, F.lit(0.0)).alias("drainage_mm"),
    )


def _estimate_evapotranspiration(air_temp_c: Column, radiation_wm2: Column) -> Column:
    """Estimate evapotranspiration in mm per day (Hargreaves, 1975), or 0 if an input is null.

    0.0864 converts W/m^2 to MJ/m^2 per day, and evaporating one litre of water takes 2.45 MJ.
    """
    return F.greatest(
        0.0135 * (air_temp_c + 17.8) * radiation_wm2 * 0.0864 / 2.45, F.lit(0.0)
    )

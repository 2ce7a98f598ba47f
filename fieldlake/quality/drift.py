"""Detect gradual sensor calibration drift.

Each sensor is compared with two references: its neighbours, which share its location and therefore
its weather, and the forecast. Its baseline offset from each depends on the time of day and is
estimated from its full history. The residuals are aggregated per day. A sensor is flagged if a
gradual ramp fits the daily residuals much better than a constant or a step change does, however
small the change per day.

A sensor cannot be evaluated if it has neither two neighbours nor a forecast for its metric.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.geo import grid_cell_id
from fieldlake.functions.ramps import fit_ramp_column
from fieldlake.functions.status import per_metric
from fieldlake.functions.times import DAY, FORECAST_STEP, floor_time, utc_offset
from fieldlake.metrics import (
    AIR_HUMIDITY,
    AIR_TEMPERATURE,
    METRICS,
    PLAUSIBLE_CELSIUS,
    PLAUSIBLE_PERCENT,
    PRECIPITATION,
    SOIL_MOISTURE,
    SOIL_TEMPERATURE,
    SOLAR_RADIATION,
)
from fieldlake.operators.joins import join_summary
from fieldlake.operators.records import to_series_points
from fieldlake.operators.spatial import get_geolocated_fields
from fieldlake.quality.neighbours import compute_hourly_medians
from fieldlake.schemas import FORECAST_KEY, SENSOR_KEY
from fieldlake.sources.folders import ScratchFolder


@dataclass(frozen=True)
class Calibration:
    """Comparison settings for a metric, with the ``tolerance`` at which drift is reported.

    If ``ratio_from`` is set, the sensor error is multiplicative: values at or above that level are
    compared by ratio, and the tolerance is a percentage.
    """

    plausible: tuple[int, int]
    tolerance: float
    forecast_column: str | None = None
    ratio_from: float | None = None


CALIBRATIONS = {
    AIR_TEMPERATURE: Calibration(PLAUSIBLE_CELSIUS, 1.5, "temperature_c"),
    AIR_HUMIDITY: Calibration(PLAUSIBLE_PERCENT, 6.0, "humidity_pct"),
    SOIL_TEMPERATURE: Calibration(PLAUSIBLE_CELSIUS, 1.5),
    # Use a wide tolerance because soils absorb and lose the same rainfall at different rates.
    SOIL_MOISTURE: Calibration(PLAUSIBLE_PERCENT, 10.0),
    PRECIPITATION: Calibration((0, 300), 30.0, ratio_from=1.0),
    SOLAR_RADIATION: Calibration((0, 2000), 15.0, ratio_from=50.0),
}

# Minimum ramp duration. Anything shorter is a step change.
MIN_DAYS = 3

# Margin by which a ramp must outperform the best step fit, in units of residual variance.
_MIN_FIT_IMPROVEMENT = 12

# Minimum history for a baseline reliable enough to evaluate a sensor or use it as a reference.
_BASELINE_DAYS = 6

# With only two sensors, there is no way to tell which one is drifting.
_MIN_SENSORS_TO_COMPARE = 3

# Tolerance multiplier when the forecast is the only reference, since its errors persist for days.
_FORECAST_THRESHOLD_FACTOR = 2

# Minimum fraction of the drift against neighbours that the forecast must show to confirm it.
_MIN_CONFIRMED_SHARE = 1 / 3

# A daily change above this multiple of the sensor's median change starts a new segment, as after
# a recalibration.
_JUMP_THRESHOLD_FACTOR = 4.5

_NEIGHBOURHOOD_KM = 10

_PEER_GROUP_KEY = ("location_name", "measurement_type")
_REFERENCE_SOURCES = ("neighbours", "forecast")


def detect_drift(
    readings: DataFrame,
    registry: DataFrame,
    forecast: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return one row per sensor and drift period, with UTC dates.

    The period runs from ``started_on`` to ``last_seen_on``. ``drift_per_day`` and ``total_drift``
    are in ``unit``: the metric's unit, or percent of the reading for rain and radiation.
    ``evidence`` names the reference the sensor drifted from: its neighbours, the forecast, or both.
    """
    levels = scratch.save(
        _compute_sensor_levels(
            readings, scratch.save(_impute_field_locations(registry)), forecast
        )
    )
    daily_residuals = scratch.save(_compute_daily_residuals(levels))
    return _extract_drift_periods(
        scratch.save(_fit_segment_ramps(_apply_median_polish(daily_residuals)))
    )


def _get_calibration_param(name: str) -> Column:
    return per_metric(
        lambda metric: F.lit(getattr(CALIBRATIONS[metric], name)).cast("double")
    )


def _impute_field_locations(registry: DataFrame) -> DataFrame:
    """Return each field's ``location_name`` and UTC offset, imputing nulls from nearby fields.

    A missing location is filled with the mode of the field's farm, or else of its grid cell. If
    neither exists, the grid cell ID is used as the location.
    """

    def impute_with_mode(fields: DataFrame, column: str, group_key: str) -> DataFrame:
        modes = fields.groupBy(group_key).agg(
            F.mode(column, deterministic=True).alias("usual")
        )
        joined = join_summary(fields, modes, group_key, "left")
        return joined.withColumn(column, F.coalesce(column, "usual")).drop("usual")

    grid_cell = grid_cell_id(F.col("point"), _NEIGHBOURHOOD_KM).alias("cube")
    fields = registry.join(
        get_geolocated_fields(registry).select("field_id", grid_cell),
        "field_id",
        "left",
    )
    for group_key in ("farm_id", "cube"):
        fields = impute_with_mode(fields, "location_name", group_key)
    fields = fields.withColumn("location_name", F.coalesce("location_name", "cube"))
    fields = impute_with_mode(fields, "utc_offset_minutes", "location_name")
    return (
        fields.select("field_id", "location_name", "utc_offset_minutes")
        .fillna(0)
        .dropna()
    )


def _compute_sensor_levels(
    readings: DataFrame, fields: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return each sensor's ``level`` and ``expected`` value per UTC hour. Rain is summed per day.

    Levels compared by ratio are log-transformed and scaled so that small differences approximate
    percentages.
    """
    value = F.col("value")
    ratio_from = _get_calibration_param("ratio_from")
    readings = readings.filter(
        per_metric(lambda m: value.between(*CALIBRATIONS[m].plausible))
    )
    utc_day = floor_time(F.col("event_timestamp") - utc_offset(), DAY).alias("hour_utc")
    daily_rain = (
        to_series_points(readings, [PRECIPITATION])
        .join(fields, "field_id")
        .groupBy(utc_day, "field_id", *_PEER_GROUP_KEY)
        .agg(F.sum(value).alias("value"))
    )
    hourly_medians = compute_hourly_medians(
        readings, fields, [m for m in METRICS if m is not PRECIPITATION]
    )
    forecast_metrics = [
        metric for metric in METRICS if CALIBRATIONS[metric].forecast_column
    ]
    expected = per_metric(
        lambda m: F.col(CALIBRATIONS[m].forecast_column), forecast_metrics
    )
    level = F.when(ratio_from.isNull(), value).when(
        value >= ratio_from, 100 * F.log(value)
    )
    return (
        daily_rain.unionByName(hourly_medians.select(daily_rain.columns))
        .withColumn("forecast_timestamp", floor_time(F.col("hour_utc"), FORECAST_STEP))
        .join(forecast, list(FORECAST_KEY), "left")
        .select(
            "field_id",
            *_PEER_GROUP_KEY,
            "hour_utc",
            level.alias("level"),
            expected.alias("expected"),
        )
        .dropna(subset="level")
    )


def _with_peer_deviation(
    df: DataFrame, value_column: str, time_column: str
) -> DataFrame:
    """Set ``neighbours`` to the deviation of ``value_column`` from its peer group's median."""
    median_bounds = F.percentile_approx(value_column, [0.4999, 0.5001])
    group_key = [time_column, *_PEER_GROUP_KEY]
    peer_medians = df.groupBy(group_key).agg(
        F.when(
            F.count(value_column) >= _MIN_SENSORS_TO_COMPARE,
            (median_bounds[0] + median_bounds[1]) / 2,
        ).alias("peers")
    )
    joined = join_summary(df, peer_medians, group_key)
    return joined.withColumn("neighbours", F.col(value_column) - F.col("peers")).drop(
        "peers"
    )


def _subtract_baseline(column: str, *partition_by: Column) -> Column:
    """Centre ``column`` on its median per sensor and ``partition_by`` group."""
    return F.col(column) - F.median(column).over(
        Window.partitionBy(*SENSOR_KEY, *partition_by)
    )


def _compute_daily_residuals(levels: DataFrame) -> DataFrame:
    """Compute the median baseline-adjusted residual against each reference, per sensor and day."""
    hour = F.col("hour_utc")
    return (
        _with_peer_deviation(levels, "level", "hour_utc")
        .withColumn("forecast", F.col("level") - F.col("expected"))
        .repartition(*SENSOR_KEY)
        .withColumns(
            {
                name: _subtract_baseline(name, F.hour(hour))
                for name in _REFERENCE_SOURCES
            }
        )
        .groupBy(
            F.unix_date(hour.cast("date")).alias("day"), "field_id", *_PEER_GROUP_KEY
        )
        .agg(
            F.count("*").alias("weight"),
            *(F.median(name).alias(name) for name in _REFERENCE_SOURCES),
        )
        .withColumn("days", F.count("*").over(Window.partitionBy(*SENSOR_KEY)))
        .filter(F.col("days") >= _BASELINE_DAYS)
    )


def _apply_median_polish(daily_residuals: DataFrame) -> DataFrame:
    """Remove the daily effect shared by a location's sensors, as in Tukey's median polish.

    This is needed because the hourly medians shift when a sensor joins, leaves, or drifts past its
    peers.
    """
    first_pass = _with_peer_deviation(daily_residuals, "neighbours", "day")
    centred = first_pass.withColumn("neighbours", _subtract_baseline("neighbours"))
    return _with_peer_deviation(centred, "neighbours", "day")


def _fit_segment_ramps(daily_residuals: DataFrame) -> DataFrame:
    """Split each sensor's daily residuals at step changes and fit a ``ramp`` to each segment.

    Neighbours are the more precise reference, so they are used if they cover most of the days.
    """
    sensor_window = Window.partitionBy(*SENSOR_KEY)
    ordered_window = sensor_window.orderBy("day")
    value = F.col("value")
    tolerance = _get_calibration_param("tolerance")
    has_neighbours = 2 * F.count("neighbours").over(sensor_window) > F.count(
        "forecast"
    ).over(sensor_window)
    residual = F.when(F.col("has_neighbours"), F.col("neighbours")).otherwise(
        F.col("forecast")
    )
    rolling_values = F.array(
        *(F.coalesce(F.lag(value, n).over(ordered_window), value) for n in (-1, 0, 1))
    )
    rolling_median = F.sort_array(rolling_values)[1]
    despiked_value = F.when(
        F.abs(value - rolling_median) > tolerance, rolling_median
    ).otherwise(value)
    jump_threshold = F.greatest(
        tolerance, _JUMP_THRESHOLD_FACTOR * F.median("move").over(sensor_window)
    )
    point = F.struct(F.col("day").alias("time"), value, "weight", "forecast")
    return (
        daily_residuals.withColumn("has_neighbours", has_neighbours)
        .withColumn("value", residual)
        .dropna(subset="value")
        .withColumn("value", despiked_value)
        .withColumn("move", F.abs(value - F.lag(value).over(ordered_window)))
        .withColumn("jumps", F.col("move") > jump_threshold)
        .withColumn("stretch", F.count_if("jumps").over(ordered_window))
        .groupBy(*SENSOR_KEY, "has_neighbours", "stretch")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .filter(F.size("points") >= _BASELINE_DAYS)
        .withColumn("ramp", fit_ramp_column(F.col("points"), MIN_DAYS))
    )


def _extract_drift_periods(segments: DataFrame) -> DataFrame:
    start, end, has_neighbours = map(
        F.col, ("ramp.start", "ramp.end", "has_neighbours")
    )
    change = F.col("ramp.slope") * (end - start)
    is_ratio = _get_calibration_param("ratio_from").isNotNull()
    min_change = _get_calibration_param("tolerance") * F.when(
        has_neighbours, 1
    ).otherwise(_FORECAST_THRESHOLD_FACTOR)
    total_drift = F.when(is_ratio, 100 * F.expm1(change / 100)).otherwise(change)
    is_confirmed = F.col("by_forecast") / F.col("ramp.slope") >= _MIN_CONFIRMED_SHARE
    evidence = (
        F.when(~has_neighbours, "forecast")
        .when(is_confirmed, "both")
        .otherwise("neighbours")
    )
    return (
        segments.filter(
            (F.col("ramp.advantage") >= _MIN_FIT_IMPROVEMENT)
            & (F.abs(change) >= min_change)
        )
        .select("*", F.inline("points"))
        .filter(F.col("time").between(start, end))
        .groupBy(*SENSOR_KEY, has_neighbours, "ramp")
        .agg(F.regr_slope("forecast", "time").alias("by_forecast"))
        .select(
            *SENSOR_KEY,
            F.date_from_unix_date(start).alias("started_on"),
            F.date_from_unix_date(end).alias("last_seen_on"),
            (total_drift / (end - start)).alias("drift_per_day"),
            total_drift.alias("total_drift"),
            F.when(is_ratio, "% of reading")
            .otherwise(per_metric(lambda m: m.unit))
            .alias("unit"),
            evidence.alias("evidence"),
        )
    )

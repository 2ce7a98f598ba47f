"""Compare measurements with the current forecast over its three-hour UTC windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.aggregates import mean
from fieldlake.functions.times import FORECAST_STEP, floor_time, moment, utc_offset
from fieldlake.metrics import (
    AIR_HUMIDITY,
    AIR_TEMPERATURE,
    PLAUSIBLE_CELSIUS,
    PRECIPITATION,
)
from fieldlake.operators.forecasts import VALUE_PATHS
from fieldlake.operators.joins import join_summary
from fieldlake.operators.records import pivot_readings

LOCATION_WINDOW_KEYS = ["location_name", "window_start"]

# Minimum rainfall for a window to count as a rain event.
RAIN_THRESHOLD_MM = Decimal("0.5")


def aggregate_by_window(
    records: DataFrame, registry: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Aggregate each column into a struct of ``sum`` and ``mean`` per field and UTC window.

    Fields without a UTC offset in the registry are excluded.
    """

    def aggregate_column(name: str) -> Column:
        total = F.sum(name).cast("decimal(20,2)")
        return F.struct(total.alias("sum"), mean(name).alias("mean")).alias(name)

    window_start = floor_time(F.col("event_timestamp") - utc_offset(), FORECAST_STEP)
    return (
        join_summary(records, registry.dropna(subset="utc_offset_minutes"), "field_id")
        .withColumn("window_start", window_start)
        .groupBy("field_id", *LOCATION_WINDOW_KEYS)
        .agg(*map(aggregate_column, columns))
    )


def compare_with_forecast(
    readings: DataFrame, registry: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Left join each field's windowed measurements to the forecast for its location."""
    temperature = AIR_TEMPERATURE.column
    humidity = AIR_HUMIDITY.column
    rain = PRECIPITATION.column
    records = pivot_readings(readings).withColumn(
        rain, F.when(F.col(rain) >= 0, F.col(rain))
    )
    measured_rain = F.col(f"{rain}.sum")
    forecast_windows = forecast.withColumnRenamed("forecast_timestamp", "window_start")
    return (
        aggregate_by_window(records, registry, [temperature, humidity, rain])
        .join(forecast_windows, LOCATION_WINDOW_KEYS, "left")
        .select(
            "field_id",
            "window_start",
            F.col(f"{temperature}.mean").alias("measured_temperature_c"),
            F.col(f"{humidity}.mean").alias("measured_humidity_pct"),
            measured_rain.alias("measured_rain_mm"),
            *VALUE_PATHS,
            (F.col("rain_mm_3h") - measured_rain)
            .cast("decimal(20,2)")
            .alias("rain_error_mm"),
        )
    )


def score_rain_forecasts(comparison: DataFrame) -> DataFrame:
    """Compute the confusion matrix and threat score of the rain forecasts for each field."""
    rain_predicted = F.col("rain_mm_3h") >= RAIN_THRESHOLD_MM
    rain_observed = F.col("measured_rain_mm") >= RAIN_THRESHOLD_MM
    hits = F.count_if(rain_predicted & rain_observed)
    return (
        comparison.dropna(subset=["rain_mm_3h", "measured_rain_mm"])
        .groupBy("field_id")
        .agg(
            hits.alias("hits"),
            F.count_if(~rain_predicted & rain_observed).alias("misses"),
            F.count_if(rain_predicted & ~rain_observed).alias("false_alarms"),
            F.count_if(~rain_predicted & ~rain_observed).alias("correct_dry"),
            F.try_divide(hits, F.count_if(rain_predicted | rain_observed)).alias(
                "threat_score"
            ),
        )
    )


def fit_bias_correction(
    comparison: DataFrame, test_from: datetime | str, min_train_rows: int = 8
) -> DataFrame:
    """Fit a least-squares linear regression of measured on forecast temperature for each field.

    The model is trained on windows before ``test_from`` and evaluated on the rest.
    """
    forecast = F.col("temperature_c").cast("double")
    measured = F.col("measured_temperature_c")
    is_train = F.col("window_start") < moment(test_from)
    x = F.when(is_train, forecast)
    y = F.when(is_train, measured)
    field_window = Window.partitionBy("field_id")
    corrected = F.col("intercept") + F.col("slope") * forecast

    def compute_test_mae(prediction: Column) -> Column:
        return F.avg(F.when(~is_train, F.abs(prediction - measured)))

    return (
        comparison.filter(forecast.isNotNull() & measured.between(*PLAUSIBLE_CELSIUS))
        .withColumns(
            {
                "slope": F.regr_slope(y, x).over(field_window),
                "intercept": F.regr_intercept(y, x).over(field_window),
            }
        )
        .groupBy("field_id")
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(~is_train).alias("test_rows"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            compute_test_mae(forecast).alias("mae_before_c"),
            compute_test_mae(corrected).alias("mae_after_c"),
            (F.min(x) < F.max(x)).alias("varies"),
        )
        .filter((F.col("train_rows") >= min_train_rows) & F.col("varies"))
        .drop("varies")
    )

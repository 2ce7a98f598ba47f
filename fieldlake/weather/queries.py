"""Named queries that compare sensor readings with weather forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators.forecasts import issued_values
from fieldlake.operators.steps import upsert_forecast
from fieldlake.sources.snapshot import Snapshot
from fieldlake.weather import comparison, history, outlook


def sensor_forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's measurements with the current forecast per three-hour window."""
    snapshot = Snapshot(spark, data_dir)
    forecast = upsert_forecast(spark, data_dir)
    return comparison.compare_with_forecast(
        snapshot.readings, snapshot.registry, forecast
    )


def rain_forecast_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often rain was correctly forecast or missed for each field."""
    return comparison.score_rain_forecasts(sensor_forecast_comparison(spark, data_dir))


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, test_from: str = "2024-07-07 00:00:00"
) -> DataFrame:
    """Fit a per-field temperature bias correction and evaluate it from ``test_from`` onwards."""
    return comparison.fit_bias_correction(
        sensor_forecast_comparison(spark, data_dir), test_from
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forecast changes between fetches for each location and forecast timestamp."""
    return history.forecast_revisions(
        issued_values(Snapshot(spark, data_dir).responses)
    )


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score temperature forecasts against sensor readings by location and lead time in days."""
    snapshot = Snapshot(spark, data_dir)
    forecast_history = issued_values(snapshot.responses)
    return history.compute_error_by_lead_time(
        snapshot.readings, snapshot.registry, forecast_history
    )


def enrich_with_known_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with its latest forecast as of one day earlier."""
    snapshot = Snapshot(spark, data_dir)
    forecast_history = issued_values(snapshot.responses)
    return history.join_forecast_as_of(
        snapshot.readings, snapshot.registry, forecast_history
    )


def field_outlook(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-07-09 00:00:00",
    end: str = "2024-07-14 00:00:00",
) -> DataFrame:
    """Return each registered field's latest soil moisture and the period's rain and heat forecast."""
    snapshot = Snapshot(spark, data_dir)
    forecast = upsert_forecast(spark, data_dir)
    return outlook.field_outlook(
        snapshot.readings, snapshot.registry, forecast, start, end
    )

"""Named queries for the agronomic indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.agronomy import daily, models, moisture, phases, rain, stress
from fieldlake.schemas import RECORD_KEY
from fieldlake.sources.folders import ScratchFolder
from fieldlake.sources.snapshot import Snapshot


def latest_field_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's latest air temperature and soil moisture, with a staleness flag."""
    return stress.get_latest_status(Snapshot(spark, data_dir).readings)


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes spent in each temperature and moisture band per field and day."""
    return stress.time_in_status(Snapshot(spark, data_dir).readings)


def critical_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect continuous spells of heat, cold, drought and waterlogging."""
    return stress.critical_spells(Snapshot(spark, data_dir).readings)


def most_stressed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three fields by fraction of critical records, per location and day."""
    snapshot = Snapshot(spark, data_dir)
    return stress.most_stressed_fields(snapshot.readings, snapshot.registry)


def assign_phenological_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record with the growth stage that scouts last reported for its field."""
    snapshot = Snapshot(spark, data_dir)
    records = snapshot.readings.select(*RECORD_KEY).distinct()
    return phases.with_observed_phase(records, snapshot.observations)


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stress and rainfall per field and growth stage."""
    snapshot = Snapshot(spark, data_dir)
    return phases.phase_summary(snapshot.readings, snapshot.observations)


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative growing degree-days per field since sowing."""
    snapshot = Snapshot(spark, data_dir)
    return daily.compute_growing_degree_days(snapshot.readings, snapshot.registry)


def vapour_pressure_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum vapour pressure deficit per field and day."""
    return daily.compute_vapour_pressure_deficit(Snapshot(spark, data_dir).readings)


def disease_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warm, humid hours that favour leaf disease, per field and day."""
    return daily.compute_disease_weather_hours(Snapshot(spark, data_dir).readings)


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rain events per field, with their total, peak and preceding dry period."""
    return rain.rain_events(Snapshot(spark, data_dir).readings)


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, three-day and seven-day rainfall per field, and days since the last rain."""
    return rain.rolling_rainfall(Snapshot(spark, data_dir).readings)


def soil_response_to_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and timing of the soil moisture rise after each rain event."""
    return rain.compute_soil_response(Snapshot(spark, data_dir).readings)


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily root-zone water balance per field."""
    return rain.soil_water_balance(Snapshot(spark, data_dir).readings)


def farm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up area-weighted daily soil moisture per farm, per location and in total."""
    snapshot = Snapshot(spark, data_dir)
    return moisture.compute_farm_rollup(snapshot.readings, snapshot.registry)


def dry_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring dry fields joined into contiguous drought zones for each day."""
    snapshot = Snapshot(spark, data_dir)
    return moisture.dry_zones(
        snapshot.readings, snapshot.registry, ScratchFolder(spark)
    )


def estimate_unsensed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing daily soil moisture from the nearest fields with readings."""
    snapshot = Snapshot(spark, data_dir)
    return moisture.estimate_unsensed(
        snapshot.readings, snapshot.registry, ScratchFolder(spark)
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the six metrics for each field."""
    return models.compute_metric_correlations(Snapshot(spark, data_dir).readings)


def field_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group field-days into four clusters by growing conditions."""
    return models.compute_climate_clusters(
        Snapshot(spark, data_dir).readings, ScratchFolder(spark)
    )


def impute_soil_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict soil temperature for missing readings and holdout records."""
    return models.impute_soil_temperature(
        Snapshot(spark, data_dir).readings, ScratchFolder(spark)
    )

"""Named queries for the data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.metrics import METRIC_COLUMNS
from fieldlake.operators import forecasts, reshape, trusted
from fieldlake.plans.sandbox import Sandbox
from fieldlake.quality import (
    baselines,
    delivery,
    drift,
    fields,
    layers,
    neighbours,
    payloads,
    readings,
    sensors,
    sketches,
)
from fieldlake.schemas import RECORD_KEY
from fieldlake.sources.folders import ScratchFolder
from fieldlake.sources.snapshot import Snapshot


def check_forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast responses that fail validation, with the reason for each."""
    return forecasts.find_response_violations(Snapshot(spark, data_dir).responses)


def check_trusted_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would overflow and fail the TRUSTED run once logger exports are in RAW."""
    snapshot = Snapshot(spark, data_dir)
    exported = reshape.extract_measurements(snapshot.exports)
    return trusted.find_overflowing_values(
        snapshot.readings.select(exported.columns).union(exported)
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per field, that RAW has six readings for each row of an up-to-date TRUSTED table."""
    snapshot = Snapshot(spark, data_dir)
    would_run = not trusted.has_overflow(snapshot.readings)
    return layers.reconcile(snapshot.readings, snapshot.trusted, after_run=would_run)


def trusted_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the TRUSTED upsert and report what it would insert, overwrite or set to null."""
    snapshot = Snapshot(spark, data_dir)
    return layers.build_change_report(snapshot.readings, snapshot.trusted)


def audit_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose column values do not match their source JSON payload."""
    return payloads.audit_payloads(Snapshot(spark, data_dir).readings)


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of sensor JSON payloads per day to show schema drift."""
    return payloads.profile_payload_keys(Snapshot(spark, data_dir).readings)


def measurement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile RAW by source type, measurement type and unit."""
    return readings.profile_measurements(Snapshot(spark, data_dir).readings)


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements with conflicting values and flag lost corrections."""
    return readings.find_conflicting_readings(Snapshot(spark, data_dir).readings)


def incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, null and unknown types per record, and misleading completeness flags."""
    return readings.find_incomplete_records(Snapshot(spark, data_dir).readings)


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that a sensor reports unusually often."""
    return readings.frequent_values(Snapshot(spark, data_dir).readings)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each metric, per day and overall."""
    return sketches.estimate_metric_quantiles(Snapshot(spark, data_dir).readings)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily record and sensor counts, and 7-day active sensors, from stored sketches."""
    sandbox = Sandbox(spark, data_dir)
    activity_table = sandbox.warehouse.table(sketches.DAILY_ACTIVITY)
    activity_table.replace_slices(
        sketches.build_daily_activity(sandbox.snapshot.readings)
    )
    return sketches.estimate_active_sensors(activity_table.read())


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor delivered no readings."""
    return delivery.sensor_outages(Snapshot(spark, data_dir).readings)


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion lag of each field's readings."""
    return delivery.ingestion_lag(Snapshot(spark, data_dir).readings)


def missed_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-hourly runs that produced no usable forecast for a location."""
    return delivery.missed_forecast_runs(Snapshot(spark, data_dir).responses)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs in which a sensor repeats the same value."""
    return sensors.find_stuck_sensors(Snapshot(spark, data_dir).readings)


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated spikes in each sensor's time series."""
    return sensors.find_sensor_spikes(Snapshot(spark, data_dir).readings)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and spread, excluding outliers."""
    return baselines.compute_clipped_baselines(
        Snapshot(spark, data_dir).readings, ScratchFolder(spark)
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's hourly air temperature with nearby fields to detect sensor bias."""
    snapshot = Snapshot(spark, data_dir)
    return neighbours.neighbour_check(
        snapshot.readings, snapshot.registry, ScratchFolder(spark)
    )


def detect_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor gradually drifts from its neighbours and the forecast."""
    snapshot = Snapshot(spark, data_dir)
    forecast = forecasts.get_latest_forecasts(
        forecasts.parse_responses(snapshot.responses)
    )
    return drift.detect_drift(
        snapshot.readings, snapshot.registry, forecast, ScratchFolder(spark)
    )


def unregistered_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find RAW field ids missing from the registry, with the most likely match for each."""
    snapshot = Snapshot(spark, data_dir)
    return fields.unregistered_fields(snapshot.readings, snapshot.registry)


def phase_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits where a scout reported an earlier growth stage than on the previous visit."""
    return fields.phase_regressions(Snapshot(spark, data_dir).observations)

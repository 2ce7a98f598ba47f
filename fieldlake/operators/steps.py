"""Individual pipeline steps as named queries, for inspecting their output on a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.status import classify_status
from fieldlake.metrics import AIR_TEMPERATURE, PRECIPITATION, SOIL_MOISTURE, Metric
from fieldlake.operators import admission, conform, forecasts, records, trusted
from fieldlake.operators.constraints import NOT_NULL
from fieldlake.schemas import RAW, RECORD_KEY, TRUSTED
from fieldlake.sources.sensor_csv import parse_data_records
from fieldlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed record's event and ingestion timestamps, as text and parsed."""
    return _select_text_and_typed(
        spark, data_dir, "event_timestamp", "ingestion_timestamp"
    )


def coerce_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed record's value, as text and rounded to two decimal places."""
    return _select_text_and_typed(spark, data_dir, "value")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NOT NULL violations in landed records."""
    violations = admission.file_violations(Snapshot(spark, data_dir).sensor_files)
    return violations.filter(F.col("rule") == NOT_NULL).drop("cell")


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed values that violate their column's length limit or data type."""
    violations = admission.file_violations(Snapshot(spark, data_dir).sensor_files)
    return violations.filter(F.col("cell").isNotNull())


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed reading ids that violate RAW's primary key, with the violated rule."""
    snapshot = Snapshot(spark, data_dir)
    rule = F.when(F.col("already_stored"), "already_stored").otherwise("repeated")
    duplicate_ids = admission.clashing_ids(snapshot.sensor_files, snapshot.readings)
    return duplicate_ids.select("reading_id", rule.alias("rule"))


def pivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per field and timestamp, with the maximum of each metric."""
    return records.pivot_readings(Snapshot(spark, data_dir).readings)


def record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record has exactly six distinct measurement types."""
    flagged = records.pivot_with_completeness(Snapshot(spark, data_dir).readings)
    return flagged.select(*RECORD_KEY, "is_record_complete")


def air_temperature_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's air temperature and its status."""
    return _select_metric_with_status(spark, data_dir, AIR_TEMPERATURE)


def soil_moisture_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's soil moisture and its status."""
    return _select_metric_with_status(spark, data_dir, SOIL_MOISTURE)


def precipitation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's precipitation and its status."""
    return _select_metric_with_status(spark, data_dir, PRECIPITATION)


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate id that each record gets when first inserted into TRUSTED."""
    keys = Snapshot(spark, data_dir).readings.select(*RECORD_KEY).distinct()
    return conform.assign_ids(keys, TRUSTED)


def upsert_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview TRUSTED after the next upsert, without writing anything."""
    snapshot = Snapshot(spark, data_dir)
    return trusted.TrustedPreview(
        snapshot.trusted, snapshot.readings, SNAPSHOT_CLOCK
    ).rows()


def phenological_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's phase after the next upsert: the stored value, or the default if new."""
    return upsert_trusted(spark, data_dir).select(*RECORD_KEY, "phenological_phase")


def stamp_audit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's processing time after the next run; upserted rows get the run's time."""
    return upsert_trusted(spark, data_dir).select(*RECORD_KEY, "processing_timestamp")


def check_forecast_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses whose body does not match the forecast schema."""
    violations = forecasts.find_response_violations(Snapshot(spark, data_dir).responses)
    return violations.filter(F.col("rule").isin("bad_body", "missing_key", "bad_value"))


def explode_forecast_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each accepted response into one row per element, with its location and fetch time."""
    return _select_forecast_elements(spark, data_dir, "location_name", "fetched_at")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's forecast timestamp in UTC."""
    return _select_forecast_elements(spark, data_dir, "forecast_timestamp")


def extract_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's temperature and humidity."""
    return _select_forecast_elements(spark, data_dir, "temperature_c", "humidity_pct")


def default_missing_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's rainfall: zero if absent, null if it is an explicit JSON null."""
    return _select_forecast_elements(spark, data_dir, "rain_mm_3h")


def first_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's first weather condition."""
    return _select_forecast_elements(spark, data_dir, "weather_condition")


def preserve_raw_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element as JSON, including keys that are not mapped to a column."""
    return _select_forecast_elements(spark, data_dir, "raw_payload")


def upsert_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the forecast table after the next upsert, without writing anything."""
    snapshot = Snapshot(spark, data_dir)
    existing_df = snapshot.forecast
    origins = snapshot.forecast_origins
    return forecasts.preview_forecast_upsert(existing_df, origins, snapshot.responses)


def _select_text_and_typed(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return parse_data_records(Snapshot(spark, data_dir).sensor_files).select(
        "file_id",
        "record_no",
        *(F.col(name).alias(f"{name}_text") for name in names),
        *(
            conform.try_cast_column(c).alias(c.name)
            for c in RAW.columns
            if c.name in names
        ),
    )


def _select_metric_with_status(
    spark: SparkSession, data_dir: str, metric: Metric
) -> DataFrame:
    status = classify_status(metric).alias(metric.status_column)
    return pivot_readings(spark, data_dir).select(*RECORD_KEY, metric.column, status)


def _select_forecast_elements(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    flatten = (
        forecasts.forecast_history
        if "raw_payload" in names
        else forecasts.issued_values
    )
    return flatten(Snapshot(spark, data_dir).responses).select(
        "response_id", "position", *names
    )

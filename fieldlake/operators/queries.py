"""Named read-only queries that reshape, label and look up data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fieldlake.metrics import CRITICAL_HIGH, PRECIPITATION, SOIL_MOISTURE
from fieldlake.operators import forecasts, lookups, records, resample, reshape
from fieldlake.operators.trusted import TrustedPreview
from fieldlake.schemas import RAW, RECORD_KEY, TRUSTED
from fieldlake.sources.folders import ScratchFolder
from fieldlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot

LOOKUP_FIELDS = ("FIELD_0000001", "FIELD_0000004")
LOOKUP_START = "2024-07-06 06:00:00"
LOOKUP_END = "2024-07-07 18:00:00"


def field_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics, statuses and completeness per field and event timestamp."""
    return records.field_conditions(Snapshot(spark, data_dir).readings)


def align_records_to_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings by clock-aligned five-minute slot."""
    return records.align_to_clock(Snapshot(spark, data_dir).readings)


def build_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's expected five-minute slots and whether they have readings."""
    return resample.time_grid(Snapshot(spark, data_dir).readings)


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample air temperature and soil moisture to five minutes, interpolating short gaps."""
    return resample.interpolate_gaps(Snapshot(spark, data_dir).readings)


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings to the standard unit of their measurement type."""
    return reshape.normalize_units(Snapshot(spark, data_dir).readings)


def unpivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide-format logger exports into long-format readings with units."""
    readings = reshape.unpivot_metrics(
        Snapshot(spark, data_dir).exports, ("export_id", *RECORD_KEY)
    )
    return reshape.with_standard_unit(readings)


def clamp_and_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp logger export values to their physical bounds and round to two decimal places."""
    return reshape.clamp_and_round(Snapshot(spark, data_dir).exports)


def flatten_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all issued forecasts as typed rows."""
    return forecasts.forecast_history(Snapshot(spark, data_dir).responses)


def promote_forecast_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pressure, wind, cloud cover and other fields from the stored forecast JSON."""
    return forecasts.extract_payload_fields(Snapshot(spark, data_dir).forecast)


def filter_raw_readings(
    spark: SparkSession,
    data_dir: str,
    types: Collection[str] = (SOIL_MOISTURE.type, PRECIPITATION.type),
    start: str = LOOKUP_START,
    end: str = LOOKUP_END,
) -> DataFrame:
    """Filter RAW readings by measurement type and time range."""
    readings = Snapshot(spark, data_dir).stored(RAW.name)
    return lookups.filter_readings_by_type(readings, types, start, end).select(
        RAW.names
    )


def filter_trusted_readings(
    spark: SparkSession,
    data_dir: str,
    fields: Collection[str] = LOOKUP_FIELDS,
    start: str = LOOKUP_START,
    end: str = LOOKUP_END,
    statuses: Collection[str] = (CRITICAL_HIGH,),
) -> DataFrame:
    """Look up up-to-date TRUSTED rows by field and time range, and by soil moisture status."""
    snapshot = Snapshot(spark, data_dir)
    # Jobs keep a warehouse table current, whereas a folder's table is stale until the next run.
    if snapshot.database:
        results = lookup_stored_trusted(spark, data_dir, fields, start, end, statuses)
    else:
        preview = TrustedPreview(snapshot.trusted, snapshot.readings, SNAPSHOT_CLOCK)
        in_range = lookups.in_time_range(snapshot.trusted, start, end)
        results = lookups.union_lookups(
            by_field=preview.by_key(lookups.has_field_id(fields) & in_range),
            by_status=preview.by_soil_status(statuses, ScratchFolder(spark)),
        )
    return results.drop("trusted_id", "processing_timestamp")


def lookup_stored_trusted(
    spark: SparkSession,
    data_dir: str,
    fields: Collection[str] = LOOKUP_FIELDS,
    start: str = "2024-06-23 18:00:00",
    end: str = "2024-07-07 06:00:00",
    statuses: Collection[str] = (CRITICAL_HIGH, "high"),
) -> DataFrame:
    """Look up TRUSTED rows as stored, by field and time range, and by soil moisture status."""
    trusted = Snapshot(spark, data_dir).stored(TRUSTED.name)
    results = lookups.lookup_trusted(trusted, fields, start, end, statuses)
    return results.select("lookup", *TRUSTED.names)

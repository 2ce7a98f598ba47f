"""Named queries that return each reader's output for landed and stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.schemas import RAW
from fieldlake.sources import forecast_json, sensor_csv
from fieldlake.sources.folders import ScratchFolder
from fieldlake.sources.snapshot import Snapshot


def scan_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a landing folder's readable CSV files into string columns, mapped by header name."""
    landing_path = ScratchFolder(spark).path("sensor_files")
    sensor_csv.land_files(Snapshot(spark, data_dir).sensor_files, landing_path)
    records = sensor_csv.parse_data_records(
        sensor_csv.read_non_empty_files(spark, landing_path)
    )
    return records.select("file_id", "record_no", *RAW.names)


def scan_forecast_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read forecast responses from a landing folder of JSON files."""
    landing_path = ScratchFolder(spark).path("forecast_responses")
    forecast_json.land_responses(Snapshot(spark, data_dir).responses, landing_path)
    return forecast_json.read_responses(spark, landing_path)


def scan_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full RAW table with its declared schema."""
    return Snapshot(spark, data_dir).readings

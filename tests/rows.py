"""Builders for small test inputs. All readings, files and responses are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.metrics import METRICS
from fieldlake.schemas import RAW
from fieldlake.sources.snapshot import SCHEMAS

# DST starts on this date in the test time zone: clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 10)
FIXED_NOW = datetime(2024, 7, 10)

MEASUREMENT_TYPES = [metric.type for metric in METRICS]

_id_counter = itertools.count(1_000_000)


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_reading(
    metric_type="air_temperature", value="20", time=START, field="A", **overrides
) -> dict:
    return {
        "reading_id": make_uuid(next(_id_counter)),
        "field_id": field,
        "source_type": "sensor",
        "measurement_type": metric_type,
        "value": None if value is None else Decimal(str(value)),
        "event_timestamp": time,
        **overrides,
    }


def to_csv_text(readings: list[dict], header: list[str] = RAW.names) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, lineterminator="\n", extrasaction="ignore")
    writer.writeheader()
    writer.writerows(readings)
    return buffer.getvalue()


def make_landed_file(file_id: int, content: str, landed_at: datetime = START) -> dict:
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "landed_at": landed_at,
        "content": content,
    }


def make_forecast_entry(time: datetime = START, temp: object = 20, **overrides) -> dict:
    return {
        "dt": int(time.replace(tzinfo=UTC).timestamp()),
        "main": {"temp": temp, "humidity": 50},
        "weather": [{"main": "Clear"}],
        **overrides,
    }


def make_forecast_response(
    response_id: int, body: list | str | None, fetched_at=START, location="Town"
) -> dict:
    return {
        "response_id": response_id,
        "location_name": location,
        "fetched_at": fetched_at,
        "body": json.dumps({"list": body}) if isinstance(body, list) else body,
    }


def to_json_lines(responses: list[dict]) -> str:
    return "".join(json.dumps(response, default=str) + "\n" for response in responses)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a snapshot table name or a DDL string."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_raw_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    return make_df(spark, RAW.name, readings)


def write_snapshot(snapshot_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values: scalars for a single column, tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_all_values(df: DataFrame) -> list:
    return values(df, *df.columns)

"""Schemas, constraints and defaults for the tables in each warehouse layer."""

from __future__ import annotations

from dataclasses import dataclass, replace

from fieldlake.metrics import LABELLED_METRICS, METRICS

TIMESTAMP = "timestamp_ntz"

RECORD_KEY = ("field_id", "event_timestamp")
SENSOR_KEY = ("field_id", "measurement_type")
FIELD_DAY_KEY = ("field_id", "event_date")
FORECAST_KEY = ("location_name", "forecast_timestamp")


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints.

    ``format`` restricts a string column to ``uuid`` or ``json`` values. A column missing from a
    batch is filled with ``default``, or with the run timestamp if it is an ``audit`` column.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    format: str | None = None
    default: object = None
    audit: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition: columns, unique key and storage layout.

    Rows are partitioned by the date of ``dated_by``, and ``partition`` names the partition column.
    Files are sorted by the ``sorted_by`` columns, or by the key if none are given. An upsert
    preserves the ``kept_on_update`` columns of matched rows. ``side_tables`` hold lineage and audit
    metadata; they are named after the parent table and dropped with it.
    """

    name: str
    comment: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    dated_by: str = "event_timestamp"
    partition: str = "event_date"
    sorted_by: tuple[str, ...] = ()
    kept_on_update: tuple[str, ...] = ()
    side_tables: tuple[TableSpec, ...] = ()

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.names.index(name)]


def unconstrained_columns(**types: str) -> tuple[ColumnSpec, ...]:
    """Build column specs without constraints, for tables that only this library writes."""
    return tuple(ColumnSpec(name, data_type) for name, data_type in types.items())


ACCEPTED_FILES = TableSpec(
    name="files",
    comment="The files whose readings were cleared for RAW, noted before any of them is stored.",
    columns=unconstrained_columns(file_id="bigint", landed_at=TIMESTAMP),
    key=("file_id",),
    dated_by="landed_at",
    partition="arrival_date",
)

REJECTED_RUNS = TableSpec(
    name="refusals",
    comment="The runs that left TRUSTED unchanged because values were too wide for it.",
    columns=unconstrained_columns(
        run_at=TIMESTAMP, overflowing_values="bigint", reason="string"
    ),
    key=("run_at",),
    dated_by="run_at",
    partition="run_date",
)

FORECAST_ORIGINS = TableSpec(
    name="origins",
    comment="The responses that have supplied each forecast row, noted before the row changes.",
    columns=unconstrained_columns(
        location_name="string",
        forecast_timestamp=TIMESTAMP,
        ingestion_timestamp=TIMESTAMP,
        response_id="bigint",
    ),
    key=(*FORECAST_KEY, "response_id"),
    dated_by="forecast_timestamp",
    partition="forecast_date",
)

RAW = TableSpec(
    name="raw_sensor_readings",
    comment="Sensor readings as delivered, one row each. Append only.",
    columns=(
        ColumnSpec("reading_id", required=True, format="uuid"),
        ColumnSpec("field_id", required=True, max_length=50),
        ColumnSpec("source_type", required=True, max_length=20),
        ColumnSpec("source_name", max_length=50),
        ColumnSpec("measurement_type", required=True, max_length=50),
        ColumnSpec("value", "decimal(10,2)"),
        ColumnSpec("unit", max_length=20),
        ColumnSpec("event_timestamp", TIMESTAMP, required=True),
        ColumnSpec("ingestion_timestamp", TIMESTAMP, audit=True),
        ColumnSpec("raw_payload", format="json"),
    ),
    key=("reading_id",),
    sorted_by=("event_timestamp", "field_id"),
    side_tables=(ACCEPTED_FILES,),
)

TRUSTED = TableSpec(
    name="trusted_sensor_readings",
    comment="One row per field and time, with six metrics, their statuses and a completeness flag.",
    columns=(
        ColumnSpec("trusted_id", required=True, format="uuid"),
        ColumnSpec("field_id", required=True, max_length=50),
        ColumnSpec("event_timestamp", TIMESTAMP, required=True),
        *(ColumnSpec(metric.column, metric.stored_type) for metric in METRICS),
        *(
            ColumnSpec(metric.status_column, max_length=20)
            for metric in LABELLED_METRICS
        ),
        ColumnSpec("phenological_phase", max_length=50),
        ColumnSpec("processing_timestamp", TIMESTAMP, audit=True),
        ColumnSpec("is_record_complete", "boolean", default=False),
    ),
    key=RECORD_KEY,
    kept_on_update=("trusted_id", "phenological_phase"),
    side_tables=(REJECTED_RUNS,),
)

FORECAST = TableSpec(
    name="raw_weather_forecast",
    comment="The latest forecast per location and target time, with its source JSON.",
    columns=(
        ColumnSpec("forecast_id", required=True, format="uuid"),
        ColumnSpec("location_name", max_length=100, default="Ames-IA"),
        ColumnSpec("forecast_timestamp", TIMESTAMP, required=True),
        ColumnSpec("temperature_c", "decimal(5,2)"),
        ColumnSpec("humidity_pct", "decimal(5,2)"),
        ColumnSpec("rain_mm_3h", "decimal(6,2)", default=0),
        ColumnSpec("weather_condition", max_length=100),
        ColumnSpec("raw_payload", format="json"),
        ColumnSpec("ingestion_timestamp", TIMESTAMP, audit=True),
    ),
    key=FORECAST_KEY,
    dated_by="forecast_timestamp",
    partition="forecast_date",
    kept_on_update=("forecast_id",),
    side_tables=(FORECAST_ORIGINS,),
)

SENSOR_LOG = TableSpec(
    name="sensor_load_log",
    comment="What became of each landed sensor file.",
    columns=unconstrained_columns(
        input_id="bigint",
        input_name="string",
        arrived_at=TIMESTAMP,
        run_no="int",
        outcome="string",
        reason="string",
        rows_loaded="bigint",
    ),
    key=("input_id", "outcome"),
    dated_by="arrived_at",
    partition="arrival_date",
)

FORECAST_LOG = replace(
    SENSOR_LOG,
    name="forecast_load_log",
    comment="What became of each landed forecast response.",
)

"""Read the input tables of the named queries from a folder or a catalog database."""

from __future__ import annotations

import logging
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldlake.metrics import METRIC_COLUMNS
from fieldlake.schemas import FORECAST, FORECAST_ORIGINS, RAW, TRUSTED
from fieldlake.session import MissingSettingError, estimate_size_bytes, set_defaults
from fieldlake.sources import folders
from fieldlake.sources.forecast_json import RESPONSE_SCHEMA, read_responses
from fieldlake.sources.sensor_csv import LANDED_FILE_SCHEMA, read_files
from fieldlake.sources.tables import empty_dataframe

logger = logging.getLogger(__name__)

# Fixed processing timestamp for jobs that run on a snapshot, so their output is reproducible.
SNAPSHOT_CLOCK = "2024-07-10 00:00:00"

_CATALOG_PREFIX = "catalog:"

# Landed text compresses so well in Parquet that below this size a scan has too few parsing tasks.
_SMALL_INPUT_BYTES = 256 << 20

_LANDING_READERS = {
    "sensor_csv_files": read_files,
    "forecast_responses": read_responses,
}
_JOB_MANAGED_TABLES = (RAW.name, TRUSTED.name, FORECAST.name, *_LANDING_READERS)

SCHEMAS = {
    RAW.name: RAW.ddl,
    TRUSTED.name: TRUSTED.ddl,
    FORECAST.name: FORECAST.ddl,
    "sensor_csv_files": LANDED_FILE_SCHEMA,
    "forecast_responses": RESPONSE_SCHEMA,
    "logger_exports": (
        "export_id bigint, field_id string, event_timestamp timestamp_ntz, "
        + ", ".join(f"{name} decimal(11,4)" for name in METRIC_COLUMNS)
    ),
    "field_registry": (
        "field_id string, farm_id bigint, location_name string, latitude double, "
        "longitude double, utc_offset_minutes int, area_ha double, sown_on date"
    ),
    "phase_observations": (
        "observation_id bigint, field_id string, observed_at timestamp_ntz, "
        "phenological_phase string, recorded_at timestamp_ntz, note string"
    ),
}


def warehouse_source(database: str, **input_folders: str | None) -> str:
    """Build a :class:`Snapshot` source string for a warehouse and any external input folders."""
    configured_folders = {
        name: folder for name, folder in input_folders.items() if folder
    }
    return f"{_CATALOG_PREFIX}{database}?{urlencode(configured_folders)}"


class Snapshot:
    """Read-only access to tables at ``<source>/<name>.parquet`` or in a :func:`warehouse_source`.

    Tables are read with their declared schemas. In a warehouse, layers that have not been
    populated yet and feeds without a landing folder are treated as empty.
    """

    def __init__(self, spark: SparkSession, source: str):
        set_defaults(spark)
        self.spark = spark
        self.source = str(source)
        self.database, self._input_folders = None, {}
        if self.source.startswith(_CATALOG_PREFIX):
            self.database, _, query_string = self.source.removeprefix(
                _CATALOG_PREFIX
            ).partition("?")
            self._input_folders = dict(parse_qsl(query_string))

    def stored(self, name: str) -> DataFrame:
        """Read a table, including any partition columns."""
        spark, schema = self.spark, SCHEMAS[name]
        if not self.database:
            return spark.read.schema(schema).parquet(f"{self.source}/{name}.parquet")
        if folder := self._input_folders.get(name):
            reader = _LANDING_READERS.get(name)
            return (
                reader(spark, folder)
                if reader
                else spark.read.schema(schema).parquet(folder)
            )
        if spark.catalog.tableExists(f"{self.database}.{name}"):
            return spark.table(f"{self.database}.{name}")
        if name not in _JOB_MANAGED_TABLES or not spark.catalog.databaseExists(
            self.database
        ):
            raise MissingSettingError(
                f"there is no table {self.database}.{name}, and no folder for it"
            )
        logger.warning("%s has no %s, so they count as empty", self.database, name)
        return empty_dataframe(spark, schema)

    def table(self, name: str) -> DataFrame:
        return self.stored(name).select(StructType.fromDDL(SCHEMAS[name]).names)

    @property
    def readings(self) -> DataFrame:
        return self.table(RAW.name)

    @property
    def trusted(self) -> DataFrame:
        return self.table(TRUSTED.name)

    @property
    def forecast(self) -> DataFrame:
        return self.table(FORECAST.name)

    @property
    def forecast_origins(self) -> DataFrame | None:
        """The forecast origins side table, or ``None`` if it does not exist."""
        spark = self.spark
        name = f"{FORECAST.name}_{FORECAST_ORIGINS.name}"
        if self.database:
            table = f"{self.database}.{name}"
            return spark.table(table) if spark.catalog.tableExists(table) else None
        path = f"{self.source}/{name}.parquet"
        return spark.read.parquet(path) if folders.exists(spark, path) else None

    @property
    def sensor_files(self) -> DataFrame:
        return self._landed("sensor_csv_files")

    @property
    def responses(self) -> DataFrame:
        return self._landed("forecast_responses")

    @property
    def exports(self) -> DataFrame:
        return self.table("logger_exports")

    @property
    def registry(self) -> DataFrame:
        return self.table("field_registry")

    @property
    def observations(self) -> DataFrame:
        return self.table("phase_observations")

    def _landed(self, name: str) -> DataFrame:
        df = self.table(name)
        return (
            df.hint("rebalance") if estimate_size_bytes(df) < _SMALL_INPUT_BYTES else df
        )

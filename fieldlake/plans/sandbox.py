"""Sandbox for running write jobs without modifying the source snapshot."""

from __future__ import annotations

import atexit
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import timedelta
from functools import cached_property

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fieldlake.functions.times import DAY, HOUR, TimeSlices
from fieldlake.operators.trusted import MetricOverflowError
from fieldlake.schemas import FORECAST_ORIGINS, RAW
from fieldlake.session import estimate_size_bytes
from fieldlake.sources.folders import ScratchFolder
from fieldlake.sources.forecast_json import land_responses
from fieldlake.sources.sensor_csv import land_files
from fieldlake.sources.snapshot import Snapshot
from fieldlake.sources.tables import Table, Warehouse

# Below this RAW size, hourly partitioning would only produce small files.
_SLICING_THRESHOLD_BYTES = 1 << 30


class RunRejected(UserWarning):
    """A sandbox job was rejected, so its result shows tables that it did not update."""


@contextmanager
def refusal_reported() -> Iterator[None]:
    """Downgrade a metric overflow to a warning so tables can be read as the run left them."""
    try:
        yield
    except MetricOverflowError as error:
        warnings.warn(RunRejected(error), stacklevel=3)


class OverlayTable(Table):
    """An append-only table that includes the rows of ``base`` without copying them."""

    def __init__(self, base: Table, name: str, new_slice_length: timedelta):
        super().__init__(base.spark, base.spec, name, new_slice_length)
        self.base = base

    def read(self, during: TimeSlices | None = None) -> DataFrame:
        return self.base.read(during).unionByName(super().read(during))

    def filled_slices(self) -> TimeSlices:
        overlay_slices = super().filled_slices()
        base_slices = self.base.filled_slices().covered_by(overlay_slices.length)
        return TimeSlices(
            overlay_slices.length, overlay_slices.numbers | base_slices.numbers
        )


class Sandbox:
    """A temporary warehouse and landing folders, kept for the lifetime of the application."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.snapshot = Snapshot(spark, data_dir)
        self.scratch = ScratchFolder(spark)
        self.sensor_landing = self.scratch.path("sensor_files")
        self.forecast_landing = self.scratch.path("forecast_responses")
        self.progress_folder = self.scratch.path("progress")
        database = f"fieldlake_sandbox_{uuid.uuid4().hex}"
        slice_length = (
            DAY
            if estimate_size_bytes(self.snapshot.readings) < _SLICING_THRESHOLD_BYTES
            else HOUR
        )
        self.warehouse = Warehouse(
            spark, database, self.scratch.path("warehouse"), slice_length
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self._leave_catalog)

    @cached_property
    def read_only_raw(self) -> Table:
        """The snapshot's readings as a zero-copy RAW table, for read-only jobs."""
        if self.snapshot.database:
            return Table(self.spark, RAW, f"{self.snapshot.database}.{RAW.name}")
        view = Table(self.spark, RAW, f"{self.warehouse.database}_{RAW.name}", DAY)
        view.in_stored_layout(self.snapshot.readings).createTempView(view.name)
        return view

    def overlay_raw(self) -> None:
        """Overlay RAW on the snapshot's readings, for jobs that append to it."""
        warehouse = self.warehouse
        warehouse.raw = OverlayTable(
            self.read_only_raw, warehouse.raw.name, warehouse.new_slice_length
        )

    def copy_raw(self) -> None:
        self.warehouse.raw.append(self.snapshot.readings)

    def copy_trusted(self) -> None:
        self.warehouse.trusted.append(self.snapshot.trusted)

    def copy_forecast(self) -> None:
        self.warehouse.forecast.append(self.snapshot.forecast)
        if (origins := self.snapshot.forecast_origins) is not None:
            self.warehouse.forecast.side_table(FORECAST_ORIGINS).append(origins)

    def land_sensor_files(self, files: DataFrame | None = None) -> None:
        """Write ``files`` (default: all in the snapshot) to the sensor landing folder."""
        land_files(
            self.snapshot.sensor_files if files is None else files, self.sensor_landing
        )

    def land_responses(self, responses: DataFrame | None = None) -> None:
        """Write ``responses`` (default: all in the snapshot) to the forecast landing folder."""
        responses = self.snapshot.responses if responses is None else responses
        land_responses(responses, self.forecast_landing)

    def _leave_catalog(self) -> None:
        """Drop the sandbox database so it is not orphaned in a shared metastore."""
        with suppress(Py4JError, PySparkException):
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.warehouse.database} CASCADE")

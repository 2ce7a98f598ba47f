"""Parquet tables in the session catalog, partitioned by date and intraday time slice."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.times import DAY, HOUR, MINUTE, TimeSlices, step_number
from fieldlake.operators.joins import split_by_bloom_filter
from fieldlake.operators.merge import merge
from fieldlake.schemas import (
    FORECAST,
    FORECAST_LOG,
    RAW,
    SENSOR_LOG,
    TRUSTED,
    TableSpec,
)
from fieldlake.session import set_defaults
from fieldlake.sources.folders import StagingFolder

# Partition column holding the time slice number. Omitted from tables with whole-day slices.
SLICE_COLUMN = "time_slice"

_SLICE_PROPERTY = "fieldlake.sliceMinutes"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote a table or database name for use in a SQL statement."""
    return f"IDENTIFIER({_quote_literal(name)})"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
    )


class Table:
    """The catalog table ``name``, defined by ``spec``. Concurrent writers are not supported.

    Upserts rewrite whole time slices. ``new_slice_length`` must be a whole number of minutes that
    divides a day evenly. It only applies at creation; an existing table uses its stored length.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str | None = None,
        new_slice_length: timedelta = HOUR,
    ):
        if (
            new_slice_length < MINUTE
            or new_slice_length % MINUTE
            or DAY % new_slice_length
        ):
            raise ValueError(
                f"slices of {new_slice_length} are not whole minutes dividing the day"
            )
        self.spark = spark
        self.spec = spec
        self.name = name or spec.name
        self._new_slice_length = (
            DAY if spec.dated_by == spec.partition else new_slice_length
        )
        self._known_definition: dict = {}

    def side_table(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, f"{self.name}_{spec.name}", DAY)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_identifier(self.name)} ({self._stored_ddl()}) "
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({', '.join(self.partition_types())}) "
            f"COMMENT {_quote_literal(self.spec.comment)} "
            f"TBLPROPERTIES ('{_SLICE_PROPERTY}' = '{self.slice_length // MINUTE}')"
        )

    def drop(self) -> None:
        """Drop the table and its side tables, including their data, if they exist."""
        self.spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(self.name)}")
        self._known_definition = {}
        for spec in self.spec.side_tables:
            self.side_table(spec).drop()

    @property
    def slice_length(self) -> timedelta:
        if not (metadata := self._definition()):
            return self._new_slice_length
        minutes = metadata.get("table_properties", {}).get(_SLICE_PROPERTY)
        return int(minutes) * MINUTE if minutes else DAY

    def partition_types(self) -> dict[str, str]:
        slice_partition = {SLICE_COLUMN: "bigint"} if self.slice_length < DAY else {}
        return {self.spec.partition: "date"} | slice_partition

    def stored(self) -> DataFrame:
        """Return all rows with their partition columns, or no rows if the table does not exist."""
        if not self.exists():
            return empty_dataframe(self.spark, self._stored_ddl())
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read(self, slices: TimeSlices | None = None) -> DataFrame:
        """Read the declared columns, optionally filtered to time ``slices`` of any length."""
        df = self.stored()
        if slices is not None:
            days = [
                F.date_from_unix_date(F.lit(day))
                for day in slices.covered_by(DAY).numbers
            ]
            df = df.filter(
                F.col(self.spec.partition).isin(days) & slices.hold(self._time())
            )
            if SLICE_COLUMN in df.columns:
                df = df.filter(
                    F.col(SLICE_COLUMN).isin(
                        *slices.covered_by(self.slice_length).numbers
                    )
                )
        return df.select(self.spec.names)

    def slices_of(self, df: DataFrame) -> TimeSlices:
        """Return the time slices that the rows of ``df`` fall into."""
        return self._slices(df, step_number(self._time(), self.slice_length))

    def filled_slices(self) -> TimeSlices:
        """Return the non-empty time slices, reading only the partition columns."""
        df = self.stored()
        midnight = F.col(self.spec.partition).cast("timestamp_ntz")
        return self._slices(
            df,
            SLICE_COLUMN if SLICE_COLUMN in df.columns else step_number(midnight, DAY),
        )

    def prepare(self) -> None:
        """Create the table and cache its metadata while the first write's rows are computed."""
        self.create()
        self._definition()

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._begin_writing()
        self._arranged(df).write.insertInto(self.name)

    def replace_slices(self, df: DataFrame) -> None:
        """Overwrite the time slices present in ``df``. Use only for data that can be recomputed."""
        self._begin_writing(replacing=True)
        self._arranged(df).write.insertInto(self.name, overwrite=True)

    def upsert(
        self,
        updates: DataFrame,
        slices: TimeSlices | None = None,
        *prerequisites: Callable[[], None],
        keys: DataFrame | None = None,
    ) -> None:
        """Upsert rows with unique keys, rewriting only the given time ``slices``.

        Merged slices are staged before they overwrite the existing ones, and the next write
        completes an interrupted overwrite, so a failure loses no existing rows. If ``slices`` is
        omitted, ``updates`` is evaluated twice, so cache it if it is expensive. ``prerequisites``
        run concurrently and must succeed before the table is modified.

        When updating a small fraction of the rows, pass all their ``keys`` as a materialised table.
        Other rows are then copied without a shuffle, and a slice may gain a file, as in an append.
        """
        staging = self._begin_writing(replacing=True)
        slices = (
            self.slices_of(updates)
            if slices is None
            else slices.covered_by(self.slice_length)
        )
        if slices:
            # A row outside these slices would overwrite a partition that was not merged.
            updates = updates.filter(slices.hold(self._time()))
            staging.pass_through(
                self._merged(self.read(slices), updates, keys), *prerequisites
            )

    def in_stored_layout(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and project ``df`` to the table's storage schema."""
        timestamp = self._time()
        with_partition_columns = df.withColumns(
            {
                self.spec.partition: timestamp.cast("date"),
                SLICE_COLUMN: step_number(timestamp, self.slice_length),
            }
        )
        return with_partition_columns.select(*self._stored_types())

    def _merged(
        self, existing: DataFrame, updates: DataFrame, keys: DataFrame | None
    ) -> DataFrame:
        if keys is None:
            return self._arranged(merge(existing, updates, self.spec))
        candidates, unmatched = split_by_bloom_filter(existing, keys, self.spec.key)
        return self._merged(candidates, updates, None).unionByName(
            self.in_stored_layout(unmatched)
        )

    def _begin_writing(self, replacing: bool = False) -> StagingFolder:
        self.create()
        metadata = self._definition()
        options = json.dumps(metadata.get("storage_properties")).lower()
        if replacing and '"partitionoverwritemode": "dynamic"' not in options:
            raise ValueError(
                f"{self.name} lacks the option partitionOverwriteMode 'dynamic', "
                "so writing some of its partitions would erase all others"
            )
        staging = StagingFolder(
            self.spark, f"{metadata['location']}/_staged", self._publish
        )
        staging.finish_pending()
        return staging

    def _publish(self, folder: str) -> None:
        staged = self.spark.read.schema(self._stored_ddl()).parquet(folder)
        self._sorted(staged).write.insertInto(self.name, overwrite=True)

    def _definition(self) -> dict:
        """Return the cached catalog metadata, or an empty dict if the table does not exist."""
        if not self._known_definition and self.exists():
            ((metadata_json,),) = self.spark.sql(
                f"DESC EXTENDED {quote_identifier(self.name)} AS JSON"
            ).collect()
            self._known_definition = json.loads(metadata_json)
        return self._known_definition

    def _stored_types(self) -> dict[str, str]:
        declared_types = {
            c.name: c.type for c in self.spec.columns if c.name != self.spec.partition
        }
        return declared_types | self.partition_types()

    def _stored_ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self._stored_types().items()
        )

    def _time(self) -> Column:
        return F.col(self.spec.dated_by).cast("timestamp_ntz")

    def _slices(self, df: DataFrame, slice_number: Column | str) -> TimeSlices:
        slice_rows = df.select(slice_number).distinct().collect()
        return TimeSlices(
            self.slice_length, frozenset(n for (n,) in slice_rows if n is not None)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows to produce evenly sized files despite partition skew."""
        return self._sorted(
            self.in_stored_layout(df).hint("rebalance", *self.partition_types())
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Sort within partitions so that lookups can skip data using Parquet statistics."""
        sort_columns = self.spec.sorted_by or self.spec.key
        return df.sortWithinPartitions(*self.partition_types(), *sort_columns)


class Warehouse:
    """The catalog database holding the data layers, created at ``location`` if it does not exist.

    New tables use time slices of ``new_slice_length``.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        new_slice_length: timedelta = HOUR,
    ):
        set_defaults(spark)
        self.spark = spark
        self.database = database
        self.new_slice_length = new_slice_length
        location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{location_clause}"
        )
        self.raw = self.table(RAW)
        self.trusted = self.table(TRUSTED)
        self.forecast = self.table(FORECAST)
        self.layers = (self.raw, self.trusted, self.forecast)
        self.sensor_log = self.table(SENSOR_LOG)
        self.forecast_log = self.table(FORECAST_LOG)

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, spec, f"{self.database}.{spec.name}", self.new_slice_length
        )

"""Conform a batch to a table's schema: types, defaults, audit timestamps and ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.text import parse_decimal, parse_timestamp, stable_uuid
from fieldlake.functions.times import moment
from fieldlake.schemas import TIMESTAMP, ColumnSpec, TableSpec

# The audit timestamp shared by all rows written in a run.
Clock = datetime | str


def try_cast_column(column: ColumnSpec) -> Column:
    """Cast a string column to its declared type, returning null if the cast fails."""
    raw_value = F.col(column.name)
    if column.type == TIMESTAMP:
        return parse_timestamp(raw_value)
    if column.type.startswith("decimal"):
        return parse_decimal(raw_value, column.type)
    if column.format == "uuid":
        return F.lower(raw_value)
    return raw_value.try_cast(column.type)


def apply_defaults(batch: DataFrame, spec: TableSpec, clock: Clock) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""

    def resolve_column(column: ColumnSpec) -> Column:
        if column.name in batch.columns:
            return F.col(column.name)
        return moment(clock) if column.audit else F.lit(column.default)

    return batch.select(
        *(resolve_column(c).cast(c.type).alias(c.name) for c in spec.columns)
    )


def stamp_audit_time(batch: DataFrame, spec: TableSpec, clock: Clock) -> DataFrame:
    """Overwrite the table's audit column with the run timestamp."""
    return batch.withColumns({c.name: moment(clock) for c in spec.columns if c.audit})


def assign_ids(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Set the table's first column to a deterministic UUID derived from each row's key."""
    return batch.withColumn(
        spec.names[0], stable_uuid(F.lit(spec.name), *map(F.col, spec.key))
    )

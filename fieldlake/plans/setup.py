"""Create, reset and describe the warehouse's layer tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.sources.tables import SLICE_COLUMN, Table, Warehouse


def create_layers(warehouse: Warehouse) -> None:
    """Create the layer tables if they do not exist."""
    for table in warehouse.layers:
        table.create()


def reset_layers(warehouse: Warehouse) -> None:
    """Drop and recreate RAW and TRUSTED, and create the forecast table if it does not exist.

    Forecasts are preserved because, unlike sensor files, past forecasts cannot be reloaded. The
    sensor load log is dropped along with the rows it describes.
    """
    for table in (warehouse.raw, warehouse.trusted, warehouse.sensor_log):
        table.drop()
    create_layers(warehouse)


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return catalog metadata for the layer tables, one row per non-partition column."""
    return reduce(DataFrame.unionByName, map(_describe_table, warehouse.layers))


def _describe_table(table: Table) -> DataFrame:
    catalog = table.spark.catalog
    partition_columns = (table.spec.partition, SLICE_COLUMN)
    column_metadata = [
        F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(column.dataType.simpleString()).alias("data_type"),
        )
        for position, column in enumerate(table.spark.table(table.name).schema, start=1)
        if column.name not in partition_columns
    ]
    return (
        table.read()
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(table.spec.name).alias("table_name"),
            F.inline(F.array(*column_metadata)),
            "row_count",
            F.lit(catalog.getTable(table.name).description).alias("table_comment"),
        )
    )

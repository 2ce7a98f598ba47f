"""REFINED tables for dashboards. Each write overwrites the dates it covers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldlake.agronomy.daily import compute_daily_kpis
from fieldlake.schemas import FIELD_DAY_KEY, TableSpec, unconstrained_columns
from fieldlake.sources.tables import Table, Warehouse
from fieldlake.weather.outlook import build_daily_conditions


def refresh_daily_kpis(warehouse: Warehouse, readings: DataFrame) -> Table:
    """Write the daily KPIs for ``readings``, which must contain complete days."""
    return _write_daily(
        warehouse,
        "refined_daily_kpis",
        "Daily figures per field.",
        compute_daily_kpis(readings),
    )


def refresh_daily_conditions(warehouse: Warehouse, registry: DataFrame) -> Table:
    """Write each field's measured and forecast conditions per day, from the stored layers."""
    daily_df = build_daily_conditions(
        warehouse.trusted.read(), warehouse.forecast.read(), registry
    )
    comment = "Measured and forecast conditions per field and day."
    return _write_daily(warehouse, "refined_daily_conditions", comment, daily_df)


def _write_daily(
    warehouse: Warehouse, name: str, comment: str, daily_df: DataFrame
) -> Table:
    columns = unconstrained_columns(**dict(daily_df.dtypes))
    table = warehouse.table(
        TableSpec(name, comment, columns, FIELD_DAY_KEY, dated_by="event_date")
    )
    table.replace_slices(daily_df)
    return table

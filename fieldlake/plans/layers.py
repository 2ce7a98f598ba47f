"""End-to-end jobs that span multiple layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldlake.operators.conform import Clock
from fieldlake.plans.forecast import ingest_forecast
from fieldlake.plans.refined import refresh_daily_conditions
from fieldlake.plans.sensors import ingest_sensor_csv
from fieldlake.plans.setup import create_layers
from fieldlake.plans.trusted import raw_to_trusted
from fieldlake.session import require_settings, run_concurrently
from fieldlake.sources.tables import Table, Warehouse


def landing_to_trusted(warehouse: Warehouse, landing: str, clock: Clock) -> None:
    """Run the initial load: create the layers, ingest the landed files, and build TRUSTED.

    Existing tables are preserved, so the job is safe to rerun after an interruption.
    """
    require_settings(landing=landing, clock=clock)
    is_rerun = warehouse.raw.exists()
    create_layers(warehouse)
    ingest_sensor_csv(landing, warehouse.raw, warehouse.sensor_log, resume=is_rerun)
    raw_to_trusted(warehouse.raw, warehouse.trusted, clock)


def refresh_all_layers(
    warehouse: Warehouse,
    sensor_landing: str,
    forecast_landing: str,
    registry: DataFrame,
    clock: Clock,
) -> Table:
    """Load both feeds, then refresh and return the REFINED daily conditions table.

    Every step is idempotent, so the job is safe to rerun after an interruption.
    """
    require_settings(
        sensor_landing=sensor_landing, forecast_landing=forecast_landing, clock=clock
    )

    def load_sensors() -> None:
        ingest_sensor_csv(
            sensor_landing, warehouse.raw, warehouse.sensor_log, resume=True
        )
        raw_to_trusted(warehouse.raw, warehouse.trusted, clock)

    def load_forecasts() -> None:
        ingest_forecast(forecast_landing, warehouse.forecast, warehouse.forecast_log)

    run_concurrently(warehouse.spark, load_sensors, load_forecasts)
    return refresh_daily_conditions(warehouse, registry)

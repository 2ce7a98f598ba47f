"""Batch jobs exposed as named queries. Each runs in a sandbox and returns the data it wrote."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.times import moment
from fieldlake.operators.conform import Clock
from fieldlake.operators.records import field_conditions
from fieldlake.plans import (
    clean,
    exports,
    layers,
    refined,
    scheduled,
    setup,
)
from fieldlake.plans.sandbox import Sandbox, refusal_reported
from fieldlake.schemas import FORECAST, TRUSTED
from fieldlake.session import is_local, run_concurrently
from fieldlake.sources.folders import ScratchFolder
from fieldlake.sources.jdbc import SETTINGS_PREFIX, Database, DatabaseTable
from fieldlake.sources.sensor_csv import read_written_readings
from fieldlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot

FIRST_RUN_AT = "2024-07-08 12:00:00"


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse preloaded with the three layer tables and return their metadata."""
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(
        spark, sandbox.copy_raw, sandbox.copy_trusted, sandbox.copy_forecast
    )
    setup.reset_layers(sandbox.warehouse)
    return setup.describe_layers(sandbox.warehouse)


def append_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all readings to a RAW table that does not exist yet."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.warehouse.raw.append(sandbox.snapshot.readings)
    return sandbox.warehouse.raw.read()


def landing_to_trusted(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run an initial load of the landed files into empty layers and return TRUSTED."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.land_sensor_files()
    with refusal_reported():
        layers.landing_to_trusted(sandbox.warehouse, sandbox.sensor_landing, clock)
    return sandbox.warehouse.trusted.read()


def refined_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the REFINED table of daily KPIs per field."""
    sandbox = Sandbox(spark, data_dir)
    return refined.refresh_daily_kpis(
        sandbox.warehouse, sandbox.snapshot.readings
    ).read()


def refresh_all_layers(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run both feeds through all layers and return the REFINED daily conditions table."""
    sandbox = Sandbox(spark, data_dir)
    seed_tasks = (sandbox.overlay_raw, sandbox.copy_trusted, sandbox.copy_forecast)
    run_concurrently(
        spark, *seed_tasks, sandbox.land_sensor_files, sandbox.land_responses
    )
    registry = sandbox.snapshot.registry
    with refusal_reported():
        return layers.refresh_all_layers(
            sandbox.warehouse,
            sandbox.sensor_landing,
            sandbox.forecast_landing,
            registry,
            clock,
        ).read()
    return refined.refresh_daily_conditions(sandbox.warehouse, registry).read()


def scheduled_ingestion(
    spark: SparkSession, data_dir: str, first_run_at: Clock = FIRST_RUN_AT
) -> DataFrame:
    """Return the load outcome of every landed file and response after two scheduled runs."""
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(spark, sandbox.overlay_raw, sandbox.copy_forecast)
    _run_ingestion_twice(sandbox, first_run_at)
    ingestion_log = scheduled.read_ingestion_log(sandbox.warehouse)
    return ingestion_log.select("feed", "input_id", "run_no", "outcome", "rows_loaded")


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run_at: Clock = FIRST_RUN_AT,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Load a new warehouse, including TRUSTED, in two scheduled runs and return daily conditions."""
    sandbox = Sandbox(spark, data_dir)
    with refusal_reported():
        _run_ingestion_twice(sandbox, first_run_at, clock)
    return refined.refresh_daily_conditions(
        sandbox.warehouse, sandbox.snapshot.registry
    ).read()


def append_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored forecast into a relational database and read it back."""
    table = DatabaseTable(spark, _resolve_database(spark), FORECAST)
    table.upsert(Snapshot(spark, data_dir).forecast)
    return table.read()


def build_clean_layer(
    spark: SparkSession, data_dir: str, limits: clean.Limits = clean.LIMITS
) -> DataFrame:
    """Build the clean layer from valid readings, with counts of quarantined readings."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.overlay_raw()
    registry = sandbox.snapshot.registry
    observations = sandbox.snapshot.observations
    return clean.build_clean_layer(
        sandbox.warehouse, registry, observations, limits
    ).read()


def narrow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write logger exports downcast to TRUSTED's types, rejecting any export with an overflow."""
    output_dir = ScratchFolder(spark).path("narrowed_exports")
    return exports.write_downcast_exports(Snapshot(spark, data_dir).exports, output_dir)


def build_reading_envelope(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Convert logger exports to RAW rows, land them as sensor CSV files and read them back."""
    landing_dir = ScratchFolder(spark).path("sensor_files")
    exports.deliver_as_readings(Snapshot(spark, data_dir).exports, landing_dir, clock)
    return read_written_readings(spark, landing_dir)


def _resolve_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to an embedded one for local sessions."""
    if is_local(spark) and not spark.conf.get(SETTINGS_PREFIX + "url", None):
        return Database.embedded(spark, ScratchFolder(spark).root)
    return Database.from_settings(spark)


def _run_ingestion_twice(
    sandbox: Sandbox, first_run_at: Clock, trusted_clock: Clock | None = None
) -> None:
    """Ingest the inputs that arrived before ``first_run_at``, then the rest in a second run."""

    def filter_inputs_for_run(
        inputs: DataFrame, arrival_column: str, run_no: int
    ) -> DataFrame:
        is_before_cutoff = F.col(arrival_column) < moment(first_run_at)
        return inputs.filter(is_before_cutoff if run_no == 1 else ~is_before_cutoff)

    for run_no in (1, 2):
        files = filter_inputs_for_run(
            sandbox.snapshot.sensor_files, "landed_at", run_no
        )
        responses = filter_inputs_for_run(
            sandbox.snapshot.responses, "fetched_at", run_no
        )
        run_concurrently(
            sandbox.spark,
            partial(sandbox.land_sensor_files, files),
            partial(sandbox.land_responses, responses),
        )
        scheduled.run_ingestion(
            sandbox.warehouse,
            sandbox.sensor_landing,
            sandbox.forecast_landing,
            sandbox.progress_folder,
            run_no,
            trusted_clock,
            retry_delay=timedelta(0),
        )

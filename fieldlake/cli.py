"""Command-line interface with one subcommand per job, plus ``query`` to run named queries."""

from __future__ import annotations

import argparse
import logging
import warnings
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from fieldlake.catalogue import discover_queries
from fieldlake.functions.times import HOUR, MINUTE, TimeSlices
from fieldlake.operators.trusted import MetricOverflowError
from fieldlake.plans import (
    forecast,
    layers,
    refined,
    scheduled,
    sensors,
    setup,
    trusted,
)
from fieldlake.plans.clean import build_clean_layer
from fieldlake.plans.publish import publish_layers
from fieldlake.plans.sandbox import RunRejected
from fieldlake.session import MissingSettingError, build_session
from fieldlake.sources.forecast_json import read_responses
from fieldlake.sources.jdbc import Database, KeyConflictError
from fieldlake.sources.snapshot import warehouse_source
from fieldlake.sources.tables import Warehouse
from fieldlake.streaming import feeds, readings
from fieldlake.streaming.progress import Progress

logger = logging.getLogger("fieldlake")

Options = argparse.Namespace

_READING_JOBS = {
    "conditions": (readings.follow_conditions, trusted.CONDITIONS),
    "window-metrics": (readings.follow_window_metrics, readings.WINDOW_METRICS),
    "drop-resends": (readings.drop_resends, readings.MEASUREMENTS),
    "alerts": (readings.follow_critical_readings, readings.CRITICAL_BURSTS),
}

_OPTIONS = {
    "--sensor-landing": {"required": True, "help": "folder of sensor CSV files"},
    "--forecast-landing": {"required": True, "help": "folder of forecast JSON files"},
    "--readings": {
        "required": True,
        "help": "folder of Parquet files with RAW's columns",
    },
    "--registry": {"required": True, "help": "Parquet table of registered fields"},
    "--observations": {
        "required": True,
        "help": "Parquet table of observed growth stages",
    },
    "--progress": {
        "required": True,
        "help": "shared folder that remembers handled inputs",
    },
    "--job": {"required": True, "choices": list(_READING_JOBS)},
    "--dates": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")},
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the run's time; now in UTC by default",
    },
    "--resume": {"action": "store_true", "help": "finish a load that was interrupted"},
    "--with-trusted": {"action": "store_true", "help": "keep TRUSTED current too"},
    "--retry-minutes": {"type": float, "default": scheduled.RETRY_DELAY.seconds / 60},
    "--every": {"help": "keep running at this interval, such as '10 minutes'"},
    "--max-files": {"type": int, "help": "files per increment"},
    "--slice-minutes": {
        "type": int,
        "default": HOUR // MINUTE,
        "help": "partitions of new tables",
    },
}

# Query inputs that may be stored outside the warehouse.
_INPUT_FOLDERS = {
    "--sensor-landing": "sensor_csv_files",
    "--forecast-landing": "forecast_responses",
    "--registry": "field_registry",
    "--observations": "phase_observations",
}


def _resolve_current_time(options: Options) -> datetime:
    return options.clock or datetime.now(UTC).replace(tzinfo=None)


def _get_date_slices(options: Options) -> TimeSlices | None:
    return TimeSlices.of_dates(*options.dates) if options.dates else None


def _build_progress(options: Options) -> Progress:
    return Progress(options.progress, options.every, options.max_files)


def _setup(warehouse: Warehouse, options: Options) -> None:
    """Recreate RAW and TRUSTED as empty tables, and create the forecast table if missing."""
    setup.reset_layers(warehouse)


def _ingest_sensors(warehouse: Warehouse, options: Options) -> None:
    """Load sensor CSV files into RAW."""
    landing_dir = options.sensor_landing
    sensors.ingest_sensor_csv(
        landing_dir, warehouse.raw, warehouse.sensor_log, options.resume
    )


def _ingest_forecast(warehouse: Warehouse, options: Options) -> None:
    """Load forecast responses into the forecast table."""
    forecast.ingest_forecast(
        options.forecast_landing, warehouse.forecast, warehouse.forecast_log
    )


def _load_database(warehouse: Warehouse, options: Options) -> None:
    """Load sensor CSV files into the database configured by spark.fieldlake.jdbc.url."""
    spark, log = warehouse.spark, warehouse.sensor_log
    sensors.load_csv_to_database(
        spark, options.sensor_landing, Database.from_settings(spark), log
    )


def _publish_layers(warehouse: Warehouse, options: Options) -> None:
    """Upsert the forecast and TRUSTED tables over JDBC, using all of RAW or a date range."""
    database = Database.from_settings(warehouse.spark)
    responses_df = read_responses(warehouse.spark, options.forecast_landing)
    raw_df = warehouse.raw.read(_get_date_slices(options))
    publish_layers(
        raw_df, responses_df, database, warehouse, _resolve_current_time(options)
    )


def _build_clean(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the clean layer and the quarantine table from all of RAW."""
    input_dfs = map(
        warehouse.spark.read.parquet, (options.registry, options.observations)
    )
    build_clean_layer(warehouse, *input_dfs)


def _build_trusted(warehouse: Warehouse, options: Options) -> None:
    """Upsert RAW into TRUSTED, optionally limited to a date range."""
    if options.dates:
        trusted.backfill_trusted(
            warehouse.raw,
            warehouse.trusted,
            *options.dates,
            _resolve_current_time(options),
        )
    else:
        trusted.raw_to_trusted(
            warehouse.raw, warehouse.trusted, _resolve_current_time(options)
        )


def _build_kpis(warehouse: Warehouse, options: Options) -> None:
    """Refresh the REFINED daily KPIs from RAW, optionally limited to a date range."""
    refined.refresh_daily_kpis(warehouse, warehouse.raw.read(_get_date_slices(options)))


def _first_load(warehouse: Warehouse, options: Options) -> None:
    """Create the layers, load sensor CSV files, and build TRUSTED."""
    layers.landing_to_trusted(
        warehouse, options.sensor_landing, _resolve_current_time(options)
    )


def _refresh_all(warehouse: Warehouse, options: Options) -> None:
    """Process both feeds through RAW and TRUSTED into the REFINED daily conditions."""
    registry_df = warehouse.spark.read.parquet(options.registry)
    layers.refresh_all_layers(
        warehouse,
        options.sensor_landing,
        options.forecast_landing,
        registry_df,
        _resolve_current_time(options),
    )


def _scheduled_run(warehouse: Warehouse, options: Options) -> None:
    """Incrementally load the sensor and forecast files that arrived since the last run."""
    scheduled.run_ingestion(
        warehouse,
        options.sensor_landing,
        options.forecast_landing,
        options.progress,
        trusted_clock=_resolve_current_time(options) if options.with_trusted else None,
        retry_delay=timedelta(minutes=options.retry_minutes),
    )


def _follow_sensors(warehouse: Warehouse, options: Options) -> None:
    """Stream sensor CSV files from the landing directory into RAW and TRUSTED."""
    landing_dir = options.sensor_landing
    clock = partial(_resolve_current_time, options)
    feeds.await_feed(
        feeds.follow_sensor_feed(
            warehouse, landing_dir, _build_progress(options), clock
        )
    )


def _follow_forecast(warehouse: Warehouse, options: Options) -> None:
    """Stream forecast responses from the landing directory into the forecast table."""
    landing_dir = options.forecast_landing
    feeds.await_feed(
        feeds.follow_forecast_feed(warehouse, landing_dir, _build_progress(options))
    )


def _follow_readings(warehouse: Warehouse, options: Options) -> None:
    """Run a stateful streaming job over individual readings."""
    start_query, output_table = _READING_JOBS[options.job]
    stream_df = readings.stream_readings(
        warehouse.spark, options.readings, options.max_files
    )
    start_query(
        stream_df, warehouse.table(output_table), _build_progress(options)
    ).awaitTermination()


_STREAM_OPTIONS = ("--progress", "--every", "--max-files")
_FEED_OPTIONS = ("--sensor-landing", "--forecast-landing")

_JOBS: dict[str, tuple[Callable[[Warehouse, Options], None], tuple[str, ...]]] = {
    "setup": (_setup, ()),
    "ingest-sensors": (_ingest_sensors, ("--sensor-landing", "--resume")),
    "ingest-forecast": (_ingest_forecast, ("--forecast-landing",)),
    "load-database": (_load_database, ("--sensor-landing",)),
    "publish-layers": (_publish_layers, ("--forecast-landing", "--dates", "--clock")),
    "build-clean": (_build_clean, ("--registry", "--observations")),
    "build-trusted": (_build_trusted, ("--dates", "--clock")),
    "build-kpis": (_build_kpis, ("--dates",)),
    "first-load": (_first_load, ("--sensor-landing", "--clock")),
    "refresh-all": (_refresh_all, (*_FEED_OPTIONS, "--registry", "--clock")),
    "scheduled-run": (
        _scheduled_run,
        (*_FEED_OPTIONS, "--progress", "--with-trusted", "--retry-minutes", "--clock"),
    ),
    "follow-sensors": (
        _follow_sensors,
        ("--sensor-landing", *_STREAM_OPTIONS, "--clock"),
    ),
    "follow-forecast": (_follow_forecast, ("--forecast-landing", *_STREAM_OPTIONS)),
    "follow-readings": (_follow_readings, ("--job", "--readings", *_STREAM_OPTIONS)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldlake")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, flags) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--warehouse", required=True, help="catalog database of the layers"
        )
        job_parser.add_argument(
            "--location", help="where to create that database if it is absent"
        )
        for flag in (*flags, "--slice-minutes"):
            job_parser.add_argument(flag, **_OPTIONS[flag])

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query; its inputs never change."
    )
    query_parser.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--snapshot", help="folder with one Parquet table per input"
    )
    source_group.add_argument(
        "--warehouse", help="catalog database that holds the inputs"
    )
    for flag, table in _INPUT_FOLDERS.items():
        query_parser.add_argument(
            flag, dest=table, help=f"with --warehouse: {_OPTIONS[flag]['help']}"
        )
    query_parser.add_argument(
        "--output", help="new folder for the result; without it some rows are shown"
    )
    return parser


def _run_query(spark: SparkSession, options: Options) -> None:
    input_dirs = {table: getattr(options, table) for table in _INPUT_FOLDERS.values()}
    source = options.snapshot or warehouse_source(options.warehouse, **input_dirs)
    with warnings.catch_warnings(action="error", category=RunRejected):
        result_df = discover_queries()[options.name](spark, source)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30}{query.__doc__}")
        return 0

    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    if options.warehouse:
        # Use the Hive metastore so tables persist after the process exits.
        spark_conf.setdefault("spark.sql.catalogImplementation", "hive")
    spark = spark or build_session(f"fieldlake {options.command}", spark_conf)
    try:
        if options.command == "query":
            _run_query(spark, options)
        else:
            job, _ = _JOBS[options.command]
            slice_length = options.slice_minutes * MINUTE
            job(
                Warehouse(spark, options.warehouse, options.location, slice_length),
                options,
            )
    except (
        KeyConflictError,
        MetricOverflowError,
        MissingSettingError,
        RunRejected,
    ) as exc:
        logger.error("%s", exc)
        return 1
    return 0

"""The job for a scheduler to call every three hours."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.conform import Clock
from fieldlake.session import require_settings, run_concurrently
from fieldlake.sources import folders
from fieldlake.sources.tables import Warehouse
from fieldlake.streaming.feeds import (
    await_feed,
    follow_forecast_feed,
    follow_sensor_feed,
)
from fieldlake.streaming.progress import Progress

logger = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)


def run_ingestion(
    warehouse: Warehouse,
    sensor_landing: str,
    forecast_landing: str,
    progress_folder: str,
    run_no: int | None = None,
    trusted_clock: Clock | None = None,
    retry_delay: timedelta = RETRY_DELAY,
) -> None:
    """Load whatever has landed since the last run, however long ago that was.

    The two feeds load side by side. One that fails is tried once more, and its error is raised only
    after the other has finished. ``progress_folder`` remembers the handled inputs, so they are not
    read again. With ``trusted_clock``, TRUSTED is brought up to date as well.
    """
    require_settings(
        sensor_landing=sensor_landing,
        forecast_landing=forecast_landing,
        progress_folder=progress_folder,
    )
    spark = warehouse.spark
    run_no = (
        run_no
        or (read_ingestion_log(warehouse).agg(F.max("run_no")).first()[0] or 0) + 1
    )

    def sensors() -> None:
        if folders.exists(spark, sensor_landing):
            clock = (lambda: trusted_clock) if trusted_clock else None
            progress = Progress(f"{progress_folder}/sensor")
            await_feed(
                follow_sensor_feed(warehouse, sensor_landing, progress, clock, run_no)
            )

    def forecasts() -> None:
        if folders.exists(spark, forecast_landing):
            progress = Progress(f"{progress_folder}/forecast")
            await_feed(
                follow_forecast_feed(warehouse, forecast_landing, progress, run_no)
            )

    run_concurrently(
        spark, *(_with_retry(task, retry_delay) for task in (sensors, forecasts))
    )


def read_ingestion_log(warehouse: Warehouse) -> DataFrame:
    """Both load logs, told apart by ``feed``."""
    sensor = warehouse.sensor_log.read().select(F.lit("sensor").alias("feed"), "*")
    forecast = warehouse.forecast_log.read().select(
        F.lit("forecast").alias("feed"), "*"
    )
    return sensor.unionByName(forecast)


def _with_retry(task: Callable[[], None], delay: timedelta) -> Callable[[], None]:
    def attempt_twice() -> None:
        try:
            task()
        except Exception:
            logger.exception(
                "loading %s failed; trying again in %s", task.__name__, delay
            )
            time.sleep(delay.total_seconds())
            task()

    return attempt_twice

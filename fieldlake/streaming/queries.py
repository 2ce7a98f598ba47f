"""Named queries for the streaming jobs.

Each query replays a full snapshot table in arrival order over several micro-batches. The stream
stops after each micro-batch and restarts from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldlake.functions.times import moment
from fieldlake.operators.conform import Clock
from fieldlake.plans.sandbox import Sandbox, refusal_reported
from fieldlake.schemas import TableSpec
from fieldlake.session import run_concurrently
from fieldlake.sources.snapshot import SNAPSHOT_CLOCK
from fieldlake.sources.tables import Table
from fieldlake.streaming import readings
from fieldlake.streaming.progress import Progress

NUM_MICRO_BATCHES = 3


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings per field and metric over three-hour windows that slide hourly."""
    spec = readings.WINDOW_METRICS
    return _replay_readings(
        spark, data_dir, readings.follow_window_metrics, spec
    ).read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate measurements that loggers resend under new ids."""
    return _replay_readings(
        spark, data_dir, readings.drop_resends, readings.MEASUREMENTS
    ).read()


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per episode of critical readings."""
    spec = readings.CRITICAL_BURSTS
    bursts = _replay_readings(spark, data_dir, readings.follow_critical_readings, spec)
    return readings.get_critical_alerts(bursts)


def split_into_micro_batches(
    df: DataFrame, arrival_column: str, num_batches: int = NUM_MICRO_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by ``arrival_column``, with nulls in the last one."""
    arrival_time = F.col(arrival_column)
    quantiles = F.percentile_approx(
        arrival_time, [i / num_batches for i in range(1, num_batches)], 100
    )
    boundaries = sorted(set(df.agg(quantiles.cast("array<string>")).first()[0] or []))
    batches, remaining = [], df
    for boundary in map(moment, boundaries):
        batches.append(remaining.filter(arrival_time <= boundary))
        remaining = df.filter((arrival_time > boundary) | arrival_time.isNull())
    return [*batches, remaining]


def _replay_readings(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, Table, Progress], StreamingQuery],
    output: TableSpec,
) -> Table:
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.warehouse.table(output)
    input_folder = sandbox.scratch.path("readings")
    for batch_df in split_into_micro_batches(
        sandbox.snapshot.readings, "ingestion_timestamp"
    ):
        batch_df.select(readings.MEASUREMENTS.names).write.mode("append").parquet(
            input_folder
        )
        stream = readings.stream_readings(spark, input_folder)
        start(stream, table, Progress(sandbox.progress_folder)).awaitTermination()
    return table

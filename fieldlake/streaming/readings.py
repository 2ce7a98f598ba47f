"""Stateful streaming jobs over individual readings.

Loggers deliver readings days late and out of order, and none may be dropped, so there is no
watermark. Every key includes a timestamp, which spreads a high-volume field's state across all
partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldlake.functions.aggregates import mean
from fieldlake.functions.status import is_critical, is_metric_in, stress_status
from fieldlake.functions.times import SECOND
from fieldlake.metrics import CRITICAL_LOW, STRESS_METRICS
from fieldlake.operators import records
from fieldlake.operators.series import find_bursts
from fieldlake.schemas import (
    RECORD_KEY,
    SENSOR_KEY,
    TIMESTAMP,
    TableSpec,
    unconstrained_columns,
)
from fieldlake.sources import folders
from fieldlake.sources.tables import Table, quote_identifier
from fieldlake.streaming.progress import Progress, append_exactly_once, upsert_stream

ALERT_GAP = timedelta(hours=3)

_ALERT_KEY = (*SENSOR_KEY, "status")
_ALERT_AGGREGATIONS = {"readings": F.sum, "lowest": F.min, "highest": F.max}
_ALERTS_SQL = f"""
SELECT field_id, measurement_type, status,
       min(started_at) AS started_at, max(ended_at) AS ended_at, sum(readings) AS readings,
       if(status = '{CRITICAL_LOW}', min(lowest), max(highest)) AS extreme_value
FROM (
    SELECT *, count_if(started_at - lag(ended_at) OVER in_order
                       > INTERVAL {ALERT_GAP // SECOND} SECONDS) OVER in_order AS episode
    FROM {{bursts}}
    WINDOW in_order AS (PARTITION BY field_id, measurement_type, status ORDER BY period)
)
GROUP BY field_id, measurement_type, status, episode
"""
_VALUE_TYPE = "decimal(10,2)"

WINDOW_METRICS = TableSpec(
    name="window_metrics",
    comment="Three-hour figures per field and metric, sliding by the hour.",
    columns=unconstrained_columns(
        field_id="string",
        measurement_type="string",
        window_start=TIMESTAMP,
        readings="bigint",
        min_value=_VALUE_TYPE,
        max_value=_VALUE_TYPE,
        mean_value="double",
    ),
    key=(*SENSOR_KEY, "window_start"),
    dated_by="window_start",
)

MEASUREMENTS = TableSpec(
    name="distinct_measurements",
    comment="Each measurement once, however often it was sent.",
    columns=unconstrained_columns(
        field_id="string",
        event_timestamp=TIMESTAMP,
        measurement_type="string",
        value=_VALUE_TYPE,
        unit="string",
        reading_id="string",
    ),
    key=(*RECORD_KEY, "measurement_type", "value", "unit"),
)

CRITICAL_BURSTS = TableSpec(
    name="critical_bursts",
    comment="Critical readings per sensor, status and three hours: the pieces of alerts.",
    columns=unconstrained_columns(
        field_id="string",
        measurement_type="string",
        status="string",
        period=TIMESTAMP,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        readings="bigint",
        lowest=_VALUE_TYPE,
        highest=_VALUE_TYPE,
    ),
    key=(*_ALERT_KEY, "period"),
    dated_by="period",
)


def stream_readings(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream readings from the Parquet files in ``folder``, with only the columns the jobs use."""
    return folders.build_file_stream_reader(spark, MEASUREMENTS.ddl, max_files).parquet(
        folder
    )


def follow_conditions(
    readings: DataFrame, table: Table, progress: Progress
) -> StreamingQuery:
    """Upsert pivoted records with status labels into a ``CONDITIONS`` table."""
    unknown_types = F.collect_set(F.when(~is_metric_in(), F.col("measurement_type")))
    type_count = F.bit_count(records.known_types_bitmask()) + F.size(unknown_types)
    pivoted = readings.groupBy(*RECORD_KEY).agg(
        *records.max_per_metric(),
        F.count("*").alias("reading_count"),
        records.is_complete(type_count).alias("is_record_complete"),
    )
    return upsert_stream(records.with_statuses(pivoted), table, progress)


def follow_window_metrics(
    readings: DataFrame, table: Table, progress: Progress
) -> StreamingQuery:
    """Upsert sliding-window aggregates into a ``WINDOW_METRICS`` table."""
    window_metrics = (
        records.filter_non_null_readings(readings)
        .groupBy(*SENSOR_KEY, F.window("event_timestamp", "3 hours", "1 hour"))
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            mean("value").alias("mean_value"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
    return upsert_stream(window_metrics, table, progress)


def drop_resends(
    readings: DataFrame, table: Table, progress: Progress
) -> StreamingQuery:
    """Append deduplicated measurements to a ``MEASUREMENTS`` table, keeping the first to arrive."""
    deduplicated = readings.select(MEASUREMENTS.names).dropDuplicates(
        list(MEASUREMENTS.key)
    )
    return append_exactly_once(deduplicated, table, progress)


def follow_critical_readings(
    readings: DataFrame, table: Table, progress: Progress
) -> StreamingQuery:
    """Maintain a ``CRITICAL_BURSTS`` table and the ``critical_alerts`` view over it.

    A late reading can merge two alerts, but it only updates one burst, so no row is retracted.
    """
    value = F.col("value")
    critical_readings = (
        records.filter_non_null_readings(readings, STRESS_METRICS)
        .withColumn("status", stress_status())
        .filter(is_critical(F.col("status")))
        .withColumns({"readings": F.lit(1), "lowest": value, "highest": value})
    )
    bursts = find_bursts(critical_readings, _ALERT_KEY, ALERT_GAP, _ALERT_AGGREGATIONS)
    table.create()
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(_get_alerts_view_name(table))} AS "
        + _ALERTS_SQL.format(bursts=quote_identifier(table.name))
    )
    return upsert_stream(bursts, table, progress)


def get_critical_alerts(bursts: Table) -> DataFrame:
    """Return one row per episode of critical readings so far, including ongoing episodes."""
    bursts.spark.catalog.refreshTable(bursts.name)
    return bursts.spark.table(_get_alerts_view_name(bursts))


def _get_alerts_view_name(bursts: Table) -> str:
    return bursts.name.removesuffix(CRITICAL_BURSTS.name) + "critical_alerts"

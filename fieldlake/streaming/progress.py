"""Trigger, checkpoint and sink helpers for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldlake.session import cached, is_local, set_defaults, temporary_defaults
from fieldlake.sources import folders
from fieldlake.sources.tables import Table

_MIN_CLUSTER_TASKS = 200

# Late readings are never dropped, so state is unbounded and should be stored on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming query.

    ``folder`` is the checkpoint location and must be accessible to all executors. ``every`` is the
    trigger interval, such as ``"10 minutes"``; if unset, the query processes the available data and
    stops. ``max_files`` limits the files per micro-batch, deferring the rest to later batches.
    """

    folder: str
    every: str | None = None
    max_files: int | None = None


def for_each_micro_batch(
    stream: DataFrame, config: Progress, process_batch: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch id.

    An interrupted micro-batch is reprocessed.
    """
    writer = _build_stream_writer(stream, config).outputMode("update")
    with _stream_defaults(stream.sparkSession):
        return writer.foreachBatch(process_batch).start()


def get_micro_batch_files(
    spark: SparkSession, config: Progress, batch_id: int
) -> DataFrame:
    """Read the ``uri`` and ``modified`` time of a micro-batch's input files from the checkpoint.

    Unlike the micro-batch's rows, the result includes zero-byte files.
    """
    offset_paths = [
        f"{config.folder}/offsets/{n}" for n in (batch_id - 1, batch_id) if n >= 0
    ]
    end_offsets = (
        spark.read.schema("logOffset bigint").json(offset_paths).dropna().collect()
    )
    previous_offset, current_offset = sorted(
        [-1, *(offset for (offset,) in end_offsets)]
    )[-2:]
    log_paths = (
        f"{config.folder}/sources/0/{offset}"
        for offset in range(previous_offset + 1, current_offset + 1)
    )
    return (
        spark.read.schema("path string, timestamp bigint, batchId bigint")
        .json(
            [
                path if folders.exists(spark, path) else f"{path}.compact"
                for path in log_paths
            ]
        )
        .filter(F.col("batchId") > previous_offset)
        .select(
            F.col("path").alias("uri"),
            F.timestamp_millis("timestamp").alias("modified"),
        )
    )


def upsert_stream(
    aggregate: DataFrame, table: Table, config: Progress
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into ``table``.

    The stream emits totals rather than deltas, so replaying a micro-batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            table.upsert(batch_df)

    table.create()
    return for_each_micro_batch(aggregate, config, upsert_batch)


def append_exactly_once(
    stream: DataFrame, table: Table, config: Progress
) -> StreamingQuery:
    """Append a stream to a table using Spark's file sink, which commits each micro-batch once."""
    table.create()
    writer = _build_stream_writer(table.in_stored_layout(stream), config).format(
        "parquet"
    )
    with _stream_defaults(stream.sparkSession):
        return writer.partitionBy(*table.partition_types()).toTable(table.name)


def _build_stream_writer(stream: DataFrame, config: Progress) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", config.folder)
    if config.every:
        return writer.trigger(processingTime=config.every)
    return writer.trigger(availableNow=True)


def _stream_defaults(spark: SparkSession) -> AbstractContextManager:
    # The state partition count is fixed at first start, when a cluster may still be scaling up.
    cores = spark.sparkContext.defaultParallelism
    parallelism = cores if is_local(spark) else max(cores, _MIN_CLUSTER_TASKS)
    # By default, Spark launches one listing task per new file.
    set_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
    return temporary_defaults(
        spark, {**_ROCKSDB_STATE_SETTINGS, "spark.sql.shuffle.partitions": parallelism}
    )

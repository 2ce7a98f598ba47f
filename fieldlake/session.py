"""Spark session configuration and execution helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DUPLICATE_JSON_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# In compressed bytes, as estimated by Spark. Sorting and grouping need far more memory than this.
_BYTES_PER_SORTING_TASK = 16 << 20

# Estimates for joins and tables without statistics exceed this, regardless of actual size.
_MAX_RELIABLE_ESTIMATE_BYTES = 1 << 38

# Performance tuning only: none of these settings affects results.
DEFAULTS = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached incremental batches by data volume.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Landing folders hold many small files, so pack more of them into each task.
    "spark.sql.files.openCostInBytes": "1m",
    # JSON compresses well but is slow to parse, so preserve parallelism even for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


class MissingSettingError(ValueError):
    """Raised when a job is started without a required setting."""


def require_settings(**settings: object) -> None:
    """Fail fast with an error that lists every missing or empty setting."""
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise MissingSettingError(f"missing required settings: {', '.join(missing)}")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for non-interactive jobs, applying any extra ``settings``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    set_defaults(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_defaults(
    spark: SparkSession, defaults: Mapping[str, object] = DEFAULTS
) -> list[str]:
    """Apply defaults for settings that are not explicitly set, and return the applied keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(defaults[key]))
    return unset_keys


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value, so that valid inputs are not rejected."""
    set_defaults(spark, {_DUPLICATE_JSON_KEYS_SETTING: "true"})
    if spark.conf.get(_DUPLICATE_JSON_KEYS_SETTING).lower() != "true":
        raise MissingSettingError(
            f"{_DUPLICATE_JSON_KEYS_SETTING} must be true, or unset"
        )


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` in a ``with`` block. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_for_fanout(rows: DataFrame) -> DataFrame:
    """Repartition before a fan-out, since Spark would size tasks by the smaller input."""
    return rows.repartition(_get_shuffle_partitions(rows.sparkSession))


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Return a partition count that keeps the data sorted per task bounded as the input grows.

    Falls back to the session's shuffle partition count if the size estimate is unreliable.
    """
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    if size_bytes > _MAX_RELIABLE_ESTIMATE_BYTES:
        return _get_shuffle_partitions(spark)
    return max(
        size_bytes // _BYTES_PER_SORTING_TASK + 1, spark.sparkContext.defaultParallelism
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when statistics are missing."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent tasks concurrently. A failure is raised only after all tasks finish."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]

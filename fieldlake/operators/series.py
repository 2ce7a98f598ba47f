"""Skew-resistant window operations on time series of any length.

A window over a whole series would send a field holding a third of all readings to a single task.
Instead, each series is split into time slices that are processed independently. Only the boundary
rows are then combined per series, so their number is bounded by the time range, not the data volume.

The ``inside`` column holds the slice number for interior rows and null for boundary rows.
Partitioning a window by series and ``inside`` therefore keeps interior rows in their own slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fieldlake.functions.times import floor_time, step_number
from fieldlake.session import estimate_sort_partitions, repartition_for_fanout

SLICE_SETTING = "spark.fieldlake.series.sliceMinutes"
DEFAULT_SLICE_MINUTES = 60

_STEPS_PER_ARRAY = 4096

# Maps each column of a run to the function that merges its partial aggregates: sum, min or max.
Aggregations = Mapping[str, Callable[[str], Column]]


def slice_number(spark: SparkSession, timestamp: Column) -> Column:
    """Return the slice number for ``timestamp``. The slice length never affects query results."""
    slice_minutes = int(spark.conf.get(SLICE_SETTING, str(DEFAULT_SLICE_MINUTES)))
    return step_number(timestamp, timedelta(minutes=slice_minutes))


def with_slice(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("slice", slice_number(df.sparkSession, F.col(time_col)))


def with_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    offsets: Mapping[str, int],
    order_by: Sequence[str] = ("event_timestamp",),
    keep: Column | None = None,
) -> DataFrame:
    """Add lead or lag structs of ``columns``, which are null past either end of the series.

    ``offsets`` maps output names to row offsets: ``{"next": 1}`` adds the next point as ``next``.
    ``order_by`` is a timestamp column followed by enough columns to break all ties. ``keep``
    filters the result and is applied as early as possible.
    """
    values = F.struct(*columns)
    max_offset = max(abs(offset) for offset in offsets.values())
    slice_window = Window.partitionBy("slice", *keys).orderBy(*order_by)
    boundary_window = Window.partitionBy("inside", *keys).orderBy(*order_by)
    keep = F.lit(True) if keep is None else keep
    slice_neighbours = {
        name: F.lead(values, offset).over(slice_window)
        for name, offset in offsets.items()
    }
    resolved_neighbours = {
        name: F.coalesce(
            name,
            F.when(
                _is_at_slice_boundary(), F.lead(values, offset).over(boundary_window)
            ),
        )
        for name, offset in offsets.items()
    }
    return (
        with_slice(points, order_by[0])
        .withColumns(
            {
                **slice_neighbours,
                "inside": _slice_unless_near_edge(slice_window, max_offset),
            }
        )
        .filter(_is_at_slice_boundary() | keep)
        .withColumns(resolved_neighbours)
        .filter(keep)
        .drop("slice", "inside")
    )


def find_runs(
    points: DataFrame,
    keys: Sequence[str],
    state_col: str,
    aggregations: Aggregations,
    max_gap: timedelta | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive points with the same ``state_col`` (gaps and islands).

    A gap longer than ``max_gap`` also ends a run. Returns the keys, ``state_col``, ``started_at``,
    ``ended_at`` and the ``aggregations``. ``event_timestamp`` must be unique within a series.
    ``keep`` filters the result and is applied as early as possible.

    The partition count is estimated from the source size. Points compress so well that sizing by
    shuffle bytes, as Spark does, would leave one task to sort and group millions of them.
    """
    event_time = F.col("event_timestamp")
    num_partitions = estimate_sort_partitions(points)
    slice_keys = ["slice", *keys]
    boundary_keys = ["inside", *keys]
    slice_window = _ordered_window(slice_keys)
    boundary_window = _ordered_window(boundary_keys)
    keep = F.lit(True) if keep is None else keep

    def continues_run(window: WindowSpec) -> Column:
        is_same_state = F.col(state_col).eqNullSafe(F.lag(state_col).over(window))
        return (
            is_same_state
            if max_gap is None
            else is_same_state & _is_within_gap(max_gap, window)
        )

    def max_if_no_nulls(name: str) -> Column:
        return F.when(F.count(name) == F.count("*"), F.max(name))

    spans = (
        with_slice(points, "event_timestamp")
        .repartition(num_partitions, *slice_keys)
        .withColumns({"started_at": event_time, "ended_at": event_time})
        .withColumn("inside", _slice_unless_near_edge(slice_window, 1))
    )
    partial_aggs = {**aggregations, "inside": max_if_no_nulls}
    partial_runs = _merge_spans(
        spans,
        slice_keys,
        continues_run(slice_window),
        partial_aggs,
        state_col,
        keep=_is_at_slice_boundary() | keep,
    ).repartition(num_partitions, *boundary_keys)
    crosses_slice = continues_run(boundary_window) & (
        F.col("slice") != F.lag("slice").over(boundary_window)
    )
    return _merge_spans(
        partial_runs, boundary_keys, crosses_slice, aggregations, state_col, keep=keep
    ).drop("inside")


def find_bursts(
    events: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregations: Aggregations,
) -> DataFrame:
    """Aggregate events per ``period``, a tumbling window of length ``max_gap``.

    No gap within a period can exceed ``max_gap``. This is a plain aggregation, so it supports
    partial aggregation before the shuffle and also runs on a stream.
    """
    event_time = F.col("event_timestamp")
    return events.groupBy(*keys, floor_time(event_time, max_gap).alias("period")).agg(
        F.min(event_time).alias("started_at"),
        F.max(event_time).alias("ended_at"),
        *_build_agg_exprs(aggregations),
    )


def join_bursts(
    bursts: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregations: Aggregations,
) -> DataFrame:
    """Merge the output of :func:`find_bursts` into episodes."""
    return _merge_spans(
        bursts, keys, _is_within_gap(max_gap, _ordered_window(keys)), aggregations
    )


def find_episodes(
    events: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregations: Aggregations,
) -> DataFrame:
    """Sessionize events into episodes whose consecutive events are at most ``max_gap`` apart."""
    return join_bursts(
        find_bursts(events, keys, max_gap, aggregations), keys, max_gap, aggregations
    )


def explode_steps(
    df: DataFrame, output_col: str, start: Column, num_steps: Column, step: timedelta
) -> DataFrame:
    """Explode each row into ``num_steps`` timestamps, beginning at ``start`` and ``step`` apart.

    Adds the timestamp as ``output_col`` and its zero-based ``step_index``. The explode runs in two
    stages, so a timestamp that is off by centuries produces neither a huge array nor a huge task.
    """
    step_count = F.col("step_count")
    chunk_start = F.col("step_chunk")
    chunk_starts = F.sequence(F.lit(0), step_count - 1, F.lit(_STEPS_PER_ARRAY))
    indexes = F.sequence(
        chunk_start, F.least(chunk_start + _STEPS_PER_ARRAY, step_count) - 1
    )
    ranges = df.withColumns({output_col: start, "step_count": num_steps})
    return (
        repartition_for_fanout(
            ranges.withColumn(
                "step_chunk", F.explode(F.when(step_count > 0, chunk_starts))
            )
        )
        .withColumn("step_index", F.explode(indexes))
        .withColumn(output_col, F.col(output_col) + F.lit(step) * F.col("step_index"))
        .drop("step_count", "step_chunk")
    )


def _ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("started_at")


def _slice_unless_near_edge(window: WindowSpec, offset: int) -> Column:
    return F.when(
        F.lag("slice", offset).over(window).isNotNull(),
        F.lead("slice", offset).over(window),
    )


def _is_at_slice_boundary() -> Column:
    return F.col("inside").isNull()


def _is_within_gap(max_gap: timedelta, window: WindowSpec) -> Column:
    return F.col("started_at") - F.lag("ended_at").over(window) <= F.lit(max_gap)


def _build_agg_exprs(aggregations: Aggregations) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]


def _merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    continues_run: Column,
    aggregations: Aggregations,
    *group_cols: str,
    keep: Column | None = None,
) -> DataFrame:
    """Merge each span into the previous one where ``continues_run`` holds, then filter by ``keep``.

    Single-span runs are filtered before aggregating, so discarded ones use no aggregation memory.
    """
    keep = F.lit(True) if keep is None else keep
    cumulative_window = _ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_singleton = (F.col("starts") == 1) & (
        F.lead("starts", 1, 1).over(_ordered_window(keys)) == 1
    )
    return (
        spans.withColumn("starts", F.when(continues_run, 0).otherwise(1))
        .withColumns(
            {"run": F.sum("starts").over(cumulative_window), "alone": is_singleton}
        )
        .filter(~F.col("alone") | keep)
        .groupBy(*keys, "run", *group_cols)
        .agg(
            *_build_agg_exprs({"started_at": F.min, "ended_at": F.max, **aggregations})
        )
        .filter(keep)
        .drop("run")
    )

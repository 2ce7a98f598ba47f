"""Fault detection on individual sensor time series."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.metrics import GRADUAL_METRICS
from fieldlake.operators.records import to_series_points
from fieldlake.operators.series import find_runs, with_neighbours
from fieldlake.schemas import SENSOR_KEY

_NEIGHBOUR_OFFSETS = {"second_before": -2, "before": -1, "after": 1, "second_after": 2}


def find_stuck_sensors(readings: DataFrame, min_points: int = 12) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive identical values per sensor."""
    points = to_series_points(readings, GRADUAL_METRICS).withColumn("points", F.lit(1))
    is_long_run = F.col("points") >= min_points
    runs = find_runs(points, SENSOR_KEY, "value", {"points": F.sum}, keep=is_long_run)
    return runs.select(*SENSOR_KEY, "started_at", "ended_at", "points", "value")


def find_sensor_spikes(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Find points that differ from their centred five-point median by more than ``threshold``."""
    value = F.col("value")
    neighbours = [F.col(f"{name}.value") for name in _NEIGHBOUR_OFFSETS]
    median = F.sort_array(F.array(value, *neighbours))[2]
    is_spike = reduce(and_, (v.isNotNull() for v in neighbours)) & (
        F.abs(value - median) > threshold
    )
    points = to_series_points(readings, GRADUAL_METRICS)
    spikes = with_neighbours(
        points, SENSOR_KEY, ["value"], _NEIGHBOUR_OFFSETS, keep=is_spike
    )
    return spikes.select(
        *SENSOR_KEY, "event_timestamp", value, median.alias("local_median")
    )

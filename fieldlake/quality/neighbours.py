"""Detect sensor faults by comparing readings with those of nearby fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.times import HOUR, floor_time, utc_offset
from fieldlake.metrics import AIR_TEMPERATURE, Metric
from fieldlake.operators.joins import join_summary
from fieldlake.operators.quantiles import percentile, value_at_rank, with_ranks
from fieldlake.operators.records import filter_non_null_readings
from fieldlake.operators.spatial import (
    DENSE_SITE_THRESHOLD,
    SiteGrid,
    get_geolocated_fields,
)
from fieldlake.schemas import SENSOR_KEY
from fieldlake.sources.folders import ScratchFolder


def compute_hourly_medians(
    readings: DataFrame, fields: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Return each sensor's lower median ``value`` per UTC hour, joined with its field's columns.

    Fields without a ``utc_offset_minutes`` are excluded.
    """
    hour = floor_time(F.col("event_timestamp") - utc_offset(), HOUR).alias("hour_utc")
    sensor_hour_key = ["hour_utc", *SENSOR_KEY]
    utc_offsets = fields.select("field_id", "utc_offset_minutes").dropna()
    value_counts = (
        join_summary(
            filter_non_null_readings(readings, metrics), utc_offsets, "field_id"
        )
        .groupBy(hour, *SENSOR_KEY, "value")
        .count()
    )
    return (
        with_ranks(value_counts, sensor_hour_key)
        .groupBy(sensor_hour_key)
        .agg(percentile(50).alias("value"))
        .join(fields, "field_id")
    )


def neighbour_check(
    readings: DataFrame,
    registry: DataFrame,
    scratch: ScratchFolder,
    radius_km: float = 10,
    tolerance_c: int = 4,
    crowded: int = DENSE_SITE_THRESHOLD,
) -> DataFrame:
    """Compare each field's hourly air temperature with the median of at least two nearby fields.

    Medians are computed once per neighbourhood from the value counts in its grid cells. The counts
    include the field itself; excluding it shifts the median by at most one rank.
    """
    hourly_temps = scratch.save(
        compute_hourly_medians(
            readings, get_geolocated_fields(registry), [AIR_TEMPERATURE]
        ).select("field_id", "hour_utc", "value", "site", "point")
    )
    grid = SiteGrid(hourly_temps, radius_km, crowded=crowded)
    value_counts = (
        hourly_temps.withColumn("node", F.explode(grid.nodes_holding()))
        .groupBy("hour_utc", "node", "value")
        .count()
    )
    neighbourhoods = scratch.save(grid.neighbourhoods())
    temps_with_neighbourhood = join_summary(
        hourly_temps, neighbourhoods.drop("nodes"), "site"
    )
    neighbourhood_nodes = neighbourhoods.select(
        "neighbourhood", F.explode("nodes").alias("node")
    ).distinct()
    neighbourhood_hour_key = ["neighbourhood", "hour_utc"]
    # This join fans out. The merge hint keeps it distributed by hour even for small inputs.
    neighbourhood_counts = (
        temps_with_neighbourhood.select(neighbourhood_hour_key)
        .distinct()
        .join(neighbourhood_nodes, "neighbourhood")
        .join(value_counts.hint("merge"), ["hour_utc", "node"])
    )
    median_rank = F.floor(F.col("total") / 2)
    medians = (
        with_ranks(neighbourhood_counts, neighbourhood_hour_key)
        .groupBy(neighbourhood_hour_key)
        .agg(
            (F.max("total") - 1).alias("neighbours"),
            value_at_rank(median_rank).alias("middle"),
            value_at_rank(median_rank + 1).alias("after_middle"),
        )
        .filter(F.col("neighbours") >= 2)
    )
    own_value = F.col("value")
    neighbour_median = F.when(
        own_value <= F.col("middle"), F.col("after_middle")
    ).otherwise(F.col("middle"))
    return temps_with_neighbourhood.join(medians, neighbourhood_hour_key).select(
        "field_id",
        "hour_utc",
        own_value.alias("own_value"),
        "neighbours",
        neighbour_median.alias("neighbour_median"),
        (F.abs(own_value - neighbour_median) > tolerance_c).alias("suspect"),
    )

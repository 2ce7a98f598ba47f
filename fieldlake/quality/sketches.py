"""Approximate fleet-wide statistics from mergeable sketches that pre-aggregate before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.times import event_date
from fieldlake.operators.records import filter_non_null_readings
from fieldlake.schemas import RECORD_KEY, SENSOR_KEY, TableSpec, unconstrained_columns

# A KLL sketch of this size has a rank error of about 0.1 percent.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2 ** 15 registers give distinct counts a standard error of 0.6 percent.
SKETCH_BITS = 15

DAILY_ACTIVITY = TableSpec(
    name="daily_activity",
    comment="HyperLogLog sketches of each day's records and sensors, to combine over any dates.",
    columns=unconstrained_columns(
        event_date="date",
        readings="bigint",
        record_sketch="binary",
        sensor_sketch="binary",
    ),
    key=("event_date",),
    dated_by="event_date",
)


def estimate_metric_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate each metric's quantiles per day and overall. Overall rows have a null date."""
    type_col = F.col("measurement_type")
    date_col = F.col("event_date")
    sketch = F.kll_sketch_agg_double(
        F.col("value").cast("double"), QUANTILE_SKETCH_SIZE
    )
    estimates = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        .cast("decimal(10,2)")
        .alias(name)
        for name, rank in QUANTILES.items()
    )
    return (
        filter_non_null_readings(readings)
        .groupBy(type_col, event_date())
        .agg(F.count("*").alias("readings"), sketch.alias("sketch"))
        .groupingSets([[type_col, date_col], [type_col]], type_col, date_col)
        .agg(
            F.sum("readings").alias("readings"),
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(type_col, date_col, "readings", *estimates)
    )


def build_daily_activity(readings: DataFrame) -> DataFrame:
    """Aggregate readings into daily counts and HyperLogLog sketches for ``DAILY_ACTIVITY``."""
    return readings.groupBy(event_date()).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(F.xxhash64(*RECORD_KEY), SKETCH_BITS).alias("record_sketch"),
        F.hll_sketch_agg(F.xxhash64(*SENSOR_KEY), SKETCH_BITS).alias("sensor_sketch"),
    )


def estimate_active_sensors(activity: DataFrame) -> DataFrame:
    """Estimate daily record and sensor counts, and trailing 7-day sensor counts, from sketches."""
    date_col = F.col("event_date")
    rolling_counts = (
        activity.withColumn(
            "event_date",
            F.explode(F.array(*(date_col + offset for offset in range(7)))),
        )
        .groupBy(date_col)
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sensor_sketch")).alias("sensors_7d")
        )
    )
    return activity.join(rolling_counts, "event_date").select(
        date_col,
        "readings",
        F.hll_sketch_estimate("record_sketch").alias("records"),
        F.hll_sketch_estimate("sensor_sketch").alias("sensors"),
        "sensors_7d",
    )

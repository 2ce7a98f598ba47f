"""Profiling and data quality checks for RAW readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.aggregates import mean
from fieldlake.functions.status import is_metric_in
from fieldlake.metrics import METRICS
from fieldlake.operators.records import is_complete, filter_non_null_readings
from fieldlake.schemas import RECORD_KEY, SENSOR_KEY


def profile_measurements(readings: DataFrame) -> DataFrame:
    """Compute statistics per source, type and unit to reveal unknown types and error codes."""
    return readings.groupBy("source_type", "measurement_type", "unit").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_distinct("field_id").alias("field_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        mean("value").alias("mean_value"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find measurements with conflicting values, and flag corrections lost by keeping the max."""
    latest = F.max(F.struct("ingestion_timestamp", "reading_id", "value"))
    return (
        readings.filter(F.col("value").isNotNull())
        .groupBy("event_timestamp", *SENSOR_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            latest["value"].alias("latest_value"),
        )
        .filter(F.col("min_value") < F.col("max_value"))
        .select(
            *RECORD_KEY,
            "measurement_type",
            "reading_count",
            "min_value",
            "max_value",
            "latest_value",
            (F.col("latest_value") < F.col("max_value")).alias("correction_lost"),
        )
    )


def find_incomplete_records(readings: DataFrame) -> DataFrame:
    """Find records with missing, null or unknown types, and mark misleading completeness flags."""
    measurement_type = F.col("measurement_type")
    has_value = F.col("value").isNotNull()
    types = sorted(metric.type for metric in METRICS)

    def concat_matching_types(condition: Callable[[Column], Column]) -> Column:
        return F.concat_ws(
            ",", *(F.when(condition(F.col(name)), name) for name in types)
        )

    # One flag per known type: true if it has a value, false if all values are null, null if absent.
    type_flags = readings.groupBy(*RECORD_KEY).agg(
        *(
            F.bool_or(F.when(measurement_type == name, has_value)).alias(name)
            for name in types
        )
    )
    unknown_by_record = (
        readings.filter(~is_metric_in())
        .groupBy(*RECORD_KEY)
        .agg(F.sort_array(F.collect_set(measurement_type)).alias("others"))
    )
    unknown_types = F.coalesce("others", F.array())
    complete_flag = is_complete(
        sum(F.col(name).isNotNull().cast("int") for name in types)
        + F.size(unknown_types)
    )
    has_all_values = F.least(*(F.coalesce(name, F.lit(False)) for name in types))
    return (
        type_flags.join(unknown_by_record, list(RECORD_KEY), "left")
        .filter(~has_all_values | F.col("others").isNotNull())
        .select(
            *RECORD_KEY,
            concat_matching_types(lambda flag: flag.isNull()).alias("missing_types"),
            concat_matching_types(lambda flag: ~flag).alias("null_types"),
            F.array_join(unknown_types, ",").alias("unknown_types"),
            complete_flag.alias("is_record_complete"),
            (complete_flag != has_all_values).alias("flag_misleads"),
        )
    )


def frequent_values(
    readings: DataFrame, percent: int = 5, min_readings: int = 50
) -> DataFrame:
    """Find values that make up at least ``percent`` of a sensor's readings, with exact counts.

    Only a sensor's top ``100 / percent`` values by frequency can qualify, and Spark applies that
    limit before shuffling by sensor.
    """
    readings = filter_non_null_readings(readings)
    occurrences = F.col("occurrences")
    frequency_window = Window.partitionBy(*SENSOR_KEY).orderBy(occurrences.desc())
    candidates = (
        readings.groupBy(*SENSOR_KEY, "value")
        .agg(F.count("*").alias("occurrences"))
        .filter(occurrences * 100 >= min_readings * percent)
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= 100 // percent)
    )
    totals = readings.groupBy(*SENSOR_KEY).agg(F.count("*").alias("readings"))
    return (
        candidates.join(
            totals.filter(F.col("readings") >= min_readings), list(SENSOR_KEY)
        )
        .filter(occurrences * 100 >= F.col("readings") * percent)
        .select(*SENSOR_KEY, "value", "readings", occurrences)
    )

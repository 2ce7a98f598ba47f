"""Reconciliation between the RAW and TRUSTED layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.times import event_date
from fieldlake.metrics import METRIC_COLUMNS, METRICS
from fieldlake.operators.merge import join_old_and_new
from fieldlake.operators.records import pivot_with_completeness, pivot_readings
from fieldlake.schemas import RECORD_KEY


def reconcile(
    readings: DataFrame, trusted: DataFrame, after_run: bool = False
) -> DataFrame:
    """Check per field that RAW contains exactly six readings for each TRUSTED row.

    With ``after_run``, TRUSTED is evaluated as if ``readings`` had been upserted. Missing and
    duplicate readings can cancel out, so ``balanced`` also requires every row to be complete.
    """
    records = pivot_with_completeness(readings).select(
        *RECORD_KEY, "reading_count", "is_record_complete"
    )
    is_upserted = F.lit(after_run) & F.col("new").isNotNull()
    old_complete = F.col("old.is_record_complete")
    new_complete = F.col("new.is_record_complete")
    counts = (
        join_old_and_new(
            trusted.select(*RECORD_KEY, "is_record_complete"), records, RECORD_KEY
        )
        .groupBy("field_id")
        .agg(
            F.zeroifnull(F.sum("new.reading_count")).alias("raw_rows"),
            F.count_if(is_upserted | F.col("old").isNotNull()).alias("trusted_rows"),
            F.count_if(F.when(is_upserted, new_complete).otherwise(old_complete)).alias(
                "complete_rows"
            ),
        )
    )
    trusted_rows = F.col("trusted_rows")
    is_balanced = (F.col("raw_rows") == trusted_rows * len(METRICS)) & (
        F.col("complete_rows") == trusted_rows
    )
    return counts.withColumn("balanced", is_balanced)


def build_change_report(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Count what upserting ``readings`` would insert, update and set to null, per field and day."""
    old, new = F.col("old"), F.col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    changed_flags = [
        is_matched & ~old[name].eqNullSafe(new[name]) for name in METRIC_COLUMNS
    ]
    nulled_flags = [
        is_matched & old[name].isNotNull() & new[name].isNull()
        for name in METRIC_COLUMNS
    ]
    existing = trusted.select(*RECORD_KEY, *METRIC_COLUMNS)
    return (
        join_old_and_new(existing, pivot_readings(readings), RECORD_KEY)
        .groupBy("field_id", event_date())
        .agg(
            F.count_if(old.isNull()).alias("inserts"),
            F.count_if(is_matched).alias("updates"),
            F.count_if(new.isNull()).alias("stored_only"),
            F.sum(sum(flag.cast("int") for flag in changed_flags)).alias(
                "changed_cells"
            ),
            F.sum(sum(flag.cast("int") for flag in nulled_flags)).alias("nulled_cells"),
        )
    )

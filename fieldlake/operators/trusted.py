"""Build and validate rows for TRUSTED, whose metric columns have lower precision than RAW."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.status import is_metric_in, classify_status
from fieldlake.functions.times import event_date
from fieldlake.metrics import DEFAULT_PHASE, METRICS, SOIL_MOISTURE, UNKNOWN
from fieldlake.operators.conform import Clock, assign_ids, stamp_audit_time
from fieldlake.operators.joins import join_summary
from fieldlake.operators.lookups import has_soil_status
from fieldlake.operators.merge import merge
from fieldlake.operators.records import (
    field_conditions,
    to_series_points,
    filter_affected_rows,
)
from fieldlake.schemas import FIELD_DAY_KEY, RECORD_KEY, TRUSTED
from fieldlake.sources.folders import ScratchFolder

logger = logging.getLogger(__name__)

_MAX_ERROR_EXAMPLES = 5


class MetricOverflowError(ValueError):
    """Raised to reject the whole run when ``count`` metric values overflow TRUSTED's columns."""

    def __init__(self, message: str, count: int | None = None):
        super().__init__(message)
        self.count = count


def find_overflowing_values(readings: DataFrame) -> DataFrame:
    """Return the values that overflow TRUSTED, checking only the maximum per record and metric."""
    return to_series_points(readings, METRICS).filter(_exceeds_precision())


def require_no_overflow(readings: DataFrame) -> None:
    """Raise :class:`MetricOverflowError` if any record overflows TRUSTED's columns.

    Usually no reading overflows, so Parquet statistics let the scan skip most row groups.
    """
    candidates = readings.filter(_exceeds_precision())
    if not candidates.count():
        return
    overflows = find_overflowing_values(filter_affected_rows(readings, candidates))
    if count := overflows.count():
        description = F.concat_ws(" ", *RECORD_KEY, "measurement_type", "value")
        examples = [
            text for (text,) in overflows.select(description).take(_MAX_ERROR_EXAMPLES)
        ]
        raise MetricOverflowError(
            f"{count} too wide for TRUSTED, such as {'; '.join(examples)}", count
        )


def has_overflow(readings: DataFrame) -> bool:
    try:
        require_no_overflow(readings)
    except MetricOverflowError as error:
        logger.error("the run would be refused: %s", error)
        return True
    return False


def build_trusted_rows(
    readings: DataFrame, clock: Clock, phase: str = DEFAULT_PHASE
) -> DataFrame:
    """Build new TRUSTED rows from ``readings``. Call :func:`require_no_overflow` first."""
    records = field_conditions(readings).withColumn("phenological_phase", F.lit(phase))
    trusted_df = assign_ids(stamp_audit_time(records, TRUSTED, clock), TRUSTED)
    return trusted_df.select(
        *(F.col(column.name).cast(column.type) for column in TRUSTED.columns)
    )


class TrustedPreview:
    """A preview of TRUSTED after upserting ``readings``, unchanged if the run would be rejected.

    Spark cannot push predicates through the merge, so lookups filter both inputs beforehand.
    """

    def __init__(self, existing_df: DataFrame, readings: DataFrame, clock: Clock):
        self.stored = existing_df
        self.readings = readings.limit(0) if has_overflow(readings) else readings
        self.clock = clock

    def rows(self) -> DataFrame:
        return self._merged(self.stored, self.readings)

    def by_key(self, condition: Column) -> DataFrame:
        """Return the rows that match a condition on field and timestamp."""
        return self._merged(
            self.stored.filter(condition), self.readings.filter(condition)
        )

    def by_soil_status(
        self, statuses: Collection[str], scratch: ScratchFolder
    ) -> DataFrame:
        """Filter by soil status, pivoting only field-days with a matching reading or stored row."""
        matches_status = classify_status(SOIL_MOISTURE, F.col("value")).isin(*statuses)
        is_candidate = F.lit(UNKNOWN in statuses) | (
            is_metric_in([SOIL_MOISTURE]) & matches_status
        )
        candidates = self.readings.filter(is_candidate), self.stored.filter(
            has_soil_status(statuses)
        )
        raw_days, existing_days = (
            df.select("field_id", event_date()) for df in candidates
        )
        candidate_days = scratch.save(raw_days.union(existing_days).distinct())

        def filter_to_days(df: DataFrame) -> DataFrame:
            return df.select("*", event_date()).join(
                candidate_days, list(FIELD_DAY_KEY), "left_semi"
            )

        merged = self._merged(
            filter_to_days(self.stored), filter_to_days(self.readings)
        )
        return merged.filter(has_soil_status(statuses))

    def _merged(self, existing_df: DataFrame, readings: DataFrame) -> DataFrame:
        return merge(existing_df, build_trusted_rows(readings, self.clock), TRUSTED)


def summarize_batch_overflows(wide_df: DataFrame, batch_col: str) -> DataFrame:
    """Return each batch's row count, TRUSTED overflow count and largest overflow by magnitude."""
    overflow_values = [
        F.when(F.col(m.column).try_cast(m.stored_type).isNull(), F.col(m.column))
        for m in METRICS
    ]
    max_value = F.max(F.greatest(*overflow_values))
    min_value = F.min(F.least(*overflow_values))
    return wide_df.groupBy(batch_col).agg(
        F.count("*").alias("row_count"),
        sum(F.count(value) for value in overflow_values).alias("overflow_cells"),
        F.when(max_value >= -min_value, max_value)
        .otherwise(min_value)
        .alias("worst_value"),
    )


def downcast_valid_batches(wide_df: DataFrame, batch_col: str) -> DataFrame:
    """Drop batches that contain an overflow and cast the remaining metrics to TRUSTED's types."""
    rejected_batches = (
        summarize_batch_overflows(wide_df, batch_col)
        .filter("overflow_cells > 0")
        .select(batch_col)
    )
    valid_df = join_summary(wide_df, rejected_batches, batch_col, "left_anti")
    return valid_df.withColumns(
        {m.column: F.col(m.column).cast(m.stored_type) for m in METRICS}
    )


def _exceeds_precision() -> Column:
    """Build the overflow predicate from plain comparisons so it can be pushed down to the scan."""

    def overflows_at(limit: int) -> Column:
        is_out_of_range = (F.col("value") >= limit) | (F.col("value") <= -limit)
        return (
            is_metric_in(m for m in METRICS if m.overflow_at == limit) & is_out_of_range
        )

    return reduce(
        or_, map(overflows_at, sorted({metric.overflow_at for metric in METRICS}))
    )

"""Lookups that rely on predicate pushdown in place of database indexes.

The filters are pushed down to the scan, and also prune date partitions when the DataFrame comes
from a table's ``stored()``.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.times import in_period, moment


def in_time_range(df: DataFrame, start: datetime | str, end: datetime | str) -> Column:
    """Return a predicate for rows of ``df`` with an event timestamp in ``[start, end)``."""
    in_range = in_period(F.col("event_timestamp"), start, end)
    if "event_date" not in df.columns:
        return in_range
    start_date = moment(start).cast("date")
    end_date = moment(end).cast("date")
    return in_range & F.col("event_date").between(start_date, end_date)


def has_field_id(fields: Collection[str]) -> Column:
    return F.col("field_id").isin(list(fields))


def has_soil_status(statuses: Collection[str]) -> Column:
    return F.col("soil_moisture_status").isin(list(statuses))


def filter_readings_by_type(
    readings: DataFrame,
    types: Collection[str],
    start: datetime | str,
    end: datetime | str,
) -> DataFrame:
    matches_type = F.col("measurement_type").isin(list(types))
    return readings.filter(in_time_range(readings, start, end) & matches_type)


def lookup_trusted(
    trusted: DataFrame,
    fields: Collection[str],
    start: datetime | str,
    end: datetime | str,
    statuses: Collection[str],
) -> DataFrame:
    """Union two lookups: ``by_field`` (field and time range) and ``by_status`` (soil moisture)."""
    return union_lookups(
        by_field=trusted.filter(
            has_field_id(fields) & in_time_range(trusted, start, end)
        ),
        by_status=trusted.filter(has_soil_status(statuses)),
    )


def union_lookups(**results: DataFrame) -> DataFrame:
    """Union lookup results, prepending a ``lookup`` column with the name of each."""
    labelled_dfs = (
        df.select(F.lit(name).alias("lookup"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)

"""Tests for the filters that keep small incremental loads from shuffling large stored tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fieldlake.functions.times import HOUR, TimeSlices, step_number
from fieldlake.operators.joins import split_by_bloom_filter
from tests.rows import timestamp_at, make_df, values


@pytest.fixture
def session(spark):
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_max_shuffle_rows(df) -> float:
    """Execute ``df`` and return the largest row count of any shuffle stage."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return max(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^,)]+)", plan)))


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (1024, 120)])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(spark, words, most):
    keys_df = spark.range(0, 5000, 50).select(F.col("id").cast("int"))
    candidate_ids, unmatched_ids = (
        values(df, "id")
        for df in split_by_bloom_filter(spark.range(5000), keys_df, ["id"], words)
    )

    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
    assert set(range(0, 5000, 50)) <= set(candidate_ids) and len(candidate_ids) <= most


@pytest.mark.parametrize("hours", [[3], [1, 2, 3, 7, 9, 10], list(range(1, 60, 2))])
def test_time_slices_filter_timestamps_for_any_number_of_ranges(spark, hours):
    times = [
        timestamp_at(hours=hour, microseconds=offset)
        for hour in range(62)
        for offset in (-1, 0)
    ]
    df = make_df(spark, "time timestamp_ntz", [{"time": t} for t in times])
    time_col = F.col("time")
    midnight_step = values(
        df.select(step_number(time_col, HOUR).alias("number")), "number"
    )[1]
    slices = TimeSlices(HOUR, frozenset(midnight_step + hour for hour in hours))

    expected = [t for t in times if (t - timestamp_at()) // HOUR in hours]
    assert values(df.filter(slices.hold(time_col)), "time") == expected

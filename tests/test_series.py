"""Tests comparing time-sliced series operators with pure Python loops over each full series."""

from __future__ import annotations

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fieldlake.functions.times import HOUR, MINUTE, moment
from fieldlake.operators.joins import as_of_join
from fieldlake.operators.series import (
    SLICE_SETTING,
    explode_steps,
    find_episodes,
    find_runs,
    with_neighbours,
)
from tests.compare import get_physical_plan
from tests.rows import START, timestamp_at, collect_all_values, make_df, values

POINT_SCHEMA = "key string, event_timestamp timestamp_ntz, value int"
SPAN_COLUMNS = ("key", "started_at", "ended_at", "points")


@pytest.fixture(params=[1, 60, 100_000])
def any_slice_length(request, spark):
    spark.conf.set(SLICE_SETTING, request.param)
    yield
    spark.conf.unset(SLICE_SETTING)


def generate_series(seed: int, lengths=(1, 2, 300)) -> dict[str, list[tuple]]:
    rng, series = random.Random(seed), {}
    for key, length in zip("abc", lengths):
        time, series[key] = START, []
        for _ in range(length):
            time += MINUTE * rng.choice([1, 1, 5, 5, 20, 60, 90, 91, 500])
            series[key].append((time, rng.choice([1, 1, 1, 2, None])))
    return series


def make_points_df(spark, series):
    rows = [
        {"key": key, "event_timestamp": time, "value": value}
        for key, points in series.items()
        for time, value in points
    ]
    return make_df(spark, POINT_SCHEMA, rows).withColumn("points", F.lit(1))


def reference_spans(series, is_same_span) -> list[tuple]:
    spans = []
    for key, points in series.items():
        for previous, point in zip([None, *points], points):
            if previous and is_same_span(previous, point):
                spans[-1] = (key, spans[-1][1], point[0], spans[-1][3] + 1)
            else:
                spans.append((key, point[0], point[0], 1))
    return spans


def test_with_neighbours_matches_reference(spark, any_slice_length):
    series = generate_series(1)
    offsets = {"far_back": -2, "back": -1, "ahead": 1, "far_ahead": 3}
    result_df = with_neighbours(
        make_points_df(spark, series), ["key"], ["event_timestamp"], offsets
    )
    result_df = result_df.withColumns(
        {name: F.col(f"{name}.event_timestamp") for name in offsets}
    )

    def get_timestamp(points, index):
        return points[index][0] if 0 <= index < len(points) else None

    assert values(result_df, "key", "event_timestamp", *offsets) == [
        (
            key,
            time,
            *(get_timestamp(points, index + offset) for offset in offsets.values()),
        )
        for key, points in series.items()
        for index, (time, _) in enumerate(points)
    ]


@pytest.mark.parametrize("max_gap", [None, 10 * MINUTE, 90 * MINUTE])
def test_find_runs_matches_reference(spark, any_slice_length, max_gap):
    series = generate_series(2)
    runs_df = find_runs(
        make_points_df(spark, series), ["key"], "value", {"points": F.sum}, max_gap
    )
    assert values(runs_df, *SPAN_COLUMNS) == reference_spans(
        series, lambda a, b: a[1] == b[1] and b[0] - a[0] <= (max_gap or timedelta.max)
    )


@pytest.mark.parametrize("lengths", [(1,), (2, 4, 5)])
def test_run_filter_applies_to_complete_runs(spark, lengths):
    series = generate_series(2)
    length_filter = F.col("points").isin(*lengths)
    runs_df = find_runs(
        make_points_df(spark, series),
        ["key"],
        "value",
        {"points": F.sum},
        keep=length_filter,
    )
    expected = reference_spans(series, lambda a, b: a[1] == b[1])
    assert values(runs_df, *SPAN_COLUMNS) == [
        span for span in expected if span[-1] in lengths
    ]


def test_shuffle_partitions_scale_linearly_with_input_size(spark):
    def get_shuffle_partition_counts(num_rows: int) -> list[int]:
        time_col = moment(START) + F.lit(MINUTE) * F.col("id")
        points_df = spark.range(num_rows).select(
            F.col("id") % 9, time_col, F.col("id") % 2
        )
        runs_df = find_runs(
            points_df.toDF("key", "event_timestamp", "value"), ["key"], "value", {}
        )
        return [
            int(n)
            for n in re.findall(
                r"Exchange hashpartitioning.*?, (\d+)\)", get_physical_plan(runs_df)
            )
        ]

    small_counts = get_shuffle_partition_counts(10**8)
    large_counts = get_shuffle_partition_counts(10**9)
    assert len(small_counts) == len(large_counts) == 2
    assert min(large_counts) > 9 * max(small_counts)


def test_find_episodes_matches_reference(spark):
    series = generate_series(3)
    episodes_df = find_episodes(
        make_points_df(spark, series), ["key"], 90 * MINUTE, {"points": F.sum}
    )
    assert values(episodes_df, *SPAN_COLUMNS) == reference_spans(
        series, lambda a, b: b[0] - a[0] <= 90 * MINUTE
    )


def test_as_of_join_matches_reference(spark, any_slice_length):
    series, rng = generate_series(4), random.Random(4)
    times = rng.sample([time for time, _ in series["c"][20:]], 10)
    facts = {
        "b": [(timestamp_at(days=-400), 0)],
        "c": [(rng.choice(times), n) for n in range(25)],
    }
    facts_df = make_points_df(spark, facts).selectExpr(
        "key", "event_timestamp", "struct(value) AS fact"
    )
    joined_df = as_of_join(
        make_points_df(spark, series), facts_df, ["key"], "event_timestamp"
    )

    def get_value_as_of(key, time):
        return max(
            (fact for fact in facts.get(key, []) if fact[0] <= time), default=(0, None)
        )[1]

    actual = collect_all_values(
        joined_df.select("key", "event_timestamp", "fact.value")
    )
    assert actual == [
        (key, time, get_value_as_of(key, time))
        for key in series
        for time, _ in series[key]
    ]


def test_explode_steps_is_continuous_across_array_boundaries_and_dst(spark):
    counts_df = make_df(spark, "n bigint", [{"n": n} for n in (None, -1, 0, 9000)])
    steps_df = explode_steps(counts_df, "slot", moment(START), F.col("n"), HOUR)
    assert values(steps_df, "slot") == [
        timestamp_at(hours=hour) for hour in range(9000)
    ]

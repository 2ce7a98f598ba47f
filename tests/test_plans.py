"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fieldlake.catalogue import discover_queries
from fieldlake.operators.forecasts import issued_values
from fieldlake.operators.joins import join_summary
from fieldlake.session import temporary_defaults
from fieldlake.sources.folders import (
    ScratchFolder,
    StagingFolder,
    get_checkpoint_folder,
)
from fieldlake.sources.snapshot import warehouse_source
from fieldlake.sources.tables import Table
from fieldlake.weather.history import join_forecast_as_of
from tests.compare import get_physical_plan
from tests.rows import (
    START,
    timestamp_at,
    make_forecast_entry,
    make_df,
    make_raw_df,
    make_reading,
    make_forecast_response,
    values,
)

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan(spark, test_data, monkeypatch):
    """Return a function that lists a query's scratch and staging plans, then its final plan."""
    intermediate_plans = []

    def with_plan_capture(write):
        def capture_and_write(folder, df, *args):
            if df.sparkSession is spark:
                intermediate_plans.append(get_physical_plan(df))
            return write(folder, df, *args)

        return capture_and_write

    monkeypatch.setattr(ScratchFolder, "save", with_plan_capture(ScratchFolder.save))
    monkeypatch.setattr(
        StagingFolder, "pass_through", with_plan_capture(StagingFolder.pass_through)
    )

    def explain_query(name: str, source: str = str(test_data / "sf0.001")) -> str:
        intermediate_plans.clear()
        with temporary_defaults(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            final_plan = get_physical_plan(discover_queries()[name](spark, source))
        return "\n".join([*intermediate_plans, final_plan])

    return explain_query


def find_raw_scans(plan_text: str) -> list[str]:
    return re.findall(r"FileScan parquet .*raw_sensor_readings.*", plan_text)


def test_pivot_uses_partial_aggregation_and_prunes_payload_column(plan):
    plan_text = plan("field_conditions")
    assert "partial_max" in plan_text and "partial_bit_or" in plan_text
    assert not re.search(
        "raw_payload|SortAggregate|ObjectHashAggregate|Python", plan_text
    )


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(measurement_type,precipitation)" in plan("rain_events")
    assert "GreaterThanOrEqual(event_timestamp," in plan("filter_raw_readings")


@pytest.mark.parametrize(
    ("name", "parse"),
    [
        ("check_forecast_responses", "parseJson"),
        ("sensor_forecast_comparison", "parseJson"),
        ("audit_raw_payloads", "parseJson"),
    ],
)
def test_json_is_parsed_once(plan, name, parse):
    assert plan(name).count(parse) == 1


@pytest.mark.parametrize(
    "name", ["upsert_forecast", "most_stressed_fields", "frequent_values"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .*Partial", plan(name))


def test_join_summary_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id < 60000, 0, id) AS key", "id"
    )
    with temporary_defaults(spark, LARGE_TABLE_CONF):
        joined_df = join_summary(
            skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("first")), "key"
        )
        result_df = joined_df.groupBy("key").agg(F.max(F.col("id") - F.col("first")))
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_forecast_as_of_join_uses_skew_join_without_windowing_records(spark):
    readings_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "string(id) AS field_id",
        f"TIMESTAMP_NTZ '{START}' AS event_timestamp",
        "'air_temperature' AS measurement_type",
        "20 AS value",
    )
    registry_df = readings_df.selectExpr(
        "field_id", "'Town' location_name", "0 utc_offset_minutes"
    )
    responses_df = make_df(
        spark,
        "forecast_responses",
        [make_forecast_response(1, [make_forecast_entry()], timestamp_at(days=-1))],
    )
    with temporary_defaults(spark, LARGE_TABLE_CONF):
        enriched_df = join_forecast_as_of(
            readings_df, registry_df, issued_values(responses_df)
        )
        assert set(enriched_df.toArrow()["response_id"].to_pylist()) == {1}
    assert "skew=true" in get_physical_plan(enriched_df)
    assert set(re.findall(r"Window \[(\w+\(\w+)", get_physical_plan(enriched_df))) == {
        "lead(valid_from"
    }


def test_time_grid_is_repartitioned_before_exploding_steps(plan):
    assert re.search(
        r"(?s)Generate.*step_index.*RoundRobin.*Generate", plan("build_time_grid")
    )


@pytest.mark.parametrize("name", ["field_conditions", "reconcile_layers"])
def test_raw_is_rescanned_only_for_unknown_types(plan, name):
    plan_text = plan(name)
    assert [
        "Not(In(measurement_type" in scan for scan in find_raw_scans(plan_text)
    ] == [False, True]
    assert "ShuffledHashJoin" not in plan_text


@pytest.mark.parametrize("name", ["filter_trusted_readings"])
def test_time_bounds_are_pushed_down_to_both_snapshot_pivot_scans(plan, name):
    bounds_pattern = r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp,.*LessThan\(event_timestamp,"
    assert (
        sum(
            bool(re.search(bounds_pattern, scan)) for scan in find_raw_scans(plan(name))
        )
        == 2
    )


@pytest.mark.parametrize("name", ["filter_raw_readings", "filter_trusted_readings"])
def test_warehouse_partitions_are_pruned(spark, plan, warehouse, name):
    warehouse.raw.append(make_raw_df(spark, [make_reading()]))
    warehouse.trusted.create()
    plan_text = plan(name, warehouse_source(warehouse.database))
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_date#\d+ (>= |IN \()2024-07-0", plan_text
    )
    assert all("PartitionFilters: []" not in scan for scan in find_raw_scans(plan_text))
    assert bool(find_raw_scans(plan_text)) == (name != "filter_trusted_readings")


def test_scratch_cleanup_removes_only_its_own_checkpoint_subdirectory(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    with ScratchFolder(spark) as scratch:
        scratch_dir = Path(urlparse(scratch.root).path)
        assert scratch.save(spark.range(3)).count() == 3
        assert scratch_dir.parent == checkpoint_dir and any(scratch_dir.iterdir())
    assert checkpoint_dir.exists() and not scratch_dir.exists()

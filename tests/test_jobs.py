from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from fieldlake.metrics import AIR_TEMPERATURE
from fieldlake.operators.steps import upsert_forecast
from fieldlake.plans import clean, refined
from fieldlake.plans.exports import deliver_as_readings
from fieldlake.plans.layers import landing_to_trusted, refresh_all_layers
from fieldlake.plans.queries import create_layer_tables
from fieldlake.plans.setup import describe_layers, reset_layers
from fieldlake.schemas import FORECAST, RAW, TRUSTED
from fieldlake.sources.jdbc import Database, DatabaseTable, KeyConflictError
from fieldlake.sources.tables import Table
from tests.rows import (
    FIXED_NOW,
    START,
    timestamp_at,
    to_csv_text,
    make_forecast_entry,
    collect_all_values,
    make_df,
    to_json_lines,
    make_raw_df,
    make_reading,
    make_forecast_response,
    make_uuid,
    values,
)


def stop(*_):
    raise InterruptedError


def test_setup_empties_sensor_tables_and_preserves_forecast(spark, test_data):
    column_metadata = create_layer_tables(spark, str(test_data / "sf0.001")).collect()
    for spec in (RAW, TRUSTED, FORECAST):
        source_df = spark.read.parquet(
            str(test_data / "sf0.001" / f"{spec.name}.parquet")
        )
        columns = sorted(
            row[1:5] for row in column_metadata if row.table_name == spec.name
        )
        expected_count = source_df.count() if spec is FORECAST else 0
        assert columns == sorted(
            (name, position, dtype, expected_count)
            for position, (name, dtype) in enumerate(source_df.dtypes, 1)
        )
    assert all(row.table_comment for row in column_metadata)


def test_setup_is_idempotent_on_empty_warehouse(warehouse):
    reset_layers(warehouse)
    initial_metadata = collect_all_values(describe_layers(warehouse))
    reset_layers(warehouse)
    assert collect_all_values(describe_layers(warehouse)) == initial_metadata
    for table in warehouse.layers:
        catalog_columns = warehouse.spark.catalog.listColumns(table.name)
        assert [
            column.name for column in catalog_columns if not column.isPartition
        ] == table.spec.names


def test_extreme_timestamps_from_unset_clocks_load_into_trusted(warehouse, landing):
    times = [
        datetime.min,
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23),
        datetime.max,
    ]
    (landing / "a.csv").write_text(
        to_csv_text([make_reading(time=time) for time in times])
    )
    for _ in range(2):
        landing_to_trusted(warehouse, str(landing), FIXED_NOW)
    stored_times = warehouse.trusted.read().toArrow()["event_timestamp"]
    assert sorted(stored_times.to_pylist()) == times


def test_quarantines_rejected_readings_unchanged_without_duplicates_on_rerun(
    spark, warehouse
):
    readings = [
        make_reading(" Air_Temperature", 140, unit="°F"),
        make_reading("Wind ", None),
        make_reading(value=None, unit="K"),
        make_reading(value=300, unit="K"),
        make_reading(value=60.01, time=timestamp_at(days=1)),
    ]
    warehouse.raw.append(make_raw_df(spark, readings))
    inputs = [
        make_df(spark, name, []) for name in ("field_registry", "phase_observations")
    ]
    quarantine = warehouse.table(clean.QUARANTINE)

    table = clean.build_clean_layer(warehouse, *inputs)
    assert values(table.read(), "air_temperature_c", "accepted") == [(None, 0), (60, 1)]
    assert collect_all_values(quarantine.read()) == [
        (*row, reason)
        for row, reason in zip(
            collect_all_values(warehouse.raw.read())[1:], clean.REJECTION_REASONS
        )
    ]

    table = clean.build_clean_layer(
        warehouse, *inputs, clean.LIMITS | {AIR_TEMPERATURE: (0, 50)}
    )
    assert (values(table.read(), "accepted"), quarantine.read().count()) == ([0, 0], 5)


def test_overwriting_refined_day_preserves_other_days(spark, warehouse):
    two_days_df = make_raw_df(
        spark, [make_reading(value=1), make_reading(value=2, time=timestamp_at(days=1))]
    )
    refined.refresh_daily_kpis(warehouse, two_days_df)
    table = refined.refresh_daily_kpis(
        warehouse, make_raw_df(spark, [make_reading(value=3)])
    )
    assert values(table.read(), "max_air_temperature_c") == [2, 3]


def test_replace_slices_requires_dynamic_partition_overwrite(spark, warehouse):
    df = make_raw_df(spark, [make_reading()])
    warehouse.raw.in_stored_layout(df).write.partitionBy("event_date").saveAsTable(
        warehouse.raw.name
    )
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        warehouse.raw.replace_slices(df)


def test_refresh_all_layers_recovers_after_interruption(
    spark, warehouse, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(to_csv_text([make_reading(value=36)]))
    (tmp_path / "a.json").write_text(
        to_json_lines(
            [
                make_forecast_response(
                    1, [make_forecast_entry(timestamp_at(hours=27), 31)]
                )
            ]
        )
    )
    entry = {"field_id": "A", "location_name": "Town", "utc_offset_minutes": -300}
    registry_df = make_df(spark, "field_registry", [entry])
    inputs = str(tmp_path / "a.csv"), str(tmp_path / "a.json"), registry_df

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.sensor_log, "append", stop)
        refresh_all_layers(warehouse, *inputs, FIXED_NOW)

    assert collect_all_values(
        refresh_all_layers(warehouse, *inputs, FIXED_NOW).read()
    ) == [("A", START.date(), 1, 0, 1, 36, None, 31, 0)]
    assert warehouse.raw.read().count() == 1
    assert values(warehouse.sensor_log.read(), "outcome") == ["loaded"]


def test_jdbc_append_is_idempotent_after_partial_commit(spark, tmp_path):
    readings = [make_reading(value=number) for number in range(20)]
    table = DatabaseTable(spark, Database.embedded(spark, str(tmp_path)), RAW)
    table.append(make_raw_df(spark, readings[:5]))
    table.append(make_raw_df(spark, readings))
    assert values(table.read(), "value") == list(range(20))


def test_jdbc_append_rejects_entire_batch_on_key_conflict(spark, tmp_path):
    existing_row = make_reading(value=1)
    table = DatabaseTable(spark, Database.embedded(spark, str(tmp_path)), RAW)
    table.append(make_raw_df(spark, [existing_row]))
    with pytest.raises(KeyConflictError):
        table.append(
            make_raw_df(
                spark,
                [
                    existing_row | {"unit": "K"},
                    make_reading(value=2),
                    make_reading(value=3),
                ],
            )
        )
    assert values(table.read(), "value", "unit") == [(1, None)]


def test_jdbc_upsert_updates_exact_key_matches_and_preserves_ids(spark, tmp_path):
    def make_forecast_row(number, location, condition):
        columns = (
            "forecast_id",
            "location_name",
            "forecast_timestamp",
            "weather_condition",
        )
        return dict(zip(columns, (make_uuid(number), location, START, condition)))

    table = DatabaseTable(spark, Database.embedded(spark, str(tmp_path)), FORECAST)
    for batch in (
        [(1, "A", "Rain"), (2, "B", "Fog")],
        [(3, "A", None), (4, "B ", "Clear")],
    ):
        table.upsert(
            make_df(spark, FORECAST.name, [make_forecast_row(*row) for row in batch])
        )
    assert values(
        table.read(), "forecast_id", "location_name", "weather_condition"
    ) == [
        (make_uuid(1), "A", None),
        (make_uuid(2), "B", "Fog"),
        (make_uuid(4), "B ", "Clear"),
    ]


def test_missing_table_reads_as_empty(spark):
    df = Table(spark, TRUSTED, "no_such_table").read()
    assert df.columns == TRUSTED.names
    assert df.isEmpty()

from __future__ import annotations

from decimal import Decimal

import pytest

from fieldlake.functions.status import classify_status
from fieldlake.metrics import (
    AIR_TEMPERATURE,
    METRIC_COLUMNS,
    PRECIPITATION,
    SOIL_MOISTURE,
)
from fieldlake.operators.conform import apply_defaults
from fieldlake.operators.records import field_conditions
from fieldlake.operators.reshape import build_readings, clamp_and_round
from fieldlake.schemas import FORECAST, RECORD_KEY, TRUSTED
from tests.rows import (
    FIXED_NOW,
    MEASUREMENT_TYPES,
    timestamp_at,
    collect_all_values,
    make_df,
    make_raw_df,
    make_reading,
    values,
)

BOUNDARY_VALUES = {
    AIR_TEMPERATURE: {
        "critical_low": ["-5", "14.99"],
        "alert_low": ["15", "19.99"],
        "ideal": ["20", "30"],
        "alert_high": ["30.01", "35"],
        "critical_high": ["35.01"],
        "unknown": [None],
    },
    SOIL_MOISTURE: {
        "critical_low": ["-1", "39.99"],
        "alert_low": ["40", "59.99"],
        "ideal": ["60", "80"],
        "critical_high": ["80.01", "250"],
        "unknown": [None],
    },
    PRECIPITATION: {
        "dry": ["0"],
        "light_rain": ["0.01", "10"],
        "heavy_rain": ["10.01"],
        "unknown": [None, "-0.01"],
    },
}


@pytest.mark.parametrize("metric", BOUNDARY_VALUES, ids=lambda metric: metric.type)
def test_classifies_status_at_band_boundaries(spark, metric):
    rows = [
        {metric.column: text and Decimal(text), "expected": status}
        for status, texts in BOUNDARY_VALUES[metric].items()
        for text in texts
    ]
    cases_df = make_df(spark, f"{metric.column} decimal(10,2), expected string", rows)
    for value, expected, status in cases_df.withColumn(
        "status", classify_status(metric)
    ).collect():
        assert status == expected, value


def test_completeness_counts_distinct_types_and_pivot_keeps_max_value(spark):
    types_by_field = {
        "five": MEASUREMENT_TYPES[:5],
        "five and one unknown": [*MEASUREMENT_TYPES[:5], "wind", "wind"],
        "four and two unknown": [*MEASUREMENT_TYPES[:4], "wind", "Wind"],
        "six": MEASUREMENT_TYPES,
        "six and one unknown": [*MEASUREMENT_TYPES, "wind"],
        "upper case": ["AIR_TEMPERATURE"],
    }
    readings = [
        make_reading(metric, 31, field=field_id)
        for field_id, metrics in types_by_field.items()
        for metric in metrics
    ]
    readings += [make_reading("air_temperature", 22, field="six")]
    readings += [
        make_reading(metric, None, field="six nulls") for metric in MEASUREMENT_TYPES
    ]

    records_df = field_conditions(make_raw_df(spark, readings))
    assert values(
        records_df, "field_id", "air_temperature_c", "is_record_complete"
    ) == [
        ("five", 31, False),
        ("five and one unknown", 31, True),
        ("four and two unknown", 31, True),
        ("six", 31, True),
        ("six and one unknown", 31, False),
        ("six nulls", None, True),
        ("upper case", None, False),
    ]


def test_wide_rows_round_trip_through_unpivot_and_pivot(spark):
    rows = [
        {
            "field_id": "A",
            "event_timestamp": timestamp_at(minutes=5 * step),
            **{
                name: Decimal(step + index) / 10
                for index, name in enumerate(METRIC_COLUMNS)
            },
        }
        for step in range(864)
    ]
    wide_df = make_df(spark, "logger_exports", rows)
    readings_df = build_readings(wide_df, FIXED_NOW)
    complete_df = field_conditions(readings_df).filter("is_record_complete")

    assert readings_df.select("reading_id").distinct().count() == 5184
    assert values(complete_df, *RECORD_KEY, *METRIC_COLUMNS) == collect_all_values(
        wide_df.drop("export_id")
    )


def test_clamping_is_idempotent(spark):
    cells = [None, *map(Decimal, ["-0.0001", "100.0001", "99.995"])]
    wide_df = make_df(
        spark, "logger_exports", [dict.fromkeys(METRIC_COLUMNS, cell) for cell in cells]
    )
    clamped_df = clamp_and_round(wide_df)
    reclamped_df = clamp_and_round(clamped_df)

    assert values(clamped_df, "air_humidity_pct", "clamped_cells") == [
        (None, 0),
        (0, 3),
        (100, 0),
        (100, 2),
    ]
    assert values(reclamped_df, *METRIC_COLUMNS) == values(clamped_df, *METRIC_COLUMNS)


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    batch_df = make_df(spark, "rain_mm_3h decimal(6,2)", [{"rain_mm_3h": None}])
    filled_df = apply_defaults(batch_df, FORECAST, FIXED_NOW)

    assert filled_df.columns == FORECAST.names
    assert values(filled_df, "location_name", "rain_mm_3h", "ingestion_timestamp") == [
        ("Ames-IA", None, FIXED_NOW)
    ]
    assert values(
        apply_defaults(spark.range(1), FORECAST, FIXED_NOW), "rain_mm_3h"
    ) == [0]
    assert values(
        apply_defaults(batch_df, TRUSTED, FIXED_NOW), "is_record_complete"
    ) == [False]

"""Edge-case tests that compare report queries against hand-calculated rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from fieldlake.catalogue import discover_queries
from tests.rows import (
    START,
    timestamp_at,
    make_forecast_entry,
    make_reading,
    make_forecast_response,
    make_uuid,
    write_snapshot,
)

AIR = "air_temperature"
SOIL = "soil_moisture"
RAIN = "precipitation"
MICROSECOND_IN_HOURS = 1 / 3_600_000_000


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        name, expected, readings=(), fields=(), responses=(), observations=(), **options
    ):
        snapshot_dir = write_snapshot(
            tmp_path,
            raw_sensor_readings=list(readings),
            field_registry=list(fields),
            forecast_responses=list(responses),
            phase_observations=list(observations),
        )
        table = discover_queries()[name](spark, snapshot_dir, **options).toArrow()
        rows = table.sort_by(
            [(column, "ascending") for column in table.column_names]
        ).to_pylist()
        assert [tuple(map(comparable, row.values())) for row in rows] == expected

    return assert_query_result


def comparable(value):
    return pytest.approx(float(value)) if isinstance(value, Decimal | float) else value


def hour(offset_hours):
    return timestamp_at(hours=offset_hours)


def march_date(day):
    return date(2024, 3, day)


def make_reading_series(sensor_type, values_by_hour, field_id="A"):
    return [
        make_reading(sensor_type, value, hour(hours), field_id)
        for hours, value in values_by_hour.items()
    ]


def registered(name="A", offset=0, location="Town"):
    return {"field_id": name, "utc_offset_minutes": offset, "location_name": location}


def make_rain_forecast_entry(forecast_hour, temperature, rain_mm):
    return make_forecast_entry(hour(forecast_hour), temperature, rain={"3h": rain_mm})


def make_observation(observation_id, observed_hour, phase, recorded=0):
    columns = (
        "observation_id",
        "field_id",
        "observed_at",
        "phenological_phase",
        "recorded_at",
    )
    return dict(
        zip(columns, (observation_id, "A", hour(observed_hour), phase, hour(recorded)))
    )


def test_comparison_windows_align_to_utc_and_exclude_negative_rainfall(check):
    check(
        "sensor_forecast_comparison",
        [
            ("A", START, 15, None, 1, 14, 50, 2.5, "Clear", 1.5),
            ("A", hour(3), 30, None, None, None, None, None, None, None),
        ],
        [
            *make_reading_series(AIR, {-5: 10, -2 - MICROSECOND_IN_HOURS: 20, -2: 30}),
            *make_reading_series(AIR, {-5: 3}),
            *make_reading_series(RAIN, {-5: 1, -4: -7}),
            *make_reading_series(AIR, {0: 1}, "no clock"),
        ],
        [registered(offset=-300), registered("no clock", None)],
        [make_forecast_response(1, [make_rain_forecast_entry(0, 14, 2.5)])],
    )


def test_half_millimetre_wet_threshold_is_inclusive(check):
    forecast_rain = {0: 0.5, 3: 0.49, 6: 0.5, 9: 0.49, 12: None, 15: 9}
    check(
        "rain_forecast_hits",
        [("A", 1, 1, 1, 1, 1 / 3)],
        make_reading_series(
            RAIN, {0: 0.25, 1: 0.25, 3: 0.5, 6: 0.49, 9: 0, 12: 9, 15: None}
        ),
        [registered()],
        [
            make_forecast_response(
                1,
                [
                    make_rain_forecast_entry(hours, 20, rain_mm)
                    for hours, rain_mm in forecast_rain.items()
                ],
            )
        ],
    )


def test_bias_correction_requires_eight_training_windows_and_holds_out_test_windows(
    check,
):
    training_values = {3 * step: 2 * step + 1 for step in range(8)}
    check(
        "forecast_bias_correction",
        [("A", 8, 1, 2, 1, 12, 3)],
        [
            *make_reading_series(AIR, training_values | {24: 20}),
            *make_reading_series(AIR, training_values | {0: 60.01}, "B"),
        ],
        [registered(), registered("B")],
        [
            make_forecast_response(
                1, [make_forecast_entry(hour(3 * step), step) for step in range(9)]
            )
        ],
        test_from=str(hour(24)),
    )


def test_forecast_revisions_skip_pairs_with_nulls(check):
    versions = [
        (7, 0, 10, 0),
        (1, 1, 13, 2),
        (2, 1, None, None),
        (3, 2, 30, 0),
        (3, 2, 30, 0),
    ]
    check(
        "forecast_revisions",
        [("Town", hour(9), 4, 10, 30, 3, 1)],
        responses=[
            make_forecast_response(
                n, [make_rain_forecast_entry(9, *values)], hour(fetch_hour)
            )
            for n, fetch_hour, *values in versions
        ],
    )


def test_lead_time_rounds_down_to_days_and_excludes_negative_leads(check):
    temp_by_fetch_hour = {
        -24: 12,
        -24 + MICROSECOND_IN_HOURS: 20,
        MICROSECOND_IN_HOURS: 99,
    }
    check(
        "forecast_skill_by_lead",
        [("Town", 0, 2, 7, 7, 58**0.5), ("Town", 1, 2, -1, 3, 10**0.5)],
        [
            *make_reading_series(AIR, {0: 9, 1: 11, 2: 61}),
            *make_reading_series(AIR, {0: 16}, "B"),
        ],
        [registered(), registered("B")],
        [
            make_forecast_response(
                temp, [make_forecast_entry(START, temp)], hour(fetch_hour)
            )
            for fetch_hour, temp in temp_by_fetch_hour.items()
        ],
    )


def test_enrichment_includes_forecast_fetched_exactly_one_day_earlier(check):
    check(
        "enrich_with_known_forecast",
        [
            ("A", hour(2 - MICROSECOND_IN_HOURS), 5, None, 2, 12, 0),
            ("A", hour(2), 6, None, 3, 13, 0),
            ("A", hour(4), 7, None, None, None, None),
            ("unregistered", hour(2), 8, None, None, None, None),
        ],
        [
            *make_reading_series(AIR, {2 - MICROSECOND_IN_HOURS: 5, 2: 6, 4: 7}),
            *make_reading_series(AIR, {2: 8}, "unregistered"),
        ],
        [registered(offset=60)],
        [
            make_forecast_response(1, [make_forecast_entry(START, 11)], hour(-30)),
            make_forecast_response(2, [make_forecast_entry(START, 12)], hour(-30)),
            make_forecast_response(
                3,
                [make_forecast_entry(START, 13), make_forecast_entry(hour(2), 99)],
                hour(-23),
            ),
        ],
    )


def test_outlook_end_time_and_heat_threshold_are_exclusive(check):
    entries = [
        make_rain_forecast_entry(-3, 50, 9),
        make_rain_forecast_entry(0, 30, 0),
        make_rain_forecast_entry(3, 30.01, 1.5),
        make_rain_forecast_entry(6, 50, 9),
    ]
    check(
        "field_outlook",
        [
            ("A", 60, "ideal", 2, 1, 1.5, 30.01, hour(3)),
            ("B", None, "unknown", 0, 0, None, None, None),
        ],
        [
            *make_reading_series(SOIL, {0: 90, 1: 60, 2: None}),
            *make_reading_series(SOIL, {1: 59}),
        ],
        [registered(), registered("B", location=None)],
        [make_forecast_response(1, entries)],
        start=str(START),
        end=str(hour(6)),
    )


def test_rain_events_split_only_on_gaps_over_six_hours(check):
    check(
        "rain_events",
        [
            ("A", START, hour(6), 2, 3, 2, None),
            (
                "A",
                hour(12 + MICROSECOND_IN_HOURS),
                hour(12 + MICROSECOND_IN_HOURS),
                1,
                0.01,
                0.01,
                360,
            ),
        ],
        [
            *make_reading_series(
                RAIN, {0: 1, 6: 2, 9: 0, 12 + MICROSECOND_IN_HOURS: 0.01}
            ),
            *make_reading_series(RAIN, {6: 2}),
        ],
    )


def test_rolling_rainfall_uses_calendar_day_windows(check):
    check(
        "rolling_rainfall",
        [
            ("A", march_date(10), 0.99, 0.99, 0.99, None),
            ("A", march_date(11), 1, 1.99, 1.99, 0),
            ("A", march_date(12), None, 1.99, 1.99, 1),
            ("A", march_date(13), None, 1, 1.99, 2),
            ("A", march_date(14), None, None, 1.99, 3),
        ],
        make_reading_series(RAIN, {0: 0.99, 24: 1, 96: -5}),
    )


def test_soil_response_window_spans_three_hours_before_rain_to_twelve_after(check):
    check(
        "soil_response_to_rain",
        [
            ("A", hour(3), 4, 50, 58, hour(16), 8),
            ("B", hour(3), 1, None, 45, hour(3), None),
        ],
        [
            *make_reading_series(RAIN, {3: 1, 4: 3}),
            *make_reading_series(
                SOIL, {0: 50, 3: 51, 16: 58, 16 + MICROSECOND_IN_HOURS: 99}
            ),
            *make_reading_series(RAIN, {3: 1}, "B"),
            *make_reading_series(SOIL, {-MICROSECOND_IN_HOURS: 50, 3: 45, 5: 45}, "B"),
        ],
    )


def test_soil_water_balance_subtracts_evapotranspiration_and_drains_excess(check):
    # 0.0135 * (22.2 + 17.8) * 245 * 0.0864 / 2.45 = 4.6656
    check(
        "soil_water_balance",
        [
            ("A", march_date(10), 0, 4.6656, 95.3344, 0),
            ("A", march_date(12), 10, 0, 100, 5.3344),
        ],
        [
            *make_reading_series(AIR, {0: 22.2}),
            *make_reading_series("solar_radiation", {0: 245}),
            *make_reading_series(RAIN, {48: 10}),
        ],
    )


def test_field_is_stale_after_more_than_three_hours(check):
    check(
        "latest_field_status",
        [
            ("A", hour(3), 35, hour(1), "alert_high", None, None, "unknown", False),
            ("B", START, None, None, "unknown", 40, START, "alert_low", False),
            (
                "C",
                hour(-MICROSECOND_IN_HOURS),
                None,
                None,
                "unknown",
                None,
                None,
                "unknown",
                True,
            ),
        ],
        [
            *make_reading_series(AIR, {0: 50, 1: 35, 3: None}),
            *make_reading_series(SOIL, {0: 40}, "B"),
            *make_reading_series(RAIN, {-MICROSECOND_IN_HOURS: 1}, "C"),
        ],
    )


def test_status_duration_is_capped_at_one_hour_and_split_at_midnight(check):
    check(
        "time_in_status",
        [
            ("A", march_date(10), AIR, "ideal", 15),
            ("A", march_date(10), SOIL, "unknown", 15),
            ("A", march_date(11), AIR, "critical_low", 5),
            ("A", march_date(11), AIR, "ideal", 45),
            ("A", march_date(11), SOIL, "unknown", 50),
        ],
        make_reading_series(AIR, {23.75: 20, 30: 14.99}),
    )


def test_critical_spell_spans_ninety_minute_gap_and_null_but_ends_on_noncritical_value(
    check,
):
    check(
        "critical_spells",
        [
            ("A", AIR, START, hour(1.5), "critical_high", 2, 38),
            (
                "A",
                AIR,
                hour(3 + MICROSECOND_IN_HOURS),
                hour(3 + MICROSECOND_IN_HOURS),
                "critical_high",
                1,
                36,
            ),
            ("A", AIR, hour(4), hour(4), "critical_high", 1, 37),
        ],
        make_reading_series(
            AIR,
            {0: 35.01, 1: None, 1.5: 38, 3 + MICROSECOND_IN_HOURS: 36, 3.5: 35, 4: 37},
        ),
    )


def test_stress_ratio_ties_are_broken_by_count_then_field_id(check):
    temps_by_field = {
        "A": [10, 20],
        "B": [10, 10, 20, 20],
        "C": [10],
        "D": [10, 20],
        "unplaced": [10],
    }
    check(
        "most_stressed_fields",
        [
            ("Town", march_date(10), 1, "C", 1, 1),
            ("Town", march_date(10), 2, "B", 4, 2),
            ("Town", march_date(10), 3, "A", 2, 1),
        ],
        [
            row
            for field_id, temps in temps_by_field.items()
            for row in make_reading_series(AIR, dict(enumerate(temps)), field_id)
        ],
        map(registered, "ABCD"),
    )


OBSERVATIONS = [
    make_observation(9, 1, "pod_set", recorded=1),
    make_observation(2, 1, " Flowering ", recorded=50),
    make_observation(3, 2, " "),
    make_observation(4, 5, "vegetative"),
]
GROWTH_PHASE_READINGS = [
    *make_reading_series(AIR, {1 - MICROSECOND_IN_HOURS: 35, 1: 35.01, 5: 20}),
    *make_reading_series(SOIL, {3: 39.99}),
]


def test_phase_applies_from_observation_time_using_latest_recorded_entry(check):
    check(
        "assign_phenological_phase",
        [
            ("A", hour(1 - MICROSECOND_IN_HOURS), "vegetative", None),
            ("A", hour(1), "flowering", 2),
            ("A", hour(3), "flowering", 2),
            ("A", hour(5), "vegetative", 4),
        ],
        GROWTH_PHASE_READINGS,
        observations=OBSERVATIONS,
    )


def test_phase_summary_aggregates_noncontiguous_periods(check):
    check(
        "phase_summary",
        [
            ("A", "flowering", hour(1), hour(3), 2, 1, 1, None),
            ("A", "vegetative", hour(1 - MICROSECOND_IN_HOURS), hour(5), 2, 0, 0, None),
        ],
        GROWTH_PHASE_READINGS,
        observations=OBSERVATIONS,
    )


def test_phase_regression_is_reported(check):
    expected = [("A", 4, hour(5), "vegetative", hour(1), "flowering")]
    check("phase_regressions", expected, observations=OBSERVATIONS)


def test_sensor_outage_requires_gap_over_ninety_minutes(check):
    check(
        "sensor_outages",
        [
            ("A", AIR, hour(1.5), hour(3 + MICROSECOND_IN_HOURS), 90),
            ("A", AIR, hour(3 + MICROSECOND_IN_HOURS), None, 119),
        ],
        [
            *make_reading_series(
                AIR, {0: 1, 1.5: 1, 2: None, 3 + MICROSECOND_IN_HOURS: 1}
            ),
            *make_reading_series("wind", {5: 1}, "B"),
        ],
    )


def test_ingestion_lag_rounds_down_and_six_hour_late_threshold_is_exclusive(check):
    ingestion_timestamps = [
        None,
        hour(-MICROSECOND_IN_HOURS),
        timestamp_at(seconds=1.9),
        hour(6),
        timestamp_at(hours=6, seconds=1),
    ]
    readings = [
        make_reading(ingestion_timestamp=timestamp)
        for timestamp in ingestion_timestamps
    ]
    check(
        "ingestion_lag", [("A", march_date(10), 5, 1, 1, 1, 1, 21601, 21601)], readings
    )


def test_missed_forecast_runs_are_classified_by_reason(check):
    # The malformed JSON bodies are intentional.
    bodies = {
        3 - MICROSECOND_IN_HOURS: [make_forecast_entry()],
        6: "{",
        9: "{",
        10: [],
        12: [make_forecast_entry()],
    }
    responses = [
        make_forecast_response(n, body, hour(fetch_hour))
        for n, (fetch_hour, body) in enumerate(bodies.items())
    ]
    check(
        "missed_forecast_runs",
        [
            ("Town", hour(3), 0, "not_fetched"),
            ("Town", hour(6), 1, "refused"),
            ("Town", hour(9), 2, "empty"),
        ],
        responses=responses * 2,
    )


def test_payload_audit_reports_first_matching_finding(check):
    findings = {
        None: "no_payload",
        "[20]": "not_object",
        '{"value": "20"}': "value_not_number",
        '{"value": 20.005}': "value_differs",
        '{"value": 19.995, "unit": "K"}': "unit_differs",
        '{"value": 2e1, "unit": null}': "type_differs",
        '{"sensor": "air_temperature", "value": 20, "battery": 3}': None,
    }
    check(
        "audit_raw_payloads",
        [
            (make_uuid(n), "A", finding)
            for n, finding in enumerate(findings.values())
            if finding
        ],
        [
            make_reading(reading_id=make_uuid(n), raw_payload=payload)
            for n, payload in enumerate(findings)
        ],
    )


def test_key_drift_infers_type_from_last_value_of_each_top_level_key(check):
    payloads = [
        ("A", '{"v": "x", "v": 1}'),
        ("A", '{"v": 2}'),
        ("B", '{"v": 3, "V": {"w": null}}'),
    ]
    check(
        "payload_key_drift",
        [(march_date(10), "V", "object", 1, 1), (march_date(10), "v", "number", 3, 2)],
        [
            make_reading(field=field_id, raw_payload=payload)
            for field_id, payload in [*payloads, ("C", "[1]")]
        ],
    )


def test_unregistered_field_is_matched_to_registered_id_only_if_unambiguous(check):
    check(
        "unregistered_fields",
        [("B ", 1, START, START, None), ("a ", 2, START, hour(1), "A")],
        [
            *make_reading_series(AIR, {0: 1, 1: 1}, "a "),
            make_reading(field="B "),
            make_reading(field="A"),
        ],
        map(registered, "ABb"),
    )

"""Tests for drift detection using synthetic weather data with injected sensor faults."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from fieldlake.functions.ramps import fit_ramp
from fieldlake.quality.drift import detect_drift
from fieldlake.schemas import FORECAST
from tests.rows import (
    MEASUREMENT_TYPES,
    timestamp_at,
    make_df,
    make_raw_df,
    make_reading,
)

# Per metric: (true value as a function of the day, sensor noise stddev, drift rate per day).
ADDITIVE_DRIFT_CASES = {
    "air_temperature": (
        lambda day: 20 + math.sin(day) + 6 * math.sin(day * math.tau),
        0.3,
        0.1,
    ),
    "air_humidity": (lambda day: 60 + 15 * math.sin(day * math.tau), 2, -0.3),
    "soil_temperature": (lambda day: 15 + 0.1 * day, 0.3, 0.2),
    "soil_moisture": (lambda day: 40 - day % 9, 1, 1),
}
PROPORTIONAL_DRIFT_CASES = {
    "precipitation": (lambda day: 2 * (day % 2 < 1), 0.1, -0.01),
    "solar_radiation": (
        lambda day: max(0, -700 * math.cos(day * math.tau)),
        0.05,
        -0.006,
    ),
}


def test_fit_ramp_matches_brute_force_search():
    rng = np.random.default_rng(1)
    times = np.sort(rng.choice(40, 15, replace=False)) + 19_000
    weights = rng.integers(1, 25, 15)
    values = np.clip(times, times[4], times[11]) * 0.3 + rng.normal(size=15)

    def squared_error(endpoints):
        clipped = np.clip(times, *times[list(endpoints)]) - times[0]
        return np.polyfit(clipped, values, 1, full=True, w=np.sqrt(weights))[1][0]

    pairs = sorted(combinations(range(15), 2), key=squared_error)
    gradual, abrupt = (
        next(p for p in pairs if (p[1] - p[0] >= 3) == is_gradual)
        for is_gradual in (True, False)
    )
    start, end, _, improvement = fit_ramp(times, values, weights, 3)
    assert [start, end] == list(times[list(gradual)])
    assert improvement == pytest.approx(
        (squared_error(abrupt) - squared_error(gradual)) / (squared_error(gradual) / 11)
    )


def test_detects_gradual_drift_in_every_metric(spark, scratch):
    """Each fault returns the error of a field's six sensors in multiples of the daily drift rate."""
    faults = {
        **dict.fromkeys(["a", "b", "c", "d"], lambda day: 0),
        "biased": lambda day: 30,
        "jumps": lambda day: 40 * (day > 25.5),
        "has a bad day": lambda day: 50 * (40 <= day < 41),
        "drifts": lambda day: max(0, day - 10),
        "is recalibrated": lambda day: max(0, day - 10) * (day < 54),
    }
    rng, rows = random.Random(2), []
    for day in (hour / 24 for hour in range(0, 61 * 24, 4)):
        for field_id, fault in faults.items():
            for metric, (true_value, noise, rate) in (
                ADDITIVE_DRIFT_CASES | PROPORTIONAL_DRIFT_CASES
            ).items():
                error = rate * fault(day) + rng.gauss(0, noise)
                value = true_value(day) + error * (
                    true_value(day) if metric in PROPORTIONAL_DRIFT_CASES else 1
                )
                rows.append(
                    make_reading(
                        metric, f"{value:.2f}", timestamp_at(days=day), field_id
                    )
                )
    # The "drifts" field has coordinates but no location name or UTC offset.
    registry = [
        {"field_id": field_id, "latitude": 42.0, "longitude": -93.6}
        | (
            {}
            if field_id == "drifts"
            else {"location_name": "Town", "utc_offset_minutes": 0}
        )
        for field_id in faults
    ]
    input_dfs = make_raw_df(spark, rows), make_df(spark, "field_registry", registry)
    drift_rows = detect_drift(
        *input_dfs, make_df(spark, FORECAST.name, []), scratch
    ).collect()

    last_days = {"drifts": 60, "is recalibrated": 53}
    assert sorted(row[:2] for row in drift_rows) == [
        (f, m) for f in last_days for m in sorted(MEASUREMENT_TYPES)
    ]
    for row in drift_rows:
        rate = (ADDITIVE_DRIFT_CASES | PROPORTIONAL_DRIFT_CASES)[row.measurement_type][
            2
        ]
        expected_rate = rate * (
            100 if row.measurement_type in PROPORTIONAL_DRIFT_CASES else 1
        )
        assert row.drift_per_day == pytest.approx(expected_rate, rel=0.25)
        assert abs(row.started_on - timestamp_at(days=10).date()) <= timedelta(days=8)
        assert abs(
            row.last_seen_on - timestamp_at(days=last_days[row.field_id]).date()
        ) <= timedelta(days=5)


def test_reports_drift_but_ignores_bias_jumps_and_weather(spark, scratch):
    def after_day(start, offset_fn):
        return lambda day: offset_fn(day - start) if day > start else 0

    faults = {
        ("Town", "healthy"): lambda day: 0,
        ("Town", "biased"): lambda day: 3 + math.sin(day * math.tau),
        ("Town", "jumps"): after_day(6.5, lambda days: 5),
        ("Town", "spikes"): lambda day: 20 * (day * 24 in range(0, 400, 31)),
        ("Town", "drifts"): after_day(6, lambda days: 0.6 * days),
        ("Pair", "steady partner"): lambda day: 0,
        ("Pair", "drifting partner"): after_day(5, lambda days: -days),
    }

    def true_temperature(day):
        return 15 + 0.7 * day + 4 * math.sin(day) + 6 * math.sin(day * math.tau)

    rng = random.Random(8)
    days = [hour / 24 for hour in range(14 * 24)]
    rows = [
        make_reading(
            MEASUREMENT_TYPES[0],
            f"{true_temperature(d) + fault(d) + rng.gauss(0, 0.3):.2f}",
            timestamp_at(days=d),
            field_id,
        )
        for (_, field_id), fault in faults.items()
        for d in days
    ]
    registry = [
        {"field_id": field_id, "location_name": location, "utc_offset_minutes": 0}
        for location, field_id in faults
    ]
    forecast = [
        {
            "location_name": location,
            "forecast_timestamp": timestamp_at(days=day),
            "temperature_c": Decimal(
                f"{true_temperature(day) + rng.gauss(1, 0.5):.2f}"
            ),
        }
        for location in ("Town", "Pair")
        for day in days[::3]
    ]
    drift_df = detect_drift(
        make_raw_df(spark, rows),
        make_df(spark, "field_registry", registry),
        make_df(spark, FORECAST.name, forecast),
        scratch,
    )

    pair_row, town_row = drift_df.orderBy("field_id").collect()
    for row, field_id, start, rate, evidence in (
        (pair_row, "drifting partner", 5, -1.0, "forecast"),
        (town_row, "drifts", 6, 0.6, "both"),
    ):
        assert (row.field_id, row.evidence) == (field_id, evidence)
        assert abs(row.started_on - timestamp_at(days=start).date()) <= timedelta(
            days=1
        )
        assert row.drift_per_day == pytest.approx(rate, rel=0.25)

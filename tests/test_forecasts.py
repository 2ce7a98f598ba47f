"""Tests for forecast parsing using synthetic responses, many intentionally malformed."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from fieldlake.operators.forecasts import (
    VALUE_PATHS,
    forecast_history,
    find_response_violations,
)
from tests.rows import (
    timestamp_at,
    make_forecast_entry,
    make_df,
    make_forecast_response,
    values,
)


def make_responses_df(spark, bodies):
    return make_df(
        spark,
        "forecast_responses",
        [make_forecast_response(*entry) for entry in enumerate(bodies)],
    )


def test_missing_rain_defaults_to_zero_and_json_null_is_preserved(spark):
    rain_and_fog = [{"main": "Rain"}, {"main": "Fog"}]
    entries = [
        make_forecast_entry(
            timestamp_at(hours=2), 21.505, rain={"3h": 1.25}, weather=rain_and_fog
        ),
        make_forecast_entry(timestamp_at(hours=5), -3.205, unused={"deep": [1, "é"]}),
        make_forecast_entry(
            timestamp_at(hours=8), None, rain={"3h": None}, weather=[{"main": None}]
        ),
        make_forecast_entry(datetime(9999, 12, 31, 23, 59, 59), 1e2, rain={"1h": 2}),
    ]
    history_df = forecast_history(make_responses_df(spark, [entries]))

    assert values(history_df, "forecast_timestamp", *VALUE_PATHS) == [
        (timestamp_at(hours=2), Decimal("21.51"), 50, Decimal("1.25"), "Rain"),
        (timestamp_at(hours=5), Decimal("-3.21"), 50, 0, "Clear"),
        (timestamp_at(hours=8), None, 50, None, None),
        (datetime(9999, 12, 31, 23, 59, 59), 100, 50, 0, "Clear"),
    ]
    assert [
        json.loads(payload)
        for _, payload in values(history_df, "position", "raw_payload")
    ] == entries


def test_reports_rule_violations_per_response(spark):
    cases = [
        ("{}", []),
        ('{"list": 5, "list": []}', []),
        (
            [
                make_forecast_entry(
                    dt=10.0, temp=999.994, weather=[{"main": "𝔽" * 100}, 7]
                )
            ],
            [],
        ),
        *(
            (body, ["bad_body"])
            for body in [None, "", "null", "[]", "{} {}", '{"list": {}}']
        ),
        ('{"list": null}', ["bad_body"]),
        ('{"list": "[]"}', ["bad_body"]),
        ([None], ["missing_key"]),
        ([make_forecast_entry(main=None)], ["missing_key"]),
        ([make_forecast_entry(weather=[])], ["missing_key"]),
        ([make_forecast_entry(weather={"main": "Rain"})], ["missing_key"]),
        *(
            ([make_forecast_entry(dt=dt)], ["bad_value"])
            for dt in [None, "5", -1, 1.5, True, 253402300800]
        ),
        *(
            ([make_forecast_entry(rain=rain)], ["bad_value"])
            for rain in [None, 0, [], {"3h": "1"}]
        ),
        *(
            ([make_forecast_entry(temp=temp)], ["bad_value"])
            for temp in ["20", True, [20], {}]
        ),
        ([make_forecast_entry(weather=[{"main": 5}])], ["bad_value"]),
        *(
            ([make_forecast_entry(temp=temp)], ["too_wide"])
            for temp in [999.995, -1000, 1e300, 10**50]
        ),
        ([make_forecast_entry(rain={"3h": 9999.995})], ["too_wide"]),
        ([make_forecast_entry(weather=[{"main": "x" * 101}])], ["too_wide"]),
        ([make_forecast_entry(dt=10), make_forecast_entry(dt=10.0)], ["repeated_dt"]),
        (
            [make_forecast_entry(dt=-1), make_forecast_entry(dt=-1, temp=1000), {}],
            ["bad_value", "missing_key", "too_wide"],
        ),
    ]
    responses_df = make_responses_df(spark, [body for body, _ in cases])

    assert values(find_response_violations(responses_df), "response_id", "rule") == [
        (response_id, rule)
        for response_id, (_, rules) in enumerate(cases)
        for rule in rules
    ]
    assert values(forecast_history(responses_df), "response_id") == [2]

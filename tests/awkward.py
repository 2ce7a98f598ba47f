"""Synthetic snapshot covering edge cases: ties, boundary values, nulls and malformed input."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from fieldlake.metrics import METRIC_COLUMNS
from fieldlake.schemas import RAW
from tests.rows import (
    START,
    MEASUREMENT_TYPES,
    to_csv_text,
    make_forecast_entry,
    make_landed_file,
    make_reading,
    make_forecast_response,
    make_uuid,
    write_snapshot,
)

SEASON_START = datetime(2024, 7, 3)
ONE_MICROSECOND = timedelta(microseconds=1)
FIELDS = [
    "FIELD_0000001",
    "FIELD_0000004",
    "field_0000001",
    'É, "x" ',
    "𝔽",
    "ｆ",
    "NA",
    "lost",
]
LOCATIONS = ["Town", "town", "Town "]

_READING_GAPS = [timedelta(minutes=m) for m in (0, 5, 5, 5, 20, 60, 90, 90, 180, 360)]
_VALUES = {
    "air_temperature": [
        "-50",
        "14.99",
        "15",
        "20",
        "28",
        "30",
        "35",
        "35.01",
        "60",
        "999.99",
    ],
    "air_humidity": ["0", "89.99", "90", "90", "90.01", "100", "100.01"],
    "soil_temperature": ["18"] * 20 + ["28", "28.01", "-999"],
    "soil_moisture": ["0", "10", "39.99", "40", "40", "60", "80", "80.01"],
    "precipitation": ["-0.01", "0", "0", "0", "0.5", "1", "10", "10.01"],
    "solar_radiation": ["-1", "0", "800", "9999.99"],
}
_PAYLOADS = [
    None,
    "null",
    "[1]",
    '"text"',
    "{}",
    '{"value": "20", "Value": 1}',
    '{"value": 1e40, "": [], "a.b": {"c": 1}}',
    '{"value": null, "unit": 5, "sensor": true}',
    '{"value": true, "value": 19.995, "unit": null, "sensor": "air_temperature"}',
]


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    readings = [
        reading
        for field_id in FIELDS
        for reading in _generate_readings(
            rng, field_id, START if field_id == "NA" else SEASON_START
        )
    ]
    readings += [
        make_reading(
            "wind", 1, datetime(1969, 12, 31, 23, 59, 59, 999999), "only unknown"
        )
    ]
    return write_snapshot(
        folder,
        raw_sensor_readings=readings,
        sensor_csv_files=_generate_csv_files(rng, readings),
        trusted_sensor_readings=_generate_trusted_rows(rng, readings),
        forecast_responses=_generate_forecast_responses(rng),
        raw_weather_forecast=_generate_forecast_rows(rng),
        logger_exports=_generate_export_rows(rng, readings),
        field_registry=_generate_registry_rows(rng),
        phase_observations=_generate_observations(rng, readings),
    )


def _generate_readings(rng: random.Random, field_id: str, event_time: datetime):
    for _ in range(90):
        event_time += (
            rng.choice(_READING_GAPS)
            + rng.choice([0, 0, 0, 0, 1, -1]) * ONE_MICROSECOND
        )
        metrics = [metric for metric in MEASUREMENT_TYPES if rng.random() < 0.85]
        for metric in metrics + rng.sample(
            [*MEASUREMENT_TYPES, "wind", "Wind", "é"], rng.choice([0, 0, 1, 3])
        ):
            value = (
                None
                if rng.random() < 0.05
                else rng.choice(_VALUES.get(metric, ["123456"]))
            )
            unit = rng.choice(["°C", "°F", "%", "mm", "in", "kW/m²", 'a"b', None])
            lag = timedelta(
                seconds=rng.choice([-0.5, 0, 30, 21600, 21600.9, 21601, 200000])
            )
            value_json = "null" if value is None else f"{Decimal(value):.2f}"
            unit_json = json.dumps(unit, ensure_ascii=False)
            valid_payload = (
                f'{{"value": {value_json}, "unit": {unit_json}, "sensor": "{metric}"}}'
            )
            yield make_reading(
                metric,
                value,
                event_time,
                field_id,
                unit=unit,
                ingestion_timestamp=None if rng.random() < 0.1 else event_time + lag,
                raw_payload=rng.choice([valid_payload] * 9 + _PAYLOADS),
            )


def _generate_csv_files(rng: random.Random, readings: list[dict]) -> list[dict]:
    overrides = [
        {"reading_id": "no uuid"},
        {"reading_id": readings[0]["reading_id"].upper()},
        {"field_id": "𝔽" * 51},
        {"field_id": "𝔽" * 50},
        {"source_type": ""},
        {"value": "99999999.995"},
        {"value": " 1"},
        {"value": "+.14995e2"},
        {"value": "NaN"},
        {"event_timestamp": "2024-02-30 00:00:00"},
        {"event_timestamp": "2024-03-10T02:30:00.5"},
        {"ingestion_timestamp": "2024-07-08 00:00:00Z"},
        {"raw_payload": '{"a": 1} trailing'},
        {"raw_payload": '{"a":\r\n1, "a": "x,y"}'},
    ]
    files = [
        make_landed_file(-1, ""),
        make_landed_file(-2, to_csv_text([])),
        make_landed_file(-3, "event_timestamp\n"),
    ]
    for file_id in range(70):
        rows = [
            {
                **rng.choice(readings),
                "reading_id": make_uuid(rng.randrange(250)),
                "value": "33.335",
            }
            for _ in range(rng.randint(1, 4))
        ]
        if file_id < len(overrides):
            rows[0].update(overrides[file_id])
        text = to_csv_text(rows, rng.sample(RAW.names, len(RAW.names)))
        arrival_time = datetime(2024, 7, 8, rng.choice([3, 11, 12, 20]))
        files.append(
            make_landed_file(
                file_id, rng.choice(["", "", "\ufeff\r\n"]) + text, arrival_time
            )
        )
    return files


def _generate_trusted_rows(rng: random.Random, readings: list[dict]) -> list[dict]:
    keys = {
        (
            reading["field_id"],
            reading["event_timestamp"] - timedelta(days=rng.choice([0, 0, 0, 3])),
        )
        for reading in rng.sample(readings, 80)
    }
    return [
        {
            "trusted_id": make_uuid(index),
            "field_id": field_id,
            "event_timestamp": event_time,
            **{
                name: rng.choice([None, Decimal(0), Decimal(40)])
                for name in METRIC_COLUMNS
            },
            "soil_moisture_status": rng.choice([None, "critical_high", "retired"]),
            "phenological_phase": rng.choice([None, "flowering"]),
            "is_record_complete": rng.choice([None, True, False]),
        }
        for index, (field_id, event_time) in enumerate(
            [*sorted(keys), ("gone", SEASON_START)]
        )
    ]


def _generate_forecast_responses(rng: random.Random) -> list[dict]:
    rain_variants = [
        {},
        {"rain": {}},
        *({"rain": {"3h": mm}} for mm in (None, 0.004, 0.495, 12)),
    ]
    invalid_entries = [
        [{"dt": 1.5}],
        [make_forecast_entry(temp=999.995)],
        [make_forecast_entry(), make_forecast_entry()],
        *[[]] * 25,
    ]
    responses = []
    for response_id in rng.sample(range(1000), 90):
        run_time = SEASON_START + timedelta(hours=3 * rng.randrange(-10, 45))
        entries = [
            make_forecast_entry(
                run_time + timedelta(hours=3 * step),
                rng.choice([None, 15, 20.005, 28, 30, 30.01]),
                **rng.choice(rain_variants),
            )
            for step in rng.sample(range(-1, 16), rng.choice([0, 12, 12, 12]))
        ]
        fetched_at = run_time + timedelta(minutes=rng.choice([0, 0, 5, 90]))
        location = rng.choice([*LOCATIONS, "Town", "Town", "Town", None, ""])
        responses.append(
            make_forecast_response(
                response_id, entries + rng.choice(invalid_entries), fetched_at, location
            )
        )
    malformed_bodies = [
        None,
        "{}",
        "[]",
        '{"list": null}',
        '{"list": [',
        '{"list": [null]}',
    ]
    responses += [
        make_forecast_response(-n, body, SEASON_START)
        for n, body in enumerate(malformed_bodies, start=1)
    ]
    return responses + rng.sample(responses, 10)


def _generate_forecast_rows(rng: random.Random) -> list[dict]:
    payloads = [
        None,
        "[]",
        '{"pop": "0.5", "wind": {"speed": 1e2, "gust": null}, "weather": [{"main": 5}]}',
        '{"main": {"pressure": 1012}, "weather": [{"main": ""}, {}, {"main": "Rain"}]}',
    ]
    return [
        {
            "forecast_id": make_uuid(step),
            "location_name": rng.choice(LOCATIONS),
            "forecast_timestamp": SEASON_START + timedelta(hours=3 * step),
            "temperature_c": rng.choice([None, Decimal(31)]),
            "rain_mm_3h": rng.choice([None, Decimal(1)]),
            "raw_payload": rng.choice(payloads),
            "ingestion_timestamp": rng.choice([None, datetime(2030, 1, 1)]),
        }
        for step in range(90)
    ]


def _generate_export_rows(rng: random.Random, readings: list[dict]) -> list[dict]:
    regular_values = [
        None,
        *map(Decimal, ["-0.0049", "-0.005", "2.675", "100", "100.0001", "999.9949"]),
    ]
    extreme_values = [
        Decimal(text)
        for text in ("999.995", "-999.995", "-7999", "7999", "9999999.9999")
    ]
    rows = []
    for reading in rng.choices(readings[:200], k=120):
        export_id = rng.randrange(12)
        values = regular_values + extreme_values if export_id < 4 else regular_values
        rows.append(
            {
                "export_id": export_id,
                "field_id": rng.choice(
                    [reading["field_id"]] * 5 + [None, "", ' a\r"b",\n']
                ),
                "event_timestamp": rng.choice(
                    [reading["event_timestamp"]] * 5 + [None, START]
                ),
                **{name: rng.choice(values) for name in METRIC_COLUMNS},
            }
        )
    return rows + rows[:10]


def _generate_registry_rows(rng: random.Random) -> list[dict]:
    field_ids = [*FIELDS[:-1], *(f"unsensed {index}" for index in range(25))]
    return [
        {
            "field_id": field_id,
            "farm_id": rng.choice([None, 1, 2]),
            "location_name": rng.choice([*LOCATIONS, "Town", "Town", None]),
            "latitude": None if index == 9 else rng.choice([60.0, 60.0, 60.05, 60.1]),
            "longitude": rng.choice([179.95, 180.0, -179.95]),
            "utc_offset_minutes": None if index == 2 else rng.choice([-300, 0, 0, 345]),
            "area_ha": rng.choice([None, 0.0, 1.5, 20.0, 20.0]),
            "sown_on": rng.choice([None, date(2024, 7, 5)]),
        }
        for index, field_id in enumerate(field_ids)
    ]


def _generate_observations(rng: random.Random, readings: list[dict]) -> list[dict]:
    sampled_readings = rng.sample(readings, 25)
    observations = [
        {
            "observation_id": index,
            "field_id": reading["field_id"],
            "observed_at": reading["event_timestamp"]
            + rng.choice([0, 0, 1]) * ONE_MICROSECOND,
            "phenological_phase": rng.choice(
                [None, " ", " POD_SET ", "flowering", "\temergence"]
            ),
            "recorded_at": SEASON_START + timedelta(days=rng.randrange(2)),
        }
        for index, reading in enumerate(rng.choices(sampled_readings, k=70))
    ]
    return observations + observations[:5]

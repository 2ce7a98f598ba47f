from __future__ import annotations

import pytest

from fieldlake.cli import main
from tests.rows import (
    FIXED_NOW,
    timestamp_at,
    to_csv_text,
    make_forecast_entry,
    to_json_lines,
    make_raw_df,
    make_reading,
    make_forecast_response,
    values,
)


def test_first_load_succeeds_and_build_trusted_fails_on_invalid_data(
    spark, warehouse, landing
):
    (landing / "a.csv").write_text(to_csv_text([make_reading(value="14.995")]))
    common_args = ["--warehouse", warehouse.database, "--clock", str(FIXED_NOW)]
    assert (
        main(["first-load", "--sensor-landing", str(landing), *common_args], spark) == 0
    )

    warehouse.raw.append(make_raw_df(spark, [make_reading(value=1000)]))
    assert main(["build-trusted", *common_args], spark) == 1
    assert (
        main(
            ["build-trusted", "--dates", "2024-01-01", "2024-01-31", *common_args],
            spark,
        )
        == 0
    )
    assert values(
        warehouse.trusted.read(), "air_temperature_status", "processing_timestamp"
    ) == [("alert_low", FIXED_NOW)]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("ingest-sensors --sensor-landing {0}/csv --resume", "raw_sensor_readings"),
        ("ingest-forecast --forecast-landing {0}/json", "raw_weather_forecast"),
        (
            "follow-sensors --sensor-landing {0}/csv --progress {0}/p",
            "trusted_sensor_readings",
        ),
        (
            "follow-forecast --forecast-landing {0}/json --progress {0}/p",
            "raw_weather_forecast",
        ),
        (
            "follow-readings --job alerts --readings {0}/parquet --progress {0}/p --max-files 1",
            "critical_alerts",
        ),
        (
            "scheduled-run --sensor-landing {0}/none --forecast-landing {0}/json --progress {0}/p",
            "forecast_load_log",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_populates_target_table(spark, warehouse, landing, command, table):
    for subdir in ("csv", "json"):
        (landing / subdir).mkdir()
    (landing / "csv" / "a.csv").write_text(to_csv_text([make_reading()]))
    (landing / "json" / "a.json").write_text(
        to_json_lines([make_forecast_response(1, [make_forecast_entry()])])
    )
    make_raw_df(spark, [make_reading(value=36)]).write.parquet(str(landing / "parquet"))

    assert (
        main(
            [*command.format(landing).split(), "--warehouse", warehouse.database], spark
        )
        == 0
    )
    assert spark.table(f"{warehouse.database}.{table}").count() == 1


def test_build_kpis_filters_by_date_range_and_setup_resets_warehouse(spark, warehouse):
    warehouse.raw.append(
        make_raw_df(
            spark, [make_reading(time=timestamp_at(days=day)) for day in range(3)]
        )
    )
    common_args = ["--warehouse", warehouse.database]
    assert (
        main(["build-kpis", "--dates", "2024-03-11", "2024-03-12", *common_args], spark)
        == 0
    )
    assert spark.table(f"{warehouse.database}.refined_daily_kpis").count() == 2

    assert (
        main(["load-database", "--sensor-landing", "anywhere", *common_args], spark)
        == 1
    )
    assert main(["setup", *common_args], spark) == 0
    assert warehouse.raw.read().isEmpty()


def test_query_writes_result_to_output_path(spark, test_data, tmp_path):
    output = str(tmp_path / "result")
    snapshot = str(test_data / "sf0.001")
    assert (
        main(
            ["query", "rain_events", "--snapshot", snapshot, "--output", output], spark
        )
        == 0
    )
    assert not spark.read.parquet(output).isEmpty()


def test_query_reads_from_warehouse(spark, warehouse, capsys):
    warehouse.raw.append(make_raw_df(spark, [make_reading(value=36)]))
    assert (
        main(["query", "latest_field_status", "--warehouse", warehouse.database], spark)
        == 0
    )
    assert "critical_high" in capsys.readouterr().out


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "drought zones" in capsys.readouterr().out


def test_missing_required_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        main(["ingest-forecast", "--warehouse", "farm"])
    assert "--forecast-landing" in capsys.readouterr().err

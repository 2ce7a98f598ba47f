"""Tests for incremental streaming, checkpoint restarts, and recovery from mid-batch failures."""

from __future__ import annotations

import itertools
import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fieldlake.plans.scheduled import RETRY_DELAY, read_ingestion_log, run_ingestion
from fieldlake.schemas import RAW
from fieldlake.sources import folders
from fieldlake.sources.snapshot import Snapshot
from fieldlake.streaming import readings as jobs
from fieldlake.streaming.progress import (
    Progress,
    get_micro_batch_files,
    for_each_micro_batch,
)
from fieldlake.streaming.queries import stream_drop_resends
from tests.rows import (
    START,
    make_arrow_table,
    timestamp_at,
    to_csv_text,
    make_forecast_entry,
    collect_all_values,
    to_json_lines,
    make_raw_df,
    make_reading,
    make_forecast_response,
    values,
)


@pytest.fixture
def progress(tmp_path) -> Progress:
    return Progress(str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, landing, progress):
    """Return a helper that writes readings to the landing folder and runs a job to completion."""
    file_counter = itertools.count()

    def write_and_run(job, table, readings):
        pq.write_table(
            make_arrow_table(RAW.name, readings),
            landing / f"{next(file_counter)}.parquet",
        )
        job(
            jobs.stream_readings(spark, str(landing)), table, progress
        ).awaitTermination()

    return write_and_run


def inject_failure_after_write(
    monkeypatch, target, method_name: str, times: int = 1
) -> None:
    """Patch a write method to raise after writing on its first `times` calls.

    Simulates a crash between the write and the checkpoint commit.
    """
    original_method = getattr(target, method_name)
    call_counter = itertools.count(1)

    def write_then_fail(*args):
        original_method(*args)
        if next(call_counter) <= times:
            raise OSError("made-up failure")

    monkeypatch.setattr(target, method_name, write_then_fail)


def test_running_stream_processes_successive_micro_batches(
    spark, warehouse, landing, tmp_path
):
    table = warehouse.table(jobs.WINDOW_METRICS)
    config = Progress(str(tmp_path / "progress"), every="100 milliseconds")
    query = jobs.follow_window_metrics(
        jobs.stream_readings(spark, str(landing)), table, config
    )
    try:
        for expected_count in (1, 2):
            make_raw_df(spark, [make_reading()]).coalesce(1).write.mode(
                "append"
            ).parquet(str(landing))
            query.processAllAvailable()
            assert values(table.read(), "window_start", "readings") == [
                (timestamp_at(hours=start_hour), expected_count)
                for start_hour in (-2, -1, 0)
            ]
    finally:
        query.stop()


def test_late_reading_merges_two_alerts(warehouse, deliver):
    table = warehouse.table(jobs.CRITICAL_BURSTS)
    initial_readings = [
        make_reading(value=36),
        make_reading(value=40, time=timestamp_at(hours=6)),
    ]
    deliver(jobs.follow_critical_readings, table, initial_readings)
    assert jobs.get_critical_alerts(table).count() == 2

    deliver(
        jobs.follow_critical_readings,
        table,
        [make_reading(value=37, time=timestamp_at(hours=3))],
    )
    assert collect_all_values(jobs.get_critical_alerts(table)) == [
        ("A", "air_temperature", "critical_high", START, timestamp_at(hours=6), 3, 40)
    ]


def test_stream_deduplication_keeps_one_source_row_per_measurement(spark, test_data):
    snapshot_dir = str(test_data / "sf0.01")
    spec = jobs.MEASUREMENTS
    source_df = Snapshot(spark, snapshot_dir).readings.select(spec.names)
    deduplicated_df = stream_drop_resends(spark, snapshot_dir)

    assert deduplicated_df.exceptAll(source_df).isEmpty()
    assert values(deduplicated_df, *spec.key) == collect_all_values(
        source_df.select(*spec.key).distinct()
    )
    assert deduplicated_df.count() < source_df.count()


def test_each_micro_batch_lists_only_its_own_files(spark, landing, tmp_path):
    file_names = [f"{index:02}.txt" for index in range(12)]
    for index, name in enumerate(file_names):
        (landing / name).write_text("x" * (index % 2))
        os.utime(landing / name, (86_400 + index, 86_400 + index))
    config = Progress(str(tmp_path / "progress"), max_files=1)
    files_per_batch = []

    def record_batch_files(_, batch_id):
        files = get_micro_batch_files(spark, config, batch_id).collect()
        files_per_batch.append([os.path.basename(file.uri) for file in files])

    stream_df = folders.build_file_stream_reader(
        spark, "value string", config.max_files
    ).text(str(landing))
    for_each_micro_batch(stream_df, config, record_batch_files).awaitTermination()
    assert files_per_batch == [[name] for name in file_names]


def test_scheduled_tasks_are_independent_and_retried_once(
    warehouse, tmp_path, monkeypatch
):
    directories = [tmp_path / name for name in ("sensor", "forecast", "progress")]
    for directory in directories:
        directory.mkdir()
    (directories[0] / "a.csv").write_text(to_csv_text([make_reading(), make_reading()]))
    (directories[1] / "a.json").write_text(
        to_json_lines([make_forecast_response(1, [make_forecast_entry()])])
    )
    log_columns = ("feed", "run_no", "outcome", "rows_loaded")

    inject_failure_after_write(monkeypatch, warehouse.raw, "append", times=2)
    inject_failure_after_write(monkeypatch, warehouse.forecast_log, "append", times=1)
    with pytest.raises(StreamingQueryException):
        run_ingestion(warehouse, *map(str, directories), retry_delay=timedelta(0))
    assert values(read_ingestion_log(warehouse), *log_columns) == [
        ("forecast", 1, "loaded", 1)
    ]

    (directories[0] / "empty.csv").touch()
    run_ingestion(warehouse, *map(str, directories), retry_delay=timedelta(0))
    assert values(read_ingestion_log(warehouse), *log_columns) == [
        ("forecast", 1, "loaded", 1),
        ("sensor", 2, "loaded", 2),
        ("sensor", 2, "refused", 0),
    ]
    assert warehouse.raw.read().count() == 2
    assert RETRY_DELAY == timedelta(minutes=5)

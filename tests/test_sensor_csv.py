"""Tests for sensor CSV ingestion using synthetic files, many intentionally malformed."""

from __future__ import annotations

import csv
import io
import os
import random
from datetime import datetime
from fieldlake.schemas import RAW
from fieldlake.sources.sensor_csv import (
    parse_data_records,
    land_files,
    read_files,
    split_records,
)
from tests.rows import (
    timestamp_at,
    to_csv_text,
    collect_all_values,
    make_df,
    make_landed_file,
    make_reading,
    values,
)

HEADER = "field_id,event_timestamp,ingestion_timestamp"


def make_csv_files_df(spark, contents):
    return make_df(
        spark,
        "sensor_csv_files",
        [make_landed_file(*entry) for entry in enumerate(contents)],
    )


def test_parses_any_column_order_quoting_and_line_ending(spark):
    rng = random.Random(0)
    contents, expected = [], []
    for file_id in range(60):
        header = rng.sample(RAW.names, len(RAW.names))
        rows = [
            {
                name: "".join(rng.choices('a é𝔽,"\\\r\n', k=rng.randrange(5)))
                for name in header
            }
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"]) if quoting == csv.QUOTE_ALL else "\r\n"
        writer = csv.DictWriter(
            buffer, header, lineterminator=line_ending, quoting=quoting
        )
        writer.writeheader()
        writer.writerows(rows)
        contents.append(buffer.getvalue())
        for record_no, row in enumerate(rows, start=1):
            expected.append(
                (file_id, record_no, *(row[name] or None for name in RAW.names))
            )

    records_df = parse_data_records(make_csv_files_df(spark, contents))
    assert values(records_df, "file_id", "record_no", *RAW.names) == expected


def test_handles_bom_blank_lines_short_records_and_null_tokens(spark):
    text = f'\ufeff\n{HEADER}\r\n\r\nNA,NA,"null"\n\n x \n""\nsay "hi",NaN,nan'
    records_df = parse_data_records(make_csv_files_df(spark, [text]))
    assert values(records_df, "record_no", *HEADER.split(",")) == [
        (1, "NA", None, None),
        (2, " x ", None, None),
        (3, None, None, None),
        (4, 'say "hi"', None, "nan"),
    ]


def test_multi_megabyte_cell_is_not_truncated(spark):
    payload = '"a,\n' * 500_000
    records_df = parse_data_records(
        make_csv_files_df(spark, [to_csv_text([make_reading(raw_payload=payload)])])
    )
    assert values(records_df, "raw_payload") == [payload]


def test_landed_files_round_trip(spark, tmp_path):
    dst_gap_timestamp = timestamp_at(hours=2.5, microseconds=7)
    rows = [
        make_landed_file(-5, "\ufeffa\r", dst_gap_timestamp),
        make_landed_file(6, ""),
        make_landed_file(7, "é\n"),
    ]
    file_names = ["", "a/b: *%2F?.csv", "a._COPYING_", "é" * 300]
    rows += [
        make_landed_file(n, "x" * (n % 2)) | {"file_name": name}
        for n, name in enumerate(file_names)
    ]
    files_df = make_df(spark, "sensor_csv_files", rows)
    folder = str(tmp_path / "a folder+1%")
    land_files(files_df, folder)
    assert collect_all_values(read_files(spark, folder)) == collect_all_values(files_df)


def test_handles_special_file_names_and_unreadable_content(spark, landing):
    (landing / "north + 5%.csv").write_text(to_csv_text([make_reading()]))
    os.utime(landing / "north + 5%.csv", (86_400, 86_400))
    for name in ("empty.csv", "_SUCCESS", ".hidden"):
        (landing / name).touch()
    (landing / "latin.csv").write_bytes(
        to_csv_text([make_reading(unit="°C")]).encode("latin-1")
    )

    records_df = split_records(read_files(spark, str(landing)))
    assert values(records_df, "file_name", "readable", "record_no") == [
        ("empty.csv", False, 0),
        ("latin.csv", False, 0),
        ("north + 5%.csv", True, 1),
    ]
    assert values(records_df.filter("readable"), "landed_at") == [datetime(1970, 1, 2)]


def test_missing_or_empty_folder_returns_no_rows(spark, landing):
    assert parse_data_records(read_files(spark, str(landing / "absent"))).isEmpty()
    assert parse_data_records(read_files(spark, str(landing))).isEmpty()

"""Read and write sensor CSV files in the landing folder.

Each file has its own header and is accepted or rejected as a whole, whereas Spark's CSV source
applies one header to all files and tolerates malformed quoting. Each file is therefore read as a
single row and parsed with built-in expressions. Parallelism is per file, as with any multiline CSV.

A file name of the form ``<yyyyMMddTHHmmss.SSSSSS>_<file id>_<name>`` encodes the landing time and
file id. Other files use their modification time as the landing time and a hash of that time and
their path as the id. A name that is not file-system safe follows a ``~`` instead, hex-encoded and
split across subfolders.
"""

from __future__ import annotations

import re
from functools import cache
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.binding import let
from fieldlake.functions.text import TIMESTAMP_FORMAT
from fieldlake.schemas import RAW, ColumnSpec
from fieldlake.sources import folders

LANDED_FILE_SCHEMA = (
    "file_id bigint, file_name string, landed_at timestamp_ntz, content string"
)
FILE_COLUMNS = ("file_id", "file_name", "landed_at")

# Headers required in every file, and strings treated as null in numeric and timestamp columns.
REQUIRED_HEADERS = ("event_timestamp", "ingestion_timestamp")
MISSING_VALUE_TEXTS = ("NA", "NaN", "null")

RECORDS_PER_WRITTEN_FILE = 20_000

_CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

_FILE_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
_TIMESTAMPED_PATH_PATTERN = (
    r"/(\d{8}T\d{6}\.\d{6})_(-?\d+)(?:_([^/]*)|~([\p{XDigit}/]*))\z"
)
_SAFE_NAME_PATTERN = r"\A(?!.*_COPYING_)[\w.-]{0,200}\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Atomic groups and possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_CELL_PATTERN = r'(?:"[^"]*")++'
_UNQUOTED_CELL_PATTERN = r'(?!")[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+'
_CELL_PATTERN = rf"(?>{_QUOTED_CELL_PATTERN}|{_UNQUOTED_CELL_PATTERN})"
_NEXT_CELL_PATTERN = rf"\G({_CELL_PATTERN}),"
# On malformed quoting, the last alternative consumes the rest of the file and captures nothing.
_NEXT_RECORD_PATTERN = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)(?:({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)|(?s:.++))"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its full content, or no rows if ``path`` does not exist."""
    return read_non_empty_files(spark, path).unionByName(find_empty_files(spark, path))


def read_non_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files like :func:`read_files`, excluding zero-byte files, which Spark scans skip."""
    if not folders.exists(spark, path):
        return spark.createDataFrame([], LANDED_FILE_SCHEMA)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return _with_file_metadata(reader.load(path))


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they land in ``folder``, skipping zero-byte files."""
    return _with_file_metadata(
        folders.build_file_stream_reader(spark, _BINARY_FILE_SCHEMA, None)
        .format("binaryFile")
        .load(folder)
    )


def as_empty_files(listing: DataFrame) -> DataFrame:
    """Convert a listing of ``uri`` and ``modified`` to landed-file rows with empty content."""
    metadata_columns = _parse_file_metadata(
        _uri_to_path(F.col("uri")), F.col("modified")
    )
    return listing.select(*metadata_columns, F.lit("").alias("content"))


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Find the zero-byte files at ``path`` by checking file sizes on the executors."""
    uris = list(map(_to_arrow_uri, folders.glob_paths(spark, path)))

    def list_empty_files(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSelector, FileSystem

        for uri in (
            uris[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            file_system, root = FileSystem.from_uri(uri)
            is_file = file_system.get_file_info(root).is_file
            selector = [root] if is_file else FileSelector(root, recursive=True)
            for entry in file_system.get_file_info(selector):
                relative_path = entry.path.removeprefix(root)
                if entry.size == 0 and not re.search(
                    r"/[._]|\._COPYING_\Z", relative_path
                ):
                    record = {
                        "uri": [uri + quote(relative_path)],
                        "millis": [entry.mtime_ns // 10**6],
                    }
                    yield pa.record_batch(record)

    num_partitions = min(max(len(uris), 1), spark.sparkContext.defaultParallelism)
    listing = spark.range(0, len(uris), 1, num_partitions).mapInArrow(
        list_empty_files, "uri string, millis bigint"
    )
    return as_empty_files(listing.withColumn("modified", F.timestamp_millis("millis")))


def _to_arrow_uri(uri: str) -> str:
    return uri.replace("s3a://", "s3://", 1)


def _uri_to_path(uri: Column) -> Column:
    without_scheme = F.regexp_replace(uri, r"\A[^/]*/+", "/")
    return F.url_decode(F.replace(without_scheme, F.lit("+"), F.lit("%2B")))


def _with_file_metadata(binary_files: DataFrame) -> DataFrame:
    metadata_columns = _parse_file_metadata(
        _uri_to_path(F.col("_metadata.file_path")), F.col("modificationTime")
    )
    return binary_files.select(*metadata_columns, F.col("content").cast("string"))


def _parse_file_metadata(path: Column, modified_at: Column) -> list[Column]:
    timestamp, file_id, plain_name, hex_name = (
        F.regexp_extract(path, _TIMESTAMPED_PATH_PATTERN, n) for n in range(1, 5)
    )
    original_name = F.concat(
        plain_name, F.unhex(F.replace(hex_name, F.lit("/"))).cast("string")
    )
    basename = F.substring_index(path, "/", -1)
    modified_or_now = F.coalesce(modified_at, F.current_timestamp()).cast(
        "timestamp_ntz"
    )
    modified_utc = F.convert_timezone(None, F.lit("UTC"), modified_or_now)
    iso_timestamp = F.regexp_replace(
        timestamp, r"(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    return [
        F.coalesce(file_id.try_cast("bigint"), F.xxhash64(path, modified_at)).alias(
            "file_id"
        ),
        F.when(timestamp == "", basename).otherwise(original_name).alias("file_name"),
        F.coalesce(iso_timestamp.try_cast("timestamp_ntz"), modified_utc).alias(
            "landed_at"
        ),
    ]


def split_records(files: DataFrame) -> DataFrame:
    """Split files into one row of strings per record, mapped to RAW columns by header name.

    ``record_no`` starts at 1. A file without records yields one placeholder row numbered 0 so that
    every file is accounted for. ``readable`` distinguishes header-only files from malformed ones.
    """
    records = (
        files.select(*FILE_COLUMNS, _parse_csv_content().alias("records"))
        .withColumn("readable", F.col("records").isNotNull())
        .select(
            *FILE_COLUMNS,
            "readable",
            F.posexplode_outer("records").alias("index", "cells"),
        )
    )
    return records.select(
        *FILE_COLUMNS,
        "readable",
        F.coalesce(F.col("index") + 1, F.lit(0)).cast("bigint").alias("record_no"),
        *map(_cell_or_null, RAW.columns),
    )


def parse_data_records(files: DataFrame) -> DataFrame:
    """Return the data records of readable files, excluding placeholder rows."""
    return split_records(files).filter(F.col("record_no") > 0).drop("readable")


@cache
def _parse_csv_content() -> Column:
    """Parse a file's data records into cell arrays in RAW column order, or null if unreadable."""

    def parse_lines(lines: Column) -> Column:
        is_well_formed = F.is_valid_utf8("content") & ~F.array_contains(lines, "")
        return F.when(
            is_well_formed, let(F.transform(lines, _split_cells), _map_cells_by_header)
        )

    return let(
        F.regexp_extract_all("content", F.lit(_NEXT_RECORD_PATTERN)), parse_lines
    )


def _map_cells_by_header(rows: Column) -> Column:
    known_headers = F.lit(RAW.names)
    required_headers = F.lit(list(REQUIRED_HEADERS))

    def select_cells(indices: Column) -> Column:
        return F.transform(
            F.slice(rows, 2, F.size(rows)),
            lambda cells: F.transform(
                indices, lambda index: _unquote(F.get(cells, index))
            ),
        )

    def apply_header(header: Column) -> Column:
        matches_schema = (
            (F.size(F.array_intersect(header, known_headers)) == F.size(header))
            & (F.size(F.array_except(required_headers, header)) == 0)
            & F.forall(rows, lambda cells: F.size(cells) <= F.size(header))
        )
        indices = F.transform(
            known_headers, lambda name: F.array_position(header, name).cast("int") - 1
        )
        return F.when(matches_schema, let(indices, select_cells))

    return let(F.transform(F.get(rows, 0), _unquote), apply_header)


def _split_cells(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_CELL_PATTERN))


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


@cache
def _cell_or_null(column: ColumnSpec) -> Column:
    cell = F.col("cells")[RAW.columns.index(column)]
    null_values = ("",) if column.type == "string" else ("", *MISSING_VALUE_TEXTS)
    return F.when(~cell.isin(*null_values), cell).alias(column.name)


def write_readings(readings: DataFrame, folder: str) -> None:
    """Append RAW rows to a landing folder as CSV that round-trips through :func:`read_files`."""
    writer = (
        readings.select(RAW.names).write.mode("append").options(**_CSV_WRITE_OPTIONS)
    )
    writer.option("maxRecordsPerFile", RECORDS_PER_WRITTEN_FILE).csv(folder)


def read_written_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read :func:`write_readings` output. Its layout is known, so Spark's CSV source suffices."""
    reader = spark.read.schema(RAW.ddl).options(**_CSV_WRITE_OPTIONS)
    return reader.options(multiLine=True, mode="FAILFAST").csv(folder)


def land_files(files: DataFrame, folder: str) -> None:
    """Restore archived files, byte for byte, to a landing folder under timestamped names.

    Spark's writers cannot set output file names, so each task writes its files directly. Retries
    are idempotent: they write the same bytes under the same names.
    """
    uri = _to_arrow_uri(folders.make_folder(files.sparkSession, folder))

    def write_files(batches):
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                if subfolder := name.rpartition("/")[0]:
                    file_system.create_dir(f"{root}/{subfolder}")
                with file_system.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    file.write(content.as_py())
        yield from ()

    hex_suffix = F.concat(
        F.lit("~"), F.regexp_replace(F.hex("file_name"), ".{200}(?=.)", "$0/")
    )
    plain_suffix = F.when(
        F.col("file_name").rlike(_SAFE_NAME_PATTERN), F.concat(F.lit("_"), "file_name")
    )
    # Avoid date_format, which would convert the timestamp through the session time zone.
    timestamp = F.to_csv(
        F.struct("landed_at"), {"timestampNTZFormat": _FILE_TIMESTAMP_FORMAT}
    )
    output_files = files.select(
        F.concat(
            timestamp, F.lit("_"), "file_id", plain_suffix.otherwise(hex_suffix)
        ).alias("name"),
        F.col("content").cast("binary"),
    )
    output_files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()

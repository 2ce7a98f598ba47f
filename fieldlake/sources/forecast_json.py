"""Read and write forecast responses in a landing folder.

The weather service client writes each response as one line of JSON: an envelope with the response
id, the requested location, the UTC time of the request, and the response text as ``body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.text import TIMESTAMP_FORMAT
from fieldlake.sources import folders

RESPONSE_SCHEMA = (
    "response_id bigint, location_name string, fetched_at timestamp_ntz, body string"
)

_LANDED_LINE_SCHEMA = f"{RESPONSE_SCHEMA}, broken_line string"
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": "broken_line",
    "recursiveFileLookup": "true",
}


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses at ``path``, or return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return spark.createDataFrame([], RESPONSE_SCHEMA)
    return _with_response_id(
        spark.read.schema(_LANDED_LINE_SCHEMA).options(**_READ_OPTIONS).json(path)
    )


def stream_responses(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream responses from a landing folder as they arrive."""
    lines = (
        folders.build_file_stream_reader(spark, _LANDED_LINE_SCHEMA, max_files)
        .options(**_READ_OPTIONS)
        .json(folder)
    )
    return _with_response_id(lines)


def _with_response_id(lines: DataFrame) -> DataFrame:
    """Fill missing response ids with a content hash, including for corrupt records."""
    content_hash = F.xxhash64("location_name", "fetched_at", "body", "broken_line")
    return lines.withColumn(
        "response_id", F.coalesce("response_id", content_hash)
    ).drop("broken_line")


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing folder."""
    responses.write.mode("append").option("timestampNTZFormat", TIMESTAMP_FORMAT).json(
        folder
    )

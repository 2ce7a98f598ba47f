"""Checks on the source JSON payload stored with each RAW reading.

Most payloads exactly match the canonical JSON a logger writes for the reading's columns. String
comparison is much cheaper than parsing, so only non-canonical payloads are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.documents import (
    as_number,
    as_text,
    is_missing_or_null,
    json_type,
)
from fieldlake.functions.times import event_date
from fieldlake.schemas import FIELD_DAY_KEY
from fieldlake.session import allow_duplicate_json_keys

_EXPECTED_JSON_TYPES = {"value": "number", "unit": "string", "sensor": "string"}


def audit_payloads(readings: DataFrame) -> DataFrame:
    """Return readings whose columns do not match their payload, each with its first ``finding``."""
    allow_duplicate_json_keys(readings.sparkSession)
    payload = F.col("payload")
    payload_value = F.col("payload.value")

    def is_mismatch(key: str, parsed_value: Column, column: str) -> Column:
        is_match = F.coalesce(parsed_value == F.col(column), F.lit(False))
        return F.when(
            is_missing_or_null(payload[key]), F.col(column).isNotNull()
        ).otherwise(~is_match)

    finding = (
        F.when(F.col("raw_payload").isNull(), "no_payload")
        .when(payload.isNull(), "not_object")
        .when(~json_type(payload_value).isin("number", "null"), "value_not_number")
        .when(
            is_mismatch("value", as_number(payload_value, "decimal(10,2)"), "value"),
            "value_differs",
        )
        .when(is_mismatch("unit", as_text(payload["unit"]), "unit"), "unit_differs")
        .when(
            is_mismatch("sensor", as_text(payload["sensor"]), "measurement_type"),
            "type_differs",
        )
    )
    parsed = readings.filter(~_is_canonical_payload()).withColumn(
        "payload",
        _parse_payload("struct<value: variant, unit: variant, sensor: variant>"),
    )
    # The explode blocks predicate pushdown, which would re-parse the JSON for every comparison.
    findings = parsed.select(
        "reading_id", "field_id", F.explode(F.array(finding)).alias("finding")
    )
    return findings.filter(F.col("finding").isNotNull())


def profile_payload_keys(readings: DataFrame) -> DataFrame:
    """Profile the top-level payload keys and the JSON types of their values per day."""
    allow_duplicate_json_keys(readings.sparkSession)
    expected_types = F.create_map(
        *(F.lit(item) for pair in _EXPECTED_JSON_TYPES.items() for item in pair)
    )
    actual_types = F.transform_values(
        _parse_payload("map<string, variant>"), lambda _, v: json_type(v)
    )
    payload_schema = F.when(
        _is_canonical_payload(), F.map_entries(expected_types)
    ).otherwise(F.map_entries(actual_types))
    return (
        readings.select("field_id", event_date(), payload_schema.alias("shape"))
        .groupBy(*FIELD_DAY_KEY, "shape")
        .count()
        .select(
            *FIELD_DAY_KEY,
            "count",
            F.inline_outer("shape").alias("payload_key", "json_type"),
        )
        .filter(F.col("payload_key").isNotNull())
        .groupBy("event_date", "payload_key", "json_type")
        .agg(
            F.sum("count").alias("readings"),
            F.count_distinct("field_id").alias("field_count"),
        )
    )


def _is_canonical_payload() -> Column:
    unit = F.col("unit")
    measurement_type = F.col("measurement_type")
    parts = (
        '{"value": ',
        F.col("value"),
        ', "unit": "',
        unit,
        '", "sensor": "',
        measurement_type,
        '"}',
    )
    canonical_json = F.concat(*(F.lit(part).cast("string") for part in parts))
    needs_escaping = F.concat(unit, measurement_type).rlike(r'["\\\x00-\x1f]')
    return F.coalesce(
        (F.col("raw_payload") == canonical_json) & ~needs_escaping, F.lit(False)
    )


def _parse_payload(target_type: str) -> Column:
    """Parse the payload as a struct or map, returning null unless it is a JSON object."""
    return F.try_parse_json("raw_payload").try_cast(target_type)

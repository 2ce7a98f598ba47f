"""Parse the weather service's JSON responses into typed forecast rows.

A response is accepted or rejected as a whole. It is validated within its own row, before its
``list`` is exploded, so validation needs no shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.binding import let
from fieldlake.functions.documents import (
    ROOT_PATH,
    as_number,
    as_text,
    json_type,
    get_variant,
    parse_document,
)
from fieldlake.functions.times import from_epoch_seconds
from fieldlake.operators.conform import assign_ids
from fieldlake.operators.merge import merge
from fieldlake.schemas import FORECAST, FORECAST_KEY
from fieldlake.session import allow_duplicate_json_keys

RESPONSE_COLUMNS = ("response_id", "location_name", "fetched_at")

# The JSON path of each forecast column within an element of a response's list.
VALUE_PATHS = {
    "temperature_c": "$.main.temp",
    "humidity_pct": "$.main.humidity",
    "rain_mm_3h": "$.rain['3h']",
    "weather_condition": "$.weather[0].main",
}

# Additional numeric fields, which stay in the payload and are extracted on demand.
EXTRA_PATHS = {
    "pressure_hpa": "$.main.pressure",
    "wind_speed": "$.wind.speed",
    "wind_gust": "$.wind.gust",
    "cloud_pct": "$.clouds.all",
    "rain_chance": "$.pop",
}

_MAX_EPOCH_SECONDS = 253_402_300_799
_COLUMNS = {column.name: column for column in FORECAST.columns}
_RAIN_COLUMN = "rain_mm_3h"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each response into arrays of typed ``elements`` and ``broken_rules``.

    Duplicate deliveries are retained: deduplicating here would shuffle every response body.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    parsed = responses.select(*RESPONSE_COLUMNS, _parse_elements().alias("elements"))
    return parsed.withColumn("broken_rules", _collect_violations())


def is_accepted() -> Column:
    """Return a predicate for rows of :func:`parse_responses` that passed validation."""
    return F.size("broken_rules") == 0


def find_response_violations(responses: DataFrame) -> DataFrame:
    """Return one row per distinct response and violated rule."""
    violations = parse_responses(responses).select(
        "response_id",
        F.explode_outer("broken_rules").alias("rule"),
        "location_name",
        "fetched_at",
    )
    return violations.filter(F.col("rule").isNotNull()).distinct()


def explode_accepted_elements(parsed: DataFrame, *report_cols: str) -> DataFrame:
    """Explode accepted responses into typed rows, keeping each raw ``element`` as a variant.

    If ``report_cols`` are given, every response emits one extra row with their values. Those
    columns are null in all other rows.
    """
    elements = F.when(is_accepted(), F.col("elements"))
    if report_cols:
        elements = F.concat(F.coalesce(elements, F.array()), F.array(F.lit(None)))
    exploded = parsed.select(*RESPONSE_COLUMNS, *report_cols, F.posexplode(elements))
    return exploded.select(
        "response_id",
        F.col("pos").alias("position"),
        "location_name",
        "fetched_at",
        from_epoch_seconds(F.col("col.dt")).alias("forecast_timestamp"),
        *(f"col.{name}" for name in VALUE_PATHS),
        "col.element",
        *(
            F.when(F.col("col").isNull(), F.col(name)).alias(name)
            for name in report_cols
        ),
    )


def forecast_history(responses: DataFrame) -> DataFrame:
    """Return all issued forecasts with their payloads, including superseded versions."""
    return _with_payload(
        explode_accepted_elements(parse_responses(responses.distinct()))
    )


def issued_values(responses: DataFrame) -> DataFrame:
    """Return :func:`forecast_history` without the payloads, which make up nearly all of its size."""
    return (
        explode_accepted_elements(parse_responses(responses)).drop("element").distinct()
    )


def get_latest_forecasts(parsed: DataFrame, *report_cols: str) -> DataFrame:
    """Return the most recently fetched element per location and time, as forecast table rows.

    Spark keeps only each task's top-ranked rows before the shuffle, so a frequently fetched
    location does not cause skew.

    Distinct values of ``report_cols`` from all responses, including rejected ones, are returned in
    rows with a null ``forecast_timestamp``. This avoids parsing the responses again for reporting.
    """
    recency_window = Window.partitionBy(*FORECAST_KEY, *report_cols).orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    latest = (
        explode_accepted_elements(parsed, *report_cols)
        .withColumn("age", F.row_number().over(recency_window))
        .filter("age = 1")
        .withColumnRenamed("fetched_at", "ingestion_timestamp")
    )
    forecasts = assign_ids(_with_payload(latest), FORECAST)
    return forecasts.select(*FORECAST.names, "response_id", *report_cols)


def drop_superseded_forecasts(latest: DataFrame, origins: DataFrame) -> DataFrame:
    """Drop rows of :func:`get_latest_forecasts` whose key was already loaded from a later response.

    ``origins`` is the forecast table's lineage side table, and ``is_new`` flags rows not yet in it.
    A stored row with no recorded origin can be overwritten by any response.
    """
    version = F.struct("ingestion_timestamp", "response_id")
    stored_version = F.col("newest")
    max_versions = origins.groupBy(*FORECAST_KEY).agg(F.max(version).alias("newest"))
    return (
        latest.join(max_versions, list(FORECAST_KEY), "left")
        .filter(stored_version.isNull() | (version >= stored_version))
        .withColumn("is_new", stored_version.isNull() | (version > stored_version))
        .drop("newest")
    )


def preview_forecast_upsert(
    target: DataFrame, origins: DataFrame | None, responses: DataFrame
) -> DataFrame:
    """Return the result of upserting ``responses`` into the ``target`` forecasts, without writing."""
    updates = get_latest_forecasts(parse_responses(responses))
    if origins is not None:
        updates = drop_superseded_forecasts(updates, origins)
    return merge(target, updates, FORECAST)


def extract_payload_fields(forecasts: DataFrame) -> DataFrame:
    """Extract the ``EXTRA_PATHS`` fields and all weather ``conditions`` from stored payloads."""
    allow_duplicate_json_keys(forecasts.sparkSession)
    payload = F.col("payload")
    weather = F.try_variant_get(payload, "$.weather", "array<variant>")
    condition_names = F.array_compact(
        F.transform(weather, lambda entry: as_text(get_variant(entry, "$.main")))
    )
    conditions = let(
        condition_names,
        lambda names: F.when(F.size(names) > 0, F.array_join(names, ",")),
    )
    return forecasts.withColumn("payload", F.try_parse_json("raw_payload")).select(
        "forecast_id",
        *FORECAST_KEY,
        *(
            as_number(get_variant(payload, path), "double").alias(name)
            for name, path in EXTRA_PATHS.items()
        ),
        conditions.alias("conditions"),
    )


def _with_payload(elements: DataFrame) -> DataFrame:
    return elements.withColumn("raw_payload", F.to_json("element")).drop("element")


@cache
def _parse_elements() -> Column:
    return F.transform(_parse_forecast_list(F.col("body")), _parse_element)


@cache
def _collect_violations() -> Column:
    elements = F.col("elements")
    location = F.col("location_name")
    max_length = _COLUMNS["location_name"].max_length
    timestamps = F.array_compact(elements["dt"])
    element_violations = F.flatten(F.transform(elements, _get_element_violations))
    response_rules = {
        "bad_envelope": F.col("fetched_at").isNull(),
        "bad_location": location.isNull() | ~F.length(location).between(1, max_length),
        "bad_body": elements.isNull(),
        "repeated_dt": F.size(F.array_distinct(timestamps)) < F.size(timestamps),
    }
    response_violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in response_rules.items())
    )
    return F.array_compact(
        F.array_union(response_violations, F.coalesce(element_violations, F.array()))
    )


def _parse_forecast_list(body: Column) -> Column:
    """Parse a body's ``list`` into a variant array: empty if absent, null if the body is invalid."""

    def extract_elements(parsed: Column) -> Column:
        elements = F.try_variant_get(parsed, f"{ROOT_PATH}.list", "array<variant>")
        fields = F.try_variant_get(parsed, ROOT_PATH, "struct<list: variant>")
        return F.coalesce(
            elements, F.when(fields.isNotNull() & fields["list"].isNull(), F.array())
        )

    return let(parse_document(body), extract_elements)


def _parse_element(element: Column) -> Column:
    """Parse an element into a struct of its typed values and the raw variant.

    Invalid values become null; :func:`_get_element_violations` reports the reason.
    """
    values = (_extract_value(element, name).alias(name) for name in VALUE_PATHS)
    return F.struct(_time(element).alias("dt"), *values, element.alias("element"))


def _time(element: Column) -> Column:
    def cast_if_integral(seconds: Column) -> Column:
        return F.when(seconds == F.floor(seconds), seconds.cast("long"))

    raw_dt = get_variant(element, "$.dt")
    epoch_seconds = F.coalesce(
        as_number(raw_dt, "long"),
        let(as_number(raw_dt, "decimal(30,18)"), cast_if_integral),
    )
    return let(
        epoch_seconds,
        lambda seconds: F.when(seconds.between(0, _MAX_EPOCH_SECONDS), seconds),
    )


def _extract_value(element: Column, name: str) -> Column:
    column = _COLUMNS[name]
    raw_value = get_variant(element, VALUE_PATHS[name])
    if column.type == "string":
        return let(
            as_text(raw_value),
            lambda text: F.when(F.length(text) <= column.max_length, text),
        )
    number = as_number(raw_value, column.type)
    if name != _RAIN_COLUMN:
        return number
    rain = get_variant(element, "$.rain")
    is_dry = rain.isNull() | (raw_value.isNull() & (json_type(rain) == "object"))
    return F.when(is_dry, F.lit(column.default).cast(column.type)).otherwise(number)


def _get_element_violations(typed: Column) -> Column:
    """Return the violated rule for each null value in a parsed element, except allowed JSON nulls."""

    def get_violation(name: str) -> Column:
        raw_value = get_variant(typed["element"], VALUE_PATHS[name])
        expected_type = "string" if _COLUMNS[name].type == "string" else "number"
        # Rain is optional, so a missing amount parses to null only if "rain" is not a JSON object.
        return (
            F.when(typed[name].isNotNull() | F.is_variant_null(raw_value), None)
            .when(
                raw_value.isNull(),
                "bad_value" if name == _RAIN_COLUMN else "missing_key",
            )
            .when(json_type(raw_value) == expected_type, "too_wide")
            .otherwise("bad_value")
        )

    timestamp_violation = (
        F.when(typed["dt"].isNotNull(), None)
        .when(get_variant(typed["element"], "$.dt").isNull(), "missing_key")
        .otherwise("bad_value")
    )
    return F.array(timestamp_violation, *map(get_violation, VALUE_PATHS))

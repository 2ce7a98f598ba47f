"""Parse JSON into variants, which distinguish missing keys from nulls and numbers from strings.

Call :func:`~fieldlake.session.allow_duplicate_json_keys` on the session before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.binding import let

# Path to the document in the ``parse_document`` result. Unwrapping it would require a full copy.
ROOT_PATH = "$[0]"

# Maps Spark's inferred variant types to JSON types.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _parse_with_checksum(text: Column) -> Column:
    """Parse ``text`` wrapped in the JSON array ``[text, checksum]``.

    Spark ignores trailing content after the first JSON value. The checksum is the second array
    element only if the text contains exactly one value.
    """
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )


def _checksum_matches(parsed: Column, text: Column) -> Column:
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def is_json(text: Column) -> Column:
    return _checksum_matches(_parse_with_checksum(text), text)


def parse_document(text: Column) -> Column:
    """Return a variant with the document at ``ROOT_PATH``, or null if not a single JSON value."""
    return let(
        _parse_with_checksum(text),
        lambda parsed: F.when(_checksum_matches(parsed, text), parsed),
    )


def get_variant(document: Column, path: str) -> Column:
    """Return the variant at ``path``: SQL null if missing, or a variant null for a JSON null."""
    return F.try_variant_get(document, path, "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type (null, boolean, number, string, array, object); SQL null if missing."""
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return type_map[spark_type]


def is_missing_or_null(value: Column) -> Column:
    """Check whether a value is missing or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to ``data_type``.

    Return null if it does not fit or is any other JSON type, including a quoted number.
    """
    return F.to_json(value).try_cast(data_type)


def as_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))

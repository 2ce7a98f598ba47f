"""Strict string parsers that return null unless the input exactly matches the expected format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Spark's casts are more lenient: they trim whitespace, accept date-only strings
# and drop time zone offsets.
_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def is_uuid(text: Column) -> Column:
    return text.rlike(_UUID_PATTERN)


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with no time zone and up to six fractional digits."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a string directly to a decimal, rounding half away from zero; return null on overflow.

    Near-zero values are replaced with zero first, because the cast treats ``0e50`` as an overflow
    and expands every digit of ``1e-9999999``.
    """
    is_near_zero = F.abs(text.try_cast("double")) < 1e-40
    return F.when(
        is_number(text),
        F.when(is_near_zero, "0").otherwise(text).try_cast(decimal_type),
    )


def stable_uuid(*parts: Column) -> Column:
    """Build a name-based UUID from non-null ``parts``, so IDs are stable across task retries."""
    strings = [part.cast("string") for part in parts]
    name = F.concat_ws(
        ":", *(token for text in strings for token in (F.length(text), text))
    )
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )

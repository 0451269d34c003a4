"""Convert JSON values to typed columns.

Feeds use inconsistent types: a count may arrive as 7, 7.0 or "7". Each value is therefore normalised to a
primitive (string, double or bigint) and then cast to its logical type. Spark's built-in casts would be
too permissive (" 7", "NaN", "7d") or would truncate values that must be rounded to an integer.

The conversions take and return SQL expression strings so that they can be used inside SQL lambdas.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted or unquoted decimal number in JSON.
DECIMAL_NUMBER = r'^"?([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?)"?\z'
# Matches up to and including the next number with an all-zero fractional part, ignoring string contents.
_UP_TO_ZERO_FRACTION = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^".]++|\.(?!0++[\s,\]}]))*+\.0++'
# Unix timestamps of the first second of year 1 and the last second of year 9999.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


class FieldType(Enum):
    TEXT = "text"
    FLOAT = "a number"
    WHOLE = "a whole number"
    FLAG = "a 0/1 flag"
    TIME = "a time in epoch seconds"

    @property
    def plain_type(self) -> str:
        """The primitive SQL type that a well-formed feed uses for this field type."""
        return {FieldType.TEXT: "string", FieldType.FLOAT: "double"}.get(self, "bigint")


def parse_document(text: str) -> str:
    """Parse JSON text into a variant, returning null if it is malformed.

    A variant would store 5.0 as the decimal 5. Rewriting it as 5.0e0 makes it a double, which still formats as 5.0.
    """
    rewritten = f"regexp_replace({text}, r'{_UP_TO_ZERO_FRACTION}', '$0e0')"
    return f"try_parse_json(if(contains({text}, '.0'), {rewritten}, {text}))"


def extract_primitive(variant: str, field_type: FieldType) -> str:
    """Convert a variant to the field's primitive type, returning null if it cannot be converted.

    Quoted numbers are parsed, true and false map to 1 and 0, and integer fields round half away from zero.
    For text fields, a number with a fraction or exponent is formatted as a double, matching from_json.
    """
    if field_type is FieldType.TEXT:
        text = f"CAST({variant} AS STRING)"
        is_fractional = f"contains({text}, '.') AND startswith(schema_of_variant({variant}), 'DECIMAL')"
        return f"if({is_fractional}, CAST(CAST({variant} AS DOUBLE) AS STRING), {text})"
    text = f"to_json({variant})"
    numeric_text = f"regexp_extract({text}, r'{DECIMAL_NUMBER}')"
    number = f"CASE {text} WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE {numeric_text} END"
    if field_type is FieldType.FLOAT:
        return f"try_cast({number} AS DOUBLE)"
    return f"try_cast(try_cast({number} AS DECIMAL(38, 0)) AS BIGINT)"


def cast_primitive(primitive: str, field_type: FieldType) -> str:
    """Cast a primitive to its logical type, returning null if it is out of range.

    Flags are true only for 1. Times are TIMESTAMP_NTZ values in UTC.
    """
    if field_type is FieldType.FLOAT:
        return f"if({is_in_range(primitive, field_type)}, {primitive}, NULL)"
    if field_type is FieldType.TIME:
        timestamp = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + CAST({primitive} AS INTERVAL SECOND)"
        return f"if({is_in_range(primitive, field_type)}, {timestamp}, NULL)"
    return f"{primitive} = 1" if field_type is FieldType.FLAG else primitive


def is_in_range(primitive: str, field_type: FieldType) -> str:
    """Check that a float is finite, or that a Unix timestamp falls within years 1 to 9999."""
    if field_type is FieldType.FLOAT:
        return f"abs({primitive}) < double('infinity')"
    return f"{primitive} >= {FIRST_SECOND} AND {primitive} <= {LAST_SECOND}"


def require_converted(
    converted: str, original: str, field_name: str, field_type: FieldType
) -> str:
    """Return the converted value, failing the query if a non-null input was converted to null."""
    original_text = f"CAST({original} AS STRING)"
    error_expr = f"raise_error(concat('Cannot read {field_name} as {field_type.value}: ', {original_text}))"
    return f"coalesce({converted}, if({original_text} IS NULL, NULL, {error_expr}))"


def is_blank(text: Column) -> Column:
    """Check whether text is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | (F.ltrim(text, F.lit(" \t\r\n")) == "")


def is_single_json_value(text: Column) -> Column:
    """Check that text is exactly one JSON value with no duplicate object keys.

    try_parse_json stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is only found at index 1
    if nothing follows the first value.
    """
    sentinel = F.xxhash64(text).cast("string")
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return F.try_variant_get(parsed_array, "$[1]", "string").eqNullSafe(sentinel)

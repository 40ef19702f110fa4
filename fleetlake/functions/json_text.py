"""Helpers for extracting values from JSON stored in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    when,
)

# Matches a JSON string literal, capturing everything after the opening quote.
JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'


def _decode_json_strings(literals: Column) -> Column:
    return from_json(concat(lit("["), literals, lit("]")), "array<string>")


def extract_json_strings(value: Column) -> Column:
    """Extract string values at any nesting depth, excluding object keys; null for null input."""
    tokens = regexp_extract_all(value, lit(rf"{JSON_STRING}(?:\s*+:)?"), 0)
    return _decode_json_strings(
        array_join(F.filter(tokens, lambda token: token.endswith('"')), ",")
    )


def unquote_json_string(value: Column) -> Column:
    """Decode a JSON string literal, leaving any other value unchanged."""
    return when(value.startswith('"'), get(_decode_json_strings(value), 0)).otherwise(
        value
    )

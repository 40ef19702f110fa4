"""Parsing of API pages: response bodies that contain a JSON array of message objects."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    concat,
    flatten,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    nullif,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from fleetlake.functions.json_text import JSON_STRING
from fleetlake.schemas import is_further, sent_name

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The sentinel key is random so that a response body cannot spoof it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

# Matches integers that may exceed 64 bits, for which a variant loses both type and exact digits.
_LONG_NUMBER = r":\s*+-?[0-9]{19}"


def _parse_strict_json_array(
    body: Column,
    element_type: DataType,
    transform: Callable[[Column], Column] = lambda page: page,
) -> Column:
    """Parse a JSON array of objects once and apply `transform`; null for any other body.

    Spark ignores trailing content after the first JSON value. To detect it, wrap the body in an
    array followed by a sentinel, which the parser only reaches if the body ends cleanly.
    """
    wrapped = from_json(
        concat(lit("["), body, lit(f',[{{"{_END_SENTINEL}":true}}]]')),
        ArrayType(ArrayType(element_type)),
        _STRICT_JSON,
    )

    def transform_if_valid(parsed: Column) -> Column:
        page = get(parsed, 0)
        has_sentinel = get(get(parsed, 1), 0)[_END_SENTINEL].isNotNull()
        is_valid = (
            (size(parsed) == 2) & has_sentinel & forall(page, lambda m: m.isNotNull())
        )
        return when(is_valid, transform(page))

    # Bind the parsed value to a lambda variable so Spark does not re-parse it for each reference.
    return F.transform(array(wrapped), transform_if_valid)[0]


def page_size(body: Column) -> Column:
    """Return the length of a well-formed JSON array of objects; null for any other body."""
    return _parse_strict_json_array(
        body, StructType().add(_END_SENTINEL, BooleanType()), size
    ).cast("long")


def page_keys(body: Column) -> Column:
    """Return the distinct keys with non-null values in a page; null if the page is malformed."""

    def non_null_keys(element: Column) -> Column:
        return F.filter(
            deduplicate_entries(element), lambda entry: entry["value"].isNotNull()
        )["key"]

    def distinct_keys(page: Column) -> Column:
        return array_distinct(flatten(F.transform(page, non_null_keys)))

    return _parse_strict_json_array(
        body, MapType(StringType(), StringType()), distinct_keys
    )


def parse_page_elements(body: Column, schema: StructType) -> Column:
    """Parse a page into elements for `extract_element_fields`; null if the page is malformed."""

    def make_schema(names: Iterable[str], types: Iterable[DataType]) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in zip(names, types)]
        )

    # A string field would accept any JSON value as raw text; a variant preserves the JSON type.
    types = [
        VariantType() if f.dataType == StringType() else f.dataType for f in schema
    ]
    types, string_types = [*types, BooleanType()], [StringType()] * len(schema)
    keys = [*map(sent_name, schema), _END_SENTINEL]
    names = [*schema.names, _END_SENTINEL]
    typed = _parse_strict_json_array(body, make_schema(keys, types)).cast(
        ArrayType(make_schema(names, types))
    )
    long_number_body = when(body.rlike(_LONG_NUMBER), body).otherwise("[]")
    raw = from_json(
        long_number_body, ArrayType(make_schema(keys, string_types)), _STRICT_JSON
    )
    raw = raw.cast(ArrayType(make_schema(names, string_types)))
    return arrays_zip(typed.alias("typed"), raw.alias("spelled"))


def extract_element_fields(element: Column, schema: StructType) -> list[Column]:
    """Return one column per field. String fields accept integers; other type mismatches are null.

    Extra fields (see `is_further`) accept any value and are serialized as JSON.
    """
    columns = []
    for field in schema:
        value = element["typed"][field.name]
        raw = element["spelled"][field.name]
        if is_further(field):
            value = nullif(to_json(value), lit("null"))
        elif field.dataType == StringType():
            is_valid_type = schema_of_variant(value).isin("STRING", "BIGINT")
            value = when(is_valid_type, value.cast("string")).when(
                raw.rlike(r"\A-?[0-9]+\z"), raw
            )
        columns.append(value.alias(field.name))
    return columns


def parse_tagged_objects(page: Column) -> Column:
    """Parse the elements of a well-formed page into maps with arbitrary keys.

    "3" and 3 are identical when parsed as strings, so every string is prefixed with a tag. A
    value's first character then gives its `json_type`. Keys are tagged too; see `strip_string_tag`.
    """
    tagged = regexp_replace(page, JSON_STRING, '"s$1')
    return from_json(tagged, "array<map<string,string>>", _STRICT_JSON)


def deduplicate_entries(element: Column) -> Column:
    """Return an object's (`key`, `value`) entries, keeping the last value of a duplicate key."""
    keys = map_keys(element)
    entries = map_entries(element)
    deduplicated = F.filter(
        entries,
        lambda entry, i: array_position(reverse(keys), entry["key"]) == size(keys) - i,
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, deduplicated).otherwise(entries)


def strip_string_tag(text: Column) -> Column:
    """Remove the tag that `parse_tagged_objects` prefixed to a string."""
    return substr(text, lit(2))


def json_type(first_char: Column) -> Column:
    """Infer the JSON type of a `parse_tagged_objects` value from its first character."""
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )

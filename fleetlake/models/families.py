"""Cluster SQL injection payloads by technique, ignoring identifiers, numbers and obfuscation.

A payload's shape is its distinct SQL keywords in order of first occurrence, after URL decoding,
comment removal and case normalization. Two shapes are linked if one has exactly one extra keyword,
and a family is a connected component of shapes. Links are found with an equi-join on shapes with
one keyword removed, which avoids pairwise comparison of payloads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import StringType

from fleetlake.functions.patterns import is_injection
from fleetlake.functions.text import ascii_upper
from fleetlake.operators.components import connected_components
from fleetlake.schemas import MESSAGE_SCHEMA
from fleetlake.sources.scratch import materialize

TEXT_FIELDS = tuple(
    field.name for field in MESSAGE_SCHEMA if field.dataType == StringType()
)

# SQL keywords and functions that distinguish injection techniques.
SQL_KEYWORDS = (
    "ADD ALL ALTER AND BENCHMARK BY CASE CAST CHAR CONCAT COUNT CREATE DELAY DELETE DROP EXEC FROM "
    "GRANT GROUP HAVING INSERT INTO LIKE OR ORDER SELECT SET SHUTDOWN SLEEP TABLE TRUNCATE UNION "
    "UPDATE VALUES WAITFOR WHERE"
).split()

_KEYWORD_PATTERN = rf"(?<![A-Z])(?:{'|'.join(SQL_KEYWORDS)})(?![A-Z])|[=<>]"
_DELIMITER_PATTERN = r"""--|/\*|['";]"""

# String literal breakout: a quote, closing parenthesis or semicolon followed by a comment.
_BREAKOUT_PATTERN = r"""['");]\s*+(?:--|/\*|#)"""

# Shapes with at most this many keywords are too generic to link to shorter shapes.
SHORT_SHAPE_LENGTH = 2

# Shape and family label for values that the scan flags on punctuation alone, such as names.
NO_TECHNIQUE = "no technique"


def _deobfuscate(value: Column) -> Column:
    percent_escaped = regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = coalesce(try_url_decode(percent_escaped), value)
    return ascii_upper(regexp_replace(decoded, r"/\*[^*]*+\*/", " "))


def _extract_distinct_matches(text: Column, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))


def extract_payload_shapes(
    messages: DataFrame, columns: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return each distinct `payload` with its `occurrences`, `shape` and `detected` flag.

    A value is a payload if the standard scan flags it, or if it contains multiple SQL keywords, a
    keyword plus a SQL delimiter, or a breakout such as `admin'--`, whose shape is `COMMENT`.
    """
    payload = col("payload")
    keywords = col("words")
    value_counts = (
        messages.select(explode(array(*columns)).alias("payload"))
        .groupBy(payload)
        .agg(count("*").alias("occurrences"))
    )
    # Skip deobfuscation for single-word values, since most distinct values are VINs.
    text = when(payload.rlike(r"\W"), _deobfuscate(payload))
    # Using a generator blocks predicate pushdown, so the filter below does not run on every message.
    features = struct(
        _extract_distinct_matches(text, _KEYWORD_PATTERN).alias("words"),
        text.rlike(_DELIMITER_PATTERN).cast("int").alias("signs"),
        text.rlike(_BREAKOUT_PATTERN).alias("breaks_out"),
        is_injection(payload).alias("detected"),
    )
    shape = (
        when(size(keywords) + col("signs") > 1, array_join(keywords, " "))
        .when(col("breaks_out"), "COMMENT")
        .when(col("detected") & (size(keywords) > 0), array_join(keywords, " "))
        .when(col("detected"), NO_TECHNIQUE)
    )
    return (
        value_counts.select("*", inline(array(features)))
        .select(payload, "occurrences", "detected", shape.alias("shape"))
        .dropna(subset="shape")
    )


def assign_payload_families(
    messages: DataFrame, columns: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Assign each distinct payload a `family`, named after the shape with the most payloads in it.

    `family_payloads` counts the family's payloads and `family_missed` counts those that the
    standard scan misses. A high miss count suggests that a new detection pattern is worth adding.
    """
    payloads = materialize(extract_payload_shapes(messages, columns), "payloads")
    shapes = payloads.groupBy("shape").agg(
        count("*").alias("payloads"), count_if(~col("detected")).alias("missed")
    )
    keywords = split("shape", " ")
    deletion_variants = transform(
        keywords,
        lambda omitted: array_join(F.filter(keywords, lambda x: x != omitted), " "),
    )
    join_keys = when(
        size(keywords) > SHORT_SHAPE_LENGTH,
        array_append(deletion_variants, col("shape")),
    )
    edges = shapes.select(
        col("shape").alias("a"), explode(coalesce(join_keys, array("shape"))).alias("b")
    ).join(shapes.select(col("shape").alias("b")), "b", "semi")
    members = shapes.join(
        connected_components(edges).withColumnRenamed("node", "shape"), "shape"
    )
    families = members.groupBy("component").agg(
        max_by("shape", struct("payloads", "shape")).alias("family"),
        F.sum("payloads").alias("family_payloads"),
        F.sum("missed").alias("family_missed"),
    )
    shape_families = members.join(families, "component")
    return payloads.join(shape_families, "shape").select(
        *payloads.columns, "family", "family_payloads", "family_missed"
    )

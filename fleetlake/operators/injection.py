"""Detect SQL injection in raw fields and evaluate the detection patterns."""

import itertools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from fleetlake.functions.json_text import extract_json_strings
from fleetlake.functions.patterns import (
    INJECTION_PATTERNS,
    contains_any_token,
    contains_injection,
    is_injection,
    is_valid_pattern,
    matches_any,
)
from fleetlake.operators.cleaning import filter_has_vin
from fleetlake.operators.components import connected_components
from fleetlake.operators.joins import (
    join_skewed_aggregate,
    null_safe_join,
    union_by_name,
)
from fleetlake.schemas import is_further, sent_name
from fleetlake.sources.scratch import materialize

# Columns scanned by default.
IDENTITY_COLUMNS = ("vin", "manufacturer", "model")

# Patterns are compiled into the query plan in batches of this size.
PATTERNS_PER_SCAN = 64


class UnknownFieldError(ValueError):
    """Raised when a scan references a field that is not in any stored file."""


def _column_as_string(name: str) -> Column:
    """Cast the named column to string, escaping any dots or backticks in its name."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`").cast("string")


@dataclass(frozen=True)
class InjectionScan:
    """Scans the configured columns for SQL injection patterns.

    With `prefilter`, a value must also contain a suspicious token. This skips regex matching for
    most values, but misses attacks without such a token.
    """

    columns: Sequence[str] = IDENTITY_COLUMNS
    patterns: Sequence[str] = INJECTION_PATTERNS
    prefilter: bool = True

    def __post_init__(self):
        if isinstance(self.columns, str) or isinstance(self.patterns, str):
            raise TypeError("columns and patterns must be lists, not single strings")
        if not self.columns:
            raise ValueError("there are no columns to inspect")

    def is_hit(self, text: Column) -> Column:
        """Return whether a value is flagged as an injection. Never null."""
        return is_injection(text, self.patterns, self.prefilter)

    def is_hostile(self) -> Column:
        """Return whether any scanned column in the row is flagged as an injection. Never null."""
        return reduce(
            operator.or_,
            [self.is_hit(_column_as_string(name)) for name in self.columns],
        )

    def hits(self, df: DataFrame) -> DataFrame:
        """Return each row once per flagged column, with `violating_column` and `violating_value`.

        All columns are checked in one scan. Supports both batch and streaming DataFrames.
        """
        unpivot_expr = _unpivot_columns(
            self.columns, "violating_column", "violating_value"
        )
        unpivoted = df.where(self.is_hostile()).select("*", unpivot_expr)
        return unpivoted.where(self.is_hit(col("violating_value")))

    def evidence(self, bronze: DataFrame) -> DataFrame:
        """Return each row once per flagged field, with its source name in `violating_column`.

        An extra field is flagged if any string in it is. May raise `UnknownFieldError`.
        """

        def has_injection(field: StructField) -> Column:
            if is_further(field):
                return contains_injection(
                    extract_json_strings(col(field.name)), self.patterns, self.prefilter
                )
            return self.is_hit(_column_as_string(field.name))

        conditions = self._per_field(bronze, has_injection)
        flagged_name = explode(
            array(*[when(condition, name) for name, condition in conditions.items()])
        )
        flagged_rows = bronze.where(reduce(operator.or_, conditions.values()))
        return flagged_rows.withColumn("violating_column", flagged_name).dropna(
            subset="violating_column"
        )

    def coverage(self, bronze: DataFrame, report: DataFrame) -> DataFrame:
        """Return the `filled`, `hits` and `in_evidence` counts for each scanned `column_name`.

        `in_evidence` counts report rows where the column is populated, whichever field was flagged.
        """

        def is_populated(field: StructField) -> Column:
            return _column_as_string(field.name) != ('""' if is_further(field) else "")

        populated = self._per_field(bronze, is_populated)
        in_evidence = self._per_field(
            bronze, lambda field: _column_as_string(field.name) != ""
        )
        hits = {name: col("violating_column") == name for name in populated}

        def count_by_column(df: DataFrame, **metrics: dict[str, Column]) -> DataFrame:
            count_structs = [
                struct(
                    lit(name).alias("column_name"),
                    *[
                        count_if(conditions[name]).alias(metric)
                        for metric, conditions in metrics.items()
                    ],
                )
                for name in populated
            ]
            return df.agg(array(*count_structs).alias("tallies")).select(
                inline("tallies")
            )

        report_counts = count_by_column(report, hits=hits, in_evidence=in_evidence)
        return count_by_column(bronze, filled=populated).join(
            report_counts, "column_name"
        )

    def _per_field(
        self, bronze: DataFrame, predicate: Callable[[StructField], Column]
    ) -> dict[str, Column]:
        """Build a condition per scanned field that is true if any of its columns meets `predicate`.

        A field has two columns if it was added to the schema after it was first ingested.
        """
        conditions = {
            n: [predicate(f) for f in bronze.schema if sent_name(f) == n]
            for n in self.columns
        }
        if unknown := [name for name in conditions if not conditions[name]]:
            raise UnknownFieldError(f"bronze has no fields named {unknown}")
        return {name: reduce(operator.or_, conditions[name]) for name in conditions}


STANDARD_SCAN = InjectionScan()

# Excludes `vin`, because a VIN that holds an injection payload does not identify a vehicle.
VEHICLE_ATTACK_SCAN = InjectionScan(columns=("manufacturer", "model"))


def _unpivot_columns(columns: Sequence[str], name_col: str, value_col: str) -> Column:
    pairs = [
        struct(lit(c).alias(name_col), _column_as_string(c).alias(value_col))
        for c in columns
    ]
    return inline(array(*pairs))


def count_field_values(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count `messages` per `column_name` and non-null `field_value`."""
    return (
        messages.select(_unpivot_columns(columns, "column_name", "field_value"))
        .dropna(subset="field_value")
        .groupBy("column_name", "field_value")
        .agg(count("*").alias("messages"))
    )


def get_filter_stage_results(
    messages: DataFrame, scan: InjectionScan = STANDARD_SCAN
) -> DataFrame:
    """Return distinct values that match the token prefilter or a pattern, with a flag for each."""
    value = col("field_value")
    stage_flags = struct(
        contains_any_token(value).alias("has_token"),
        matches_any(value, scan.patterns).alias("matches_pattern"),
    )
    # Spark would push a plain filter below the aggregation and run the patterns on every message.
    # The generator blocks predicate pushdown, so they run once per distinct value.
    return (
        count_field_values(messages, scan.columns)
        .select("column_name", value, inline(array(stage_flags)), "messages")
        .where(col("has_token") | col("matches_pattern"))
    )


def count_pattern_matches(
    messages: DataFrame, patterns: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Count matches per (`pattern_id`, `regex`) and column. Counts are null if `valid` is false.

    The messages are read once. Each distinct regex then runs on each distinct value.
    """
    value_counts = materialize(count_field_values(messages, columns), "field-values")
    regexes = (
        row.regex for row in patterns.select("regex").distinct().toLocalIterator()
    )
    batches = list(itertools.batched(regexes, PATTERNS_PER_SCAN)) or [(None,)]
    match_counts = union_by_name(
        _match_counts(value_counts, batch, columns) for batch in batches
    )
    return null_safe_join(
        patterns.select("pattern_id", "regex"), match_counts, ["regex"]
    ).drop("regex")


def _match_counts(
    value_counts: DataFrame, regexes: Sequence[str | None], columns: Sequence[str]
) -> DataFrame:
    value = col("field_value")
    message_count = col("messages")
    valid_regexes = [regex for regex in regexes if is_valid_pattern(regex)]
    matched_regexes = array(
        *[when(matches_any(value, [regex]), regex) for regex in valid_regexes]
    )
    matches = value_counts.withColumn(
        "regex", explode(matched_regexes.cast("array<string>"))
    )
    # Placeholder rows keep regexes with no matches in the result without affecting the counts.
    placeholders = (
        value_counts.sparkSession.range(1)
        .select(explode(lit(list(regexes)).cast("array<string>")).alias("regex"))
        .withColumn("column_name", explode(lit(list(columns))))
    )
    is_valid = coalesce(col("regex").isin(valid_regexes), lit(False))
    aggregations = {
        "messages": F.sum(message_count),
        "distinct_values": count(value),
        "with_token": F.sum(when(contains_any_token(value), message_count)),
    }
    return (
        matches.dropna(subset="regex")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("regex", "column_name", is_valid.alias("valid"))
        .agg(
            *[coalesce(expr, lit(0)).alias(name) for name, expr in aggregations.items()]
        )
        .withColumns({name: when(col("valid"), col(name)) for name in aggregations})
    )


def find_campaigns(
    messages: DataFrame, scan: InjectionScan = VEHICLE_ATTACK_SCAN
) -> DataFrame:
    """Assign each attacked vehicle to a campaign: a connected component linked by shared payloads.

    Vehicles are linked to each payload's minimum VIN instead of pairwise, so the edge count stays
    linear no matter how many vehicles share a payload.
    """
    hits = scan.hits(filter_has_vin(messages))
    attacks = materialize(
        hits.select("vin", col("violating_value").alias("payload")).distinct(),
        "attacks",
    )
    min_vins = attacks.groupBy("payload").agg(F.min("vin").alias("b"))
    edges = join_skewed_aggregate(attacks, min_vins, "payload").select(
        col("vin").alias("a"), "b"
    )
    campaigns = connected_components(edges).toDF("vin", "campaign", "campaign_size")
    return (
        attacks.groupBy("vin").agg(count("*").alias("payloads")).join(campaigns, "vin")
    )

"""Rule-based anomaly detection using built-in rules, custom queries or a table of allowed ranges."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    format_string,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from fleetlake.operators.custom import TableQuery, run_query
from fleetlake.operators.joins import null_safe_join, union_by_name
from fleetlake.operators.thresholds import compute_velocity_thresholds
from fleetlake.schemas import ANOMALIES_SCHEMA

# A connected vehicle cannot be older than the public internet.
FIRST_PLAUSIBLE_YEAR = 1991

# Templates for the `detail` column of the built-in anomalies.
VELOCITY_DETAIL = "max velocity %s exceeds p95×2 threshold of %s"
YEAR_DETAIL = f"year %s predates public internet ({FIRST_PLAUSIBLE_YEAR})"

BUILTIN_KINDS = ("velocity_outlier", "implausible_year")
REQUIRED_COLUMNS = ("vin", "anomaly_type", "detail")

# Message fields supported by range rules.
RANGE_FIELDS = ("velocity", "year", "latitude", "longitude", "timestamp")


def apply_rules(silver: DataFrame, rules: Mapping[str, TableQuery]) -> DataFrame:
    """Run all rules and union their results by name, filling missing columns with null."""
    if not rules:
        raise ValueError("there are no anomaly rules to run")
    results = []
    for name, rule in rules.items():
        result = run_query(rule, silver)
        missing = [
            column for column in REQUIRED_COLUMNS if column not in result.columns
        ]
        if missing:
            raise ValueError(f"rule {name!r} lacks the columns {missing}")
        results.append(result)
    return union_by_name(results)


def builtin_anomalies(
    silver: DataFrame, kinds: Sequence[str] = BUILTIN_KINDS
) -> DataFrame:
    """Flag vehicles that exceed the fleet's velocity threshold or report an implausible year.

    Both rules share one per-vehicle aggregate. If a vehicle reports multiple manufacturers, models
    or years, the minimum is used to keep the result deterministic.
    """
    velocity = col("velocity")
    year = col("year")
    threshold = col("threshold")
    agg_exprs = F.min(year).alias("year"), F.max(velocity).alias("velocity")
    # min() on strings needs a sort aggregate. Hash-aggregate by them first to shrink the sort input.
    vehicles = (
        silver.groupBy("vin", "manufacturer", "model")
        .agg(*agg_exprs)
        .groupBy("vin")
        .agg(
            F.min("manufacturer").alias("manufacturer"),
            F.min("model").alias("model"),
            *agg_exprs,
        )
        .withColumn(
            "threshold",
            compute_velocity_thresholds(silver).select("threshold").scalar(),
        )
    )
    # Cast to decimal so that large thresholds are not formatted in scientific notation.
    threshold_str = threshold.cast("decimal(38,1)").cast("string")
    details = {
        "velocity_outlier": when(
            velocity > threshold,
            format_string(VELOCITY_DETAIL, velocity, threshold_str),
        ),
        "implausible_year": when(
            year < FIRST_PLAUSIBLE_YEAR, format_string(YEAR_DETAIL, year)
        ),
    }
    anomaly_structs = [
        struct(lit(kind).alias("anomaly_type"), details[kind].alias("detail"))
        for kind in kinds
    ]
    flagged = vehicles.select("*", inline(array(*anomaly_structs))).dropna(
        subset="detail"
    )
    return flagged.select(*ANOMALIES_SCHEMA.names)


def find_invalid_range_rules(rules: DataFrame) -> DataFrame:
    """Return the range rules with a null or unsupported `field_name`, which can never match."""
    return rules.where(~coalesce(col("field_name").isin(*RANGE_FIELDS), lit(False)))


def find_range_violations(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the count, minimum and maximum of out-of-range values per rule and vehicle.

    A rule has a `field_name`, a `manufacturer` (null matches all), and a `min_value` and `max_value`
    (null or NaN means unbounded). Values are prefiltered against the tightest bounds that any rule
    sets for their field, so only candidate violations are joined with the rules.
    """
    value = col("value")
    rules = rules.withColumns(
        {bound: when(~isnan(bound), col(bound)) for bound in ("min_value", "max_value")}
    )
    tightest_bounds = (
        rules.where(col("field_name").isin(*RANGE_FIELDS))
        .groupBy("field_name")
        .agg(F.max("min_value"), F.min("max_value"))
        .collect()
    )

    def is_out_of_range(column: Column, lower: Column, upper: Column) -> Column:
        return ((column < lower) | (column > upper)) & ~isnan(column)

    prefilters = dict.fromkeys(RANGE_FIELDS, lit(False))
    for field, lower, upper in tightest_bounds:
        prefilters[field] = is_out_of_range(
            col(field).cast("double"), lit(lower), lit(upper)
        )
    candidates = (
        silver.where(reduce(operator.or_, prefilters.values()))
        .withColumns(
            {f: when(prefilters[f], col(f).cast("double")) for f in RANGE_FIELDS}
        )
        .unpivot(["vin", "manufacturer"], list(RANGE_FIELDS), "field_name", "value")
        .where(value.isNotNull())
    )
    # Add a null join key so that each value matches both manufacturer-specific and global rules.
    manufacturer_keys = array_distinct(array("manufacturer", lit(None).cast("string")))
    keyed_candidates = candidates.withColumn("manufacturer", explode(manufacturer_keys))
    return (
        null_safe_join(keyed_candidates, rules, ["field_name", "manufacturer"])
        .where(is_out_of_range(value, col("min_value"), col("max_value")))
        .groupBy("rule_id", "vin", "anomaly_type")
        .agg(
            count("*").alias("violations"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )

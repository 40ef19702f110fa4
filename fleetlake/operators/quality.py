"""Named data quality checks that count violations, and helpers to evaluate and enforce them."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    typeof,
    when,
)

from fleetlake.functions.gears import parse_rounded_int
from fleetlake.functions.text import is_blank, is_padded
from fleetlake.operators.custom import TableQuery, run_query
from fleetlake.operators.joins import union_by_name

log = logging.getLogger(__name__)

# A predicate that is true for violating rows, or a query that returns a single count.
Check = Column | TableQuery


class QualityError(ValueError):
    """Raised when checks fail. `failures` maps each failed check's name to its violation count."""

    def __init__(self, subject: str, failures: Mapping[str, int | None]):
        details = ", ".join(f"{name!r} ({count})" for name, count in failures.items())
        super().__init__(f"{subject} failed its quality checks: {details}")
        self.subject = subject
        self.failures = dict(failures)


def max_group_size_check(
    *keys: str, limit: int = 1, ignore_nulls: bool = False
) -> Check:
    """Build a check that counts one violation per group with more than `limit` rows."""

    def count_oversized_groups(df: DataFrame) -> DataFrame:
        filtered_df = df.dropna(subset=list(keys)) if ignore_nulls else df
        group_sizes_df = filtered_df.groupBy(*keys).agg(F.count("*").alias("_rows"))
        return group_sizes_df.agg(count_if(col("_rows") > limit))

    return count_oversized_groups


def silver_checks(gear_col: str = "gear_position") -> dict[str, Column]:
    """Return the checks for cleaned data. Pass the raw gear column to apply them to bronze."""
    # Spark resolves the type check at planning time, so an integer column is never scanned.
    gear_text = when(typeof(gear_col) != "int", col(gear_col).cast("string"))
    return {
        "no null or empty vins": is_blank(col("vin")),
        "no trailing spaces in manufacturer": is_padded(col("manufacturer")),
        "gear_position is integer": gear_text.isNotNull()
        & parse_rounded_int(gear_text).isNull(),
    }


def last_state_checks() -> dict[str, Check]:
    """Return the checks for the last-state report."""
    return {
        "no duplicate vins": max_group_size_check("vin"),
        "no null last_reported_timestamp": col("last_reported_timestamp").isNull(),
    }


def top_fastest_checks(k: int = 10) -> dict[str, Check]:
    """Return the checks for the report of the `k` fastest vehicles per hour."""
    return {
        f"at most {k} rows per date_hour": max_group_size_check("date_hour", limit=k),
        "no null top_velocity": col("top_velocity").isNull(),
    }


def evaluate_checks(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Return `check_name`, `violations` and `passed` for each check. Only a count of 0 passes.

    All predicate checks are evaluated in a single scan.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    predicates = {
        name: check for name, check in checks.items() if isinstance(check, Column)
    }
    count_dfs = [
        _count_violations(df, name, checks[name])
        for name in checks
        if name not in predicates
    ]
    if predicates:
        count_exprs = [
            struct(
                lit(name).alias("check_name"), count_if(predicate).alias("violations")
            )
            for name, predicate in predicates.items()
        ]
        count_dfs.append(
            df.agg(array(*count_exprs).alias("tallies")).select(inline("tallies"))
        )
    return union_by_name(count_dfs).withColumn(
        "passed", col("violations").eqNullSafe(0)
    )


def _count_violations(df: DataFrame, name: str, check: TableQuery) -> DataFrame:
    result_df = run_query(check, df)
    if len(result_df.columns) != 1:
        raise ValueError(
            f"check {name!r} must give one count, not the columns {result_df.columns}"
        )
    # A query that does not return exactly one row gets a null count, which fails the check.
    count = when(F.count("*") == 1, F.max("count")).cast("long")
    return result_df.toDF("count").agg(
        lit(name).alias("check_name"), count.alias("violations")
    )


def get_failed_checks(
    df: DataFrame, checks: Mapping[str, Check], subject: str
) -> dict[str, int | None]:
    """Run and log every check, and return the violation counts of those that fail."""
    counts = {
        row.check_name: row.violations for row in evaluate_checks(df, checks).collect()
    }
    for name in checks:
        if counts[name] == 0:
            log.info("%s passed %r", subject, name)
        else:
            log.error("%s failed %r with %s violations", subject, name, counts[name])
    return {name: counts[name] for name in checks if counts[name] != 0}


def enforce_checks(df: DataFrame, checks: Mapping[str, Check], subject: str) -> None:
    """Run every check and, if any fail, raise a single `QualityError` listing all failures."""
    failures = get_failed_checks(df, checks, subject)
    if failures:
        raise QualityError(subject, failures)

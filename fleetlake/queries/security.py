"""Queries that detect SQL injection payloads in raw messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from fleetlake.functions.patterns import (
    INJECTION_PATTERNS,
    contains_any_token,
    in_any_ascii_case,
)
from fleetlake.operators import injection
from fleetlake.operators.injection import IDENTITY_COLUMNS, InjectionScan
from fleetlake.operators.profiling import (
    count_rows_per_partition,
    combine_partition_counts,
)
from fleetlake.plans.bronze import ingest
from fleetlake.plans.security import (
    purge_malicious_rows,
    list_stored_fields,
    write_injection_report,
)
from fleetlake.queries import inputs, sql
from fleetlake.schemas import MESSAGE_FIELDS, PARTITION_COLUMNS
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import read_table

# Broader patterns for investigating one hour: quoted strings, SQL comments and keywords
# (ASCII case-insensitive).
INVESTIGATION_PATTERNS = (
    "'[^']*'",
    "--",
    *map(in_any_ascii_case, ["union", "select", "drop", "delete"]),
)

_HIT = ("vin", "timestamp", "violating_column", "violating_value")
_HIT_SQL = (
    "vin, timestamp, column_name AS violating_column, field_value AS violating_value"
)


def sql_injection_report(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = IDENTITY_COLUMNS,
    patterns: Sequence[str] = INJECTION_PATTERNS,
) -> DataFrame:
    """Scan `columns` in all bronze partitions and write the matching messages to a report."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    return write_injection_report(lake, InjectionScan(columns, patterns)).report.read(
        lake
    )


SQL_INJECTION_REPORT_SQL = f"""
SELECT * EXCLUDE (field_value) RENAME (column_name AS violating_column) FROM {sql.INJECTION_HITS}
"""


def sql_injection_report_scoped(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = MESSAGE_FIELDS,
    patterns: Sequence[str] = INVESTIGATION_PATTERNS,
    date: str = inputs.OUTAGE_DATE,
    hour: int | None = inputs.OUTAGE_HOUR,
) -> DataFrame:
    """Scan every field of one bronze partition, write a report, and return the matched values."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    result = write_injection_report(lake, InjectionScan(columns, patterns), date, hour)
    matched_values = [
        when(col("violating_column") == c, col(c).cast("string")) for c in columns
    ]
    report_df = result.report.read(lake).withColumn(
        "violating_value", coalesce(*matched_values)
    )
    return report_df.select(*_HIT)


SQL_INJECTION_REPORT_SCOPED_SQL = f"""
WITH in_scope AS {sql.where(sql.BRONZE, "date = '2026-03-16' AND hour = 17")}
SELECT {_HIT_SQL} FROM {sql.unpivot_columns("in_scope", *sql.FIELD_TYPES)}
WHERE {sql.has_token("field_value")}
    AND regexp_matches(field_value, '(?is)''.*''|--|union|select|drop|delete')
"""


def stored_column_scan(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    patterns: Sequence[str] = INJECTION_PATTERNS,
) -> DataFrame:
    """Scan every field in the stored bronze schema and return report coverage per field."""
    lake = inputs.create_empty_lake(spark, apart=["bronze", "reports"])
    for source in inputs.split_recorded_service(spark, data_dir, inputs.SECOND_FETCH):
        ingest(lake, source)
    scan = InjectionScan(
        list_stored_fields(lake) if columns is None else columns, patterns
    )
    report_df = write_injection_report(lake, scan).report.read(lake)
    return scan.coverage(lake.bronze.with_stored_columns().read(), report_df)


STORED_COLUMN_SCAN_SQL = f"""
WITH bronze AS {sql.INGESTED},
cells(message, column_name, filled, hit) AS (
    SELECT [response_id, element_no], column_name, field_value <> '', {sql.any_injection_match("field_value")}
    FROM {sql.unpivot_columns("bronze", *sql.FIELD_TYPES)}
    UNION ALL
    SELECT message, steps[1], bool_or(text_value IS DISTINCT FROM ''),
        bool_or({sql.any_injection_match("text_value")})
    FROM {sql.UNDECLARED_NODES} GROUP BY ALL
    UNION ALL SELECT NULL, unnest({list(sql.FIELD_TYPES)}), false, false),
weighed AS (SELECT *, count(*) FILTER (hit) OVER (PARTITION BY message) AS listed FROM cells)
SELECT column_name, count(*) FILTER (filled) AS filled, count(*) FILTER (hit) AS hits,
    coalesce(sum(listed) FILTER (filled), 0)::BIGINT AS in_evidence
FROM weighed GROUP BY column_name
"""


def union_column_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw message and matching column, without writing a report."""
    return InjectionScan().hits(inputs.read_deliveries(spark, data_dir)).select(*_HIT)


UNION_COLUMN_HITS_SQL = f"SELECT {_HIT_SQL} FROM {sql.INJECTION_HITS}"


def multi_regex_filter(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = INJECTION_PATTERNS
) -> DataFrame:
    """Return all regex matches, including attacks that the token prefilter would miss."""
    scan = InjectionScan(patterns=patterns, prefilter=False)
    return scan.hits(inputs.read_deliveries(spark, data_dir)).select(*_HIT)


MULTI_REGEX_FILTER_SQL = f"""
SELECT {_HIT_SQL} FROM {sql.IDENTITY_VALUES} WHERE {sql.matches_pattern("field_value")}
"""


def suspicious_token_filter(
    spark: SparkSession, data_dir: str, column: str = "model"
) -> DataFrame:
    """Return messages whose `column` passes the cheap token prefilter run before regex matching."""
    return inputs.read_deliveries(spark, data_dir).where(
        contains_any_token(col(column).cast("string"))
    )


SUSPICIOUS_TOKEN_FILTER_SQL = (
    f"""SELECT * FROM vehicle_messages WHERE {sql.has_token("model")}"""
)


def injection_filter_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values matching a token or a regex, to expose the prefilter's false negatives."""
    return injection.get_filter_stage_results(inputs.read_deliveries(spark, data_dir))


INJECTION_FILTER_STAGES_SQL = f"""
SELECT column_name, field_value, {sql.has_token("field_value")} AS has_token,
    {sql.matches_pattern("field_value")} AS matches_pattern, count(*) AS messages
FROM {sql.IDENTITY_VALUES} WHERE has_token OR matches_pattern GROUP BY ALL
"""


def injection_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per pattern and column to find noisy, never-matching and invalid patterns."""
    patterns = read_table(spark, data_dir, "injection_patterns")
    return injection.count_pattern_matches(
        inputs.read_deliveries(spark, data_dir), patterns
    )


INJECTION_PATTERN_HITS_SQL = f"""
WITH patterns AS (
    SELECT pattern_id, regex, TRY(regexp_matches('', regex)) IS NOT NULL AS valid,
        unnest(['vin', 'manufacturer', 'model']) AS column_name
    FROM injection_patterns),
found AS (SELECT column_name, field_value, count(*) AS n FROM {sql.IDENTITY_VALUES} GROUP BY ALL),
tried AS (
    SELECT *, regexp_matches(field_value, CASE WHEN valid THEN regex END) AS hit
    FROM patterns LEFT JOIN found USING (column_name))
SELECT pattern_id, column_name, valid,
    CASE WHEN valid THEN coalesce(sum(n) FILTER (hit), 0)::BIGINT END AS messages,
    CASE WHEN valid THEN count(*) FILTER (hit) END AS distinct_values,
    CASE WHEN valid THEN coalesce(sum(n) FILTER (hit AND {sql.has_token("field_value")}), 0)::BIGINT
        END AS with_token
FROM tried GROUP BY pattern_id, column_name, valid
"""


def injection_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacked vehicles into campaigns: connected components linked by shared payloads."""
    return injection.find_campaigns(inputs.read_deliveries(spark, data_dir))


INJECTION_CAMPAIGNS_SQL = f"""
WITH RECURSIVE attacks AS MATERIALIZED (
    SELECT DISTINCT vin, field_value FROM {sql.INJECTION_HITS}
    WHERE column_name <> 'vin' AND NOT {sql.BLANK_VIN}),
links AS MATERIALIZED (
    SELECT DISTINCT a.vin AS origin, b.vin AS target
    FROM attacks AS a JOIN attacks AS b USING (field_value)),
reach(vin, lesser) AS (
    SELECT vin, vin FROM attacks
    UNION SELECT target, lesser FROM reach JOIN links ON origin = vin WHERE lesser < target),
members AS (SELECT vin, min(lesser) AS campaign FROM reach GROUP BY vin)
SELECT vin, count(*) AS payloads, campaign, count(*) OVER (PARTITION BY campaign) AS campaign_size
FROM attacks JOIN members USING (vin) GROUP BY vin, campaign
"""


def silver_purge_hostile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge malicious rows from silver and return per-partition row counts before and after."""
    lake = inputs.create_lake_with_silver(inputs.read_deliveries(spark, data_dir))
    counts_before_df = materialize(
        count_rows_per_partition(lake.silver.read(), "rows_before"), "row-counts"
    )
    purge_malicious_rows(lake)
    counts_df = combine_partition_counts(
        counts_before_df, count_rows_per_partition(lake.silver.read(), "rows_after")
    )
    rows_removed = (counts_df.rows_before - counts_df.rows_after).alias("rows_removed")
    return counts_df.select(
        *PARTITION_COLUMNS, "rows_before", rows_removed, "rows_after"
    )


SILVER_PURGE_HOSTILE_SQL = f"""
SELECT date, hour, count(*) AS rows_before,
    count(*) FILTER ({sql.any_injection_match("vin", "manufacturer", "model")}) AS rows_removed,
    rows_before - rows_removed AS rows_after
FROM {sql.SILVER} GROUP BY date, hour
"""

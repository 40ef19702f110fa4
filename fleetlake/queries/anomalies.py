"""Anomaly detection queries using built-in, user-defined and table-driven rules."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import anomalies, thresholds
from fleetlake.operators.custom import TableQuery
from fleetlake.plans.gold import write_anomalies, write_rule_hits
from fleetlake.queries import inputs, sql
from fleetlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Example user-defined rules, written in Spark SQL against the silver table.
SAFETY_RULES = {
    "unlocked_at_speed": """
        SELECT vin, 'unlocked_at_speed' AS anomaly_type, concat('velocity ', velocity) AS detail,
            timestamp
        FROM {table} WHERE front_left_door_state = 'UNLOCKED' AND velocity > 100""",
    "conflicting_years": """
        SELECT vin, 'conflicting_years' AS anomaly_type,
            concat(count(DISTINCT year), ' years') AS detail
        FROM {table} GROUP BY vin HAVING count(DISTINCT year) > 1""",
    "no_velocity": """
        SELECT vin, 'no_velocity' AS anomaly_type, concat(count(*), ' messages') AS detail
        FROM {table} GROUP BY vin HAVING count(velocity) = 0""",
}


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomaly report of velocity outliers and implausible model years."""
    lake = inputs.create_lake_with_silver(inputs.read_deliveries(spark, data_dir))
    return write_anomalies(lake).report.read(lake)


ANOMALY_REPORT_SQL = f"SELECT * FROM {sql.anomalies_of(sql.SILVER)}"


def velocity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose maximum velocity exceeds twice the fleet's 95th percentile."""
    return anomalies.builtin_anomalies(
        inputs.silver_rows(spark, data_dir), ["velocity_outlier"]
    )


VELOCITY_OUTLIERS_SQL = f"{ANOMALY_REPORT_SQL} WHERE anomaly_type = 'velocity_outlier'"


def implausible_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that have reported a model year before 1991."""
    return anomalies.builtin_anomalies(
        inputs.silver_rows(spark, data_dir), ["implausible_year"]
    )


IMPLAUSIBLE_YEAR_SQL = f"{ANOMALY_REPORT_SQL} WHERE anomaly_type = 'implausible_year'"


def detect_anomalies(
    spark: SparkSession, data_dir: str, rules: Mapping[str, TableQuery] = SAFETY_RULES
) -> DataFrame:
    """Apply user-defined rules to silver and write their matches to a single report."""
    lake = inputs.create_lake_with_silver(inputs.read_deliveries(spark, data_dir))
    return write_rule_hits(lake, rules).report.read(lake)


DETECT_ANOMALIES_SQL = f"""
WITH silver AS {sql.SILVER}
SELECT vin, 'unlocked_at_speed' AS anomaly_type, 'velocity ' || velocity AS detail, timestamp
FROM silver WHERE front_left_door_state = 'UNLOCKED' AND velocity > 100
UNION ALL
SELECT vin, 'conflicting_years', count(DISTINCT year) || ' years', NULL
FROM silver GROUP BY vin HAVING min(year) < max(year)
UNION ALL
SELECT vin, 'no_velocity', count(*) || ' messages', NULL
FROM silver GROUP BY vin HAVING max(velocity) IS NULL
"""


def union_rules(
    spark: SparkSession, data_dir: str, rules: Mapping[str, TableQuery] = SAFETY_RULES
) -> DataFrame:
    """Union the results of built-in and user-defined rules by column name."""
    all_rules = {"built in": anomalies.builtin_anomalies, **rules}
    return anomalies.apply_rules(inputs.silver_rows(spark, data_dir), all_rules)


UNION_RULES_SQL = f"({ANOMALY_REPORT_SQL}) UNION ALL BY NAME ({DETECT_ANOMALIES_SQL})"


def rule_table_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the range rules table to all messages, warning about rules with unknown fields."""
    rules_df = read_table(spark, data_dir, "anomaly_rules")
    for rule in anomalies.find_invalid_range_rules(rules_df).toLocalIterator():
        log.warning(
            "range rule %d names no known field: %r", rule.rule_id, rule.field_name
        )
    return anomalies.find_range_violations(
        inputs.silver_rows(spark, data_dir), rules_df
    )


RULE_TABLE_ANOMALIES_SQL = f"""
WITH tested AS (
    SELECT rule.*, vin, CASE field_name WHEN 'velocity' THEN velocity WHEN 'year' THEN year
        WHEN 'latitude' THEN latitude WHEN 'longitude' THEN longitude
        WHEN 'timestamp' THEN timestamp END::DOUBLE AS value
    FROM anomaly_rules AS rule
    JOIN {sql.SILVER} AS sent ON rule.manufacturer IS NULL OR rule.manufacturer = sent.manufacturer)
SELECT rule_id, vin, anomaly_type, count(*) AS violations, min(value) AS lowest,
    max(value) AS highest
FROM tested
WHERE NOT isnan(value) AND ((value < min_value AND NOT isnan(min_value)) OR value > max_value)
GROUP BY ALL
"""


def velocity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact fleet velocity threshold: twice the 95th percentile of all messages."""
    return thresholds.compute_velocity_thresholds(inputs.silver_rows(spark, data_dir))


VELOCITY_THRESHOLD_SQL = f"""
SELECT count(velocity) AS readings, {sql.THRESHOLD} / 2 AS p95, {sql.THRESHOLD} AS threshold
FROM {sql.SILVER}
"""


def model_velocity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that exceed the velocity threshold for their model."""
    return thresholds.find_outliers_by_model(inputs.silver_rows(spark, data_dir))


MODEL_VELOCITY_OUTLIERS_SQL = f"""
SELECT manufacturer, model, vin, max(velocity) AS top_velocity, threshold
FROM (SELECT *, round(2 * quantile_cont(velocity, 0.95) OVER (PARTITION BY manufacturer, model), 1)
          AS threshold
      FROM {sql.SILVER})
GROUP BY ALL HAVING top_velocity > threshold
"""


def velocity_threshold_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outlier vehicles and recompute the threshold until it converges."""
    return thresholds.converge_threshold(inputs.silver_rows(spark, data_dir))


VELOCITY_THRESHOLD_CONVERGED_SQL = f"""
WITH RECURSIVE measured AS MATERIALIZED (
    SELECT vin, velocity, max(velocity) OVER (PARTITION BY vin) AS top
    FROM {sql.SILVER} WHERE velocity IS NOT NULL),
passes(round_no, ceiling, threshold) AS (
    SELECT 1, 'inf'::DOUBLE, {sql.threshold_of("measured")}
    UNION ALL
    SELECT round_no + 1, threshold, (SELECT {sql.THRESHOLD} FROM measured WHERE top <= threshold)
    FROM passes WHERE EXISTS (FROM measured WHERE top > threshold AND top <= ceiling))
SELECT round_no, count(DISTINCT vin) AS vehicles, count(*) AS readings, threshold,
    count(DISTINCT vin) FILTER (top > threshold) AS removed
FROM passes JOIN measured ON top <= ceiling GROUP BY round_no, threshold
"""

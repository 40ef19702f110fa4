"""Vehicle profiles and fleet-level summaries."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import fleet
from fleetlake.queries import inputs, sql


def vehicle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one manufacturer, model and year per VIN, flagging VINs with conflicting values."""
    return fleet.build_vehicle_profiles(inputs.silver_rows(spark, data_dir))


VEHICLE_PROFILE_SQL = f"""
SELECT vin, min(manufacturer) AS manufacturer, min(model) AS model, min(year) AS year,
    count(DISTINCT manufacturer) AS manufacturers, count(DISTINCT model) AS models,
    count(DISTINCT year) AS years, manufacturers > 1 OR models > 1 OR years > 1 AS conflicting
FROM {sql.SILVER} GROUP BY vin
"""


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up message counts, vehicle counts and velocities by manufacturer, model and year."""
    return fleet.rollup_by_type(inputs.silver_rows(spark, data_dir))


FLEET_ROLLUP_SQL = f"""
SELECT (3 - grouping(manufacturer) - grouping(model) - grouping(year))::INTEGER AS depth,
    manufacturer, model, year, count(*) AS messages, count(DISTINCT vin) AS vehicles,
    avg(velocity) AS mean_velocity, max(velocity) AS top_velocity
FROM {sql.SILVER} GROUP BY ROLLUP (manufacturer, model, year) HAVING count(*) > 0
"""


def vin_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vehicles whose VINs differ only in case or surrounding spaces."""
    return fleet.find_vin_variants(inputs.silver_rows(spark, data_dir))


VIN_SPELLING_VARIANTS_SQL = f"""
WITH spelled AS (
    SELECT vin, count(*) AS messages, max(timestamp) AS last_reported_timestamp,
        translate(trim(vin), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS normal_vin
    FROM {sql.SILVER} GROUP BY vin)
SELECT vin, normal_vin, count(*) OVER same AS spellings, messages,
    (sum(messages) OVER same)::BIGINT AS all_messages, last_reported_timestamp
FROM spelled WINDOW same AS (PARTITION BY normal_vin) QUALIFY spellings > 1
"""


def vehicle_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine anomaly, injection, top-ten and last-state results into one row per vehicle."""
    return fleet.build_risk_summary(inputs.silver_rows(spark, data_dir))


VEHICLE_RISK_SUMMARY_SQL = f"""
WITH silver AS {sql.SILVER}, listed AS {sql.top_fastest_of("silver")}
SELECT vin, max(timestamp) AS last_reported_timestamp,
    coalesce(max(velocity) > {sql.threshold_of("silver")}, false) AS velocity_outlier,
    coalesce(min(year) < 1991, false) AS implausible_year,
    count(*) FILTER ({sql.any_injection_match("vin", "manufacturer", "model")}) AS injection_messages,
    (SELECT count(*) FROM listed WHERE listed.vin = silver.vin) AS top_ten_hours
FROM silver GROUP BY vin
"""

"""Bronze-to-silver queries: full builds, partition rebuilds and individual cleaning steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from fleetlake.operators import cleaning
from fleetlake.plans.bronze import load_deliveries
from fleetlake.plans.lake import Lake
from fleetlake.plans.silver import (
    build_silver,
    quarantine_faults,
    store_distinct_messages,
)
from fleetlake.queries import inputs, sql
from fleetlake.schemas import PARTITION_COLUMNS


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all of bronze, run its quality checks, and return the silver table."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    build_silver(lake)
    return lake.silver.read()


SILVER_CLEAN_SQL = f"SELECT * FROM {sql.SILVER}"


def _create_lake_with_stale_silver(
    spark: SparkSession, data_dir: str, cutoff: str
) -> Lake:
    """Create a lake with silver built at `cutoff` and later deliveries loaded only into bronze."""
    early_df, late_df = inputs.split_deliveries(spark, data_dir, cutoff)
    lake = inputs.create_lake_with_bronze(early_df)
    build_silver(lake)
    load_deliveries(lake, late_df)
    return lake


def silver_clean_day(
    spark: SparkSession,
    data_dir: str,
    date: str = inputs.OUTAGE_DATE,
    cutoff: str = "2026-03-16 18:00",
) -> DataFrame:
    """Rebuild one date to include late-arriving messages and return the full silver table."""
    lake = _create_lake_with_stale_silver(spark, data_dir, cutoff)
    build_silver(lake, date)
    return lake.silver.read()


SILVER_CLEAN_DAY_SQL = f"""
SELECT * EXCLUDE (received_at) FROM {sql.silver_of(sql.BRONZE, "received_at")}
WHERE date = '2026-03-16' OR {sql.received_before("2026-03-16 18:00")}
"""


def silver_clean_hour(
    spark: SparkSession,
    data_dir: str,
    date: str = inputs.OUTAGE_DATE,
    hours: Sequence[int] = (0, inputs.OUTAGE_HOUR),
    cutoff: str = "2026-03-16 00:30",
) -> DataFrame:
    """Rebuild `hours` to include late-arriving messages and summarize every silver partition."""
    lake = _create_lake_with_stale_silver(spark, data_dir, cutoff)
    for hour in hours:
        build_silver(lake, date, hour)
    return (
        lake.silver.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("vin").alias("vehicle_count"),
            F.max("velocity").alias("top_velocity"),
        )
    )


SILVER_CLEAN_HOUR_SQL = f"""
SELECT date, hour, count(*) AS row_count, count(DISTINCT vin) AS vehicle_count,
    max(velocity) AS top_velocity
FROM {sql.silver_of(sql.BRONZE, "received_at")}
WHERE (date = '2026-03-16' AND hour IN (0, 17)) OR {sql.received_before("2026-03-16 00:30")}
GROUP BY date, hour
"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and quarantine messages that were dropped or had values nulled, with reasons."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    build_silver(lake)
    return quarantine_faults(lake)


SILVER_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT {sql.FIELDS},
        unnest([CASE WHEN {sql.BLANK_VIN} THEN 'blank_vin' END,
                CASE WHEN timestamp IS NULL THEN 'no_timestamp' END,
                CASE WHEN {sql.UNREADABLE_GEAR} THEN 'unreadable_gear' END]) AS reason,
        NOT {sql.BLANK_VIN} AS in_silver
    FROM vehicle_messages)
WHERE reason IS NOT NULL
"""


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, clean and store messages with their first arrival time and occurrence count."""
    return store_distinct_messages(
        inputs.create_empty_lake(spark), inputs.read_deliveries(spark, data_dir)
    )


SILVER_DEDUPLICATE_SQL = f"""
WITH once AS (
    SELECT {sql.FIELDS}, min(received_at) AS first_received_at, count(*) AS copies
    FROM vehicle_messages GROUP BY ALL)
SELECT * FROM {sql.silver_of(sql.bronze_of("once"), "first_received_at", "copies")}
"""


def gear_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw gear value with its parsed value and message count."""
    return cleaning.summarize_raw_gears(inputs.read_deliveries(spark, data_dir))


GEAR_VALUE_AUDIT_SQL = f"""
SELECT gearPosition AS raw_gear, {sql.GEAR} AS gear_position,
    CASE WHEN gearPosition IS NULL THEN 'missing'
        WHEN lower(trim(gearPosition)) IN ('reverse', 'neutral') THEN 'named'
        WHEN gear_position IS NULL THEN 'unreadable' ELSE 'number' END AS kind,
    count(*) AS messages
FROM vehicle_messages GROUP BY gearPosition
"""


def drop_blank_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop deliveries with a null or blank VIN, with no other cleaning."""
    return cleaning.filter_has_vin(inputs.read_deliveries(spark, data_dir))


DROP_BLANK_VIN_SQL = f"SELECT * FROM vehicle_messages WHERE NOT {sql.BLANK_VIN}"


def trim_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each delivery's manufacturer, with no other cleaning."""
    return cleaning.with_trimmed_manufacturer(inputs.read_deliveries(spark, data_dir))


TRIM_MANUFACTURER_SQL = """
SELECT * REPLACE (trim(manufacturer) AS manufacturer) FROM vehicle_messages
"""


def normalize_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery's gear position to an integer, with no other cleaning."""
    return cleaning.with_integer_gear(inputs.read_deliveries(spark, data_dir))


NORMALIZE_GEAR_SQL = (
    f"SELECT * REPLACE ({sql.GEAR} AS gearPosition) FROM vehicle_messages"
)


def silver_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename bronze columns to match silver, leaving their values unchanged."""
    return cleaning.to_silver_schema(inputs.read_bronze_rows(spark, data_dir))


SILVER_PROJECTION_SQL = f"""
SELECT * EXCLUDE (received_at) RENAME (
    frontLeftDoorState AS front_left_door_state, wipersState AS wipers_state,
    gearPosition AS gear_position, driverSeatbeltState AS driver_seatbelt_state)
FROM {sql.BRONZE}
"""

"""Queries for current and historical vehicle state."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import state
from fleetlake.operators.quality import enforce_checks, max_group_size_check
from fleetlake.plans.gold import write_last_state
from fleetlake.plans.incremental import last_state_table
from fleetlake.queries import inputs, sql
from fleetlake.sources.parquet import store_table
from fleetlake.sources.tables import read_table


def vin_last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the report of each vehicle's latest timestamp, door and wiper state."""
    lake = inputs.create_lake_with_silver(inputs.read_deliveries(spark, data_dir))
    return write_last_state(lake, strict=False).report.read(lake)


VIN_LAST_STATE_SQL = f"SELECT * FROM {sql.last_state_of(sql.SILVER)}"


def last_state_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each day's deliveries into the last-state table and return the result."""
    table = last_state_table(inputs.get_or_create_lake(spark, root))
    table.catch_up(inputs.read_deliveries(spark, data_dir))
    states = state.plain_states(table.stored.read())
    enforce_checks(
        states,
        {"no duplicate vins": max_group_size_check("vin")},
        "the last-state table",
    )
    return states


LAST_STATE_UPSERT_SQL = VIN_LAST_STATE_SQL


def distinct_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one last-state row per vehicle directly from the messages, without writing it."""
    return state.last_state(inputs.silver_rows(spark, data_dir))


DISTINCT_VEHICLE_STATE_SQL = VIN_LAST_STATE_SQL


def last_reported_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest timestamp, including messages with no state values."""
    return state.last_state(inputs.silver_rows(spark, data_dir), states=())


LAST_REPORTED_TIMESTAMP_SQL = f"""
SELECT vin, max(timestamp) AS last_reported_timestamp FROM {sql.SILVER} GROUP BY vin
"""


def last_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest non-null door, wiper and seatbelt state, resolved per column."""
    states = state.last_state(
        inputs.silver_rows(spark, data_dir), state.FORWARD_FILL_COLUMNS
    )
    return states.drop("last_reported_timestamp")


LAST_NON_NULL_SQL = f"""
SELECT vin, {sql.latest("front_left_door_state")}, {sql.latest("wipers_state")},
    {sql.latest("driver_seatbelt_state")}
FROM {sql.SILVER} GROUP BY vin
"""


def last_state_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles whose last state is affected by clock skew, with the likely correct state."""
    return state.find_clock_skewed_states(inputs.read_bronze_rows(spark, data_dir))


LAST_STATE_CLOCK_AUDIT_SQL = f"""
WITH arrivals AS (
    SELECT *, ({sql.floor_to("epoch_us(received_at)", 1000)} // 1000)::BIGINT AS received
    FROM {sql.silver_of(sql.BRONZE, "received_at")}),
retimed AS (
    SELECT * REPLACE (
        if(timestamp BETWEEN received - 2592000000 AND received, timestamp, received) AS timestamp)
    FROM arrivals)
SELECT shown.*, trusted.last_reported_timestamp AS trusted_last_reported_timestamp,
    trusted.front_left_door_state AS trusted_front_left_door_state,
    trusted.wipers_state AS trusted_wipers_state
FROM {sql.last_state_of("arrivals")} AS shown
JOIN {sql.last_state_of("retimed")} AS trusted USING (vin)
WHERE shown.front_left_door_state IS DISTINCT FROM trusted.front_left_door_state
    OR shown.wipers_state IS DISTINCT FROM trusted.wipers_state
"""


def vehicle_full_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value per vehicle and signal, with its timestamp and age."""
    return state.get_last_signals(inputs.silver_rows(spark, data_dir))


VEHICLE_FULL_STATE_SQL = " UNION ALL ".join(f"""
    SELECT vin, '{signal}' AS signal_name, {signal}::VARCHAR AS signal_value,
        timestamp AS reported_ms, TRY_CAST(last_ms::HUGEINT - timestamp AS BIGINT) AS age_ms
    FROM (SELECT *, max(timestamp) OVER (PARTITION BY vin) AS last_ms FROM {sql.TIMED})
    WHERE {signal} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY timestamp DESC, {signal} DESC) = 1
    """ for signal in state.SIGNAL_COLUMNS)


def state_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the door, wiper and seatbelt state across each vehicle's messages."""
    return state.forward_fill(inputs.silver_rows(spark, data_dir))


STATE_FORWARD_FILL_SQL = f"""
SELECT vin, timestamp, velocity,
    (max((timestamp, front_left_door_state)) FILTER (front_left_door_state IS NOT NULL)
        OVER so_far)[2] AS front_left_door_state,
    (max((timestamp, wipers_state)) FILTER (wipers_state IS NOT NULL)
        OVER so_far)[2] AS wipers_state,
    (max((timestamp, driver_seatbelt_state)) FILTER (driver_seatbelt_state IS NOT NULL)
        OVER so_far)[2] AS driver_seatbelt_state
FROM {sql.TIMED}
WINDOW so_far AS (PARTITION BY vin ORDER BY timestamp)
"""


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle's last known state for each point-in-time lookup."""
    lookups = read_table(spark, data_dir, "state_lookups")
    return state.get_states_as_of(lookups, inputs.silver_rows(spark, data_dir))


STATE_AS_OF_SQL = f"""
SELECT lookup_id, {sql.LAST_STATE}
FROM state_lookups AS asked
LEFT JOIN {sql.SILVER} AS sent ON sent.vin = asked.vin AND timestamp <= as_of_ms
GROUP BY lookup_id
"""


def door_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's door state history as validity intervals (SCD Type 2)."""
    return state.build_state_intervals(
        inputs.silver_rows(spark, data_dir), "front_left_door_state"
    )


DOOR_STATE_HISTORY_SQL = f"""
WITH readings AS (
    SELECT vin, timestamp, max(front_left_door_state) AS door
    FROM {sql.TIMED} WHERE front_left_door_state IS NOT NULL GROUP BY vin, timestamp),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY timestamp)
        - row_number() OVER (PARTITION BY vin, door ORDER BY timestamp) AS run
    FROM readings)
SELECT vin, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY vin ORDER BY min(timestamp)) AS valid_to,
    door AS front_left_door_state, count(*) AS readings
FROM numbered GROUP BY vin, door, run
"""


def daily_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an end-of-day snapshot of the last-state report for each day."""
    snapshots = state.build_daily_snapshots(inputs.read_bronze_rows(spark, data_dir))
    path = inputs.create_empty_lake(spark).folder("tables", "state_snapshots")
    return store_table(snapshots, path, partition_by="snapshot_date")


DAILY_STATE_SNAPSHOTS_SQL = f"""
SELECT snapshot_date, vin, {sql.LAST_STATE}
FROM (SELECT DISTINCT {sql.RECEIVED}::DATE AS snapshot_date FROM vehicle_messages)
JOIN {sql.silver_of(sql.BRONZE, "received_at")} ON {sql.RECEIVED}::DATE <= snapshot_date
GROUP BY snapshot_date, vin
"""

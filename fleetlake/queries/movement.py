"""Vehicle movement and geospatial queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import movement, places
from fleetlake.queries import inputs, sql


def trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's movement into trips, splitting on gaps over 30 minutes."""
    return movement.sessionize_trips(inputs.silver_rows(spark, data_dir))


TRIP_SESSIONS_SQL = f"""
WITH moving AS (
    SELECT vin, timestamp, velocity,
        CASE WHEN {sql.HAS_POSITION} THEN struct_pack(latitude, longitude) END AS here,
        timestamp::HUGEINT - lag(timestamp) OVER (PARTITION BY vin ORDER BY timestamp) AS pause
    FROM {sql.TIMED} WHERE velocity > 0),
numbered AS (
    SELECT *, sum(if(pause > 1800000, 1, 0)) OVER (PARTITION BY vin ORDER BY timestamp) AS trip
    FROM moving),
linked AS (
    SELECT *, lag(here) OVER (PARTITION BY vin, trip, here IS NULL ORDER BY timestamp, here) AS was
    FROM numbered)
SELECT vin, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS messages,
    max(velocity) AS top_velocity,
    coalesce(sum({sql.distance_km("was", "here")}) FILTER (was IS NOT NULL), 0) AS distance_km
FROM linked GROUP BY vin, trip
"""


def unbelted_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a vehicle moved with the driver's seatbelt reported unlocked."""
    return movement.find_unbelted_episodes(inputs.silver_rows(spark, data_dir))


UNBELTED_EPISODES_SQL = f"""
WITH instants AS (
    SELECT vin, timestamp, max(velocity) AS top,
        bool_or(velocity > 0 AND upper(driver_seatbelt_state) = 'UNLOCKED') AS unbelted
    FROM {sql.TIMED} WHERE velocity IS NOT NULL AND driver_seatbelt_state IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT *, NOT unbelted OR timestamp::HUGEINT
        - lag(timestamp) OVER (PARTITION BY vin ORDER BY timestamp) > 1800000 AS breaks
    FROM instants),
numbered AS (
    SELECT *, sum(if(breaks, 1, 0)) OVER (PARTITION BY vin ORDER BY timestamp) AS episode
    FROM marked)
SELECT vin, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS instants,
    max(top) AS top_velocity
FROM numbered WHERE unbelted GROUP BY vin, episode
"""


def rolling_velocity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find velocities above twice the vehicle's rolling average, a sign of a faulty sensor."""
    return movement.detect_velocity_spikes(inputs.silver_rows(spark, data_dir))


ROLLING_VELOCITY_SPIKES_SQL = f"""
SELECT *, count(*) OVER history AS history_readings, avg(velocity) OVER history AS history_mean
FROM (SELECT vin, timestamp, max(velocity) AS velocity
      FROM {sql.TIMED} WHERE velocity > 0 GROUP BY ALL)
WINDOW history AS (PARTITION BY vin ORDER BY timestamp::HUGEINT
    RANGE BETWEEN 1800000 PRECEDING AND 1 PRECEDING)
QUALIFY history_readings >= 3
    AND velocity::HUGEINT * history_readings > 2 * sum(velocity) OVER history
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible travel between consecutive positions, a sign of spoofing or a cloned VIN."""
    return movement.detect_impossible_travel(inputs.silver_rows(spark, data_dir))


POSITION_JUMPS_SQL = f"""
WITH fixes AS (
    SELECT vin, min(struct_pack(timestamp, latitude, longitude)) AS here
    FROM {sql.TIMED} WHERE {sql.HAS_POSITION} GROUP BY vin, timestamp),
steps AS (SELECT *, lag(here) OVER (PARTITION BY vin ORDER BY here) AS was FROM fixes)
SELECT vin, was.timestamp AS from_ms, here.timestamp AS to_ms,
    {sql.distance_km("was", "here")} AS distance_km,
    distance_km / ((to_ms::HUGEINT - from_ms) / 3600000) AS implied_kmh
FROM steps WHERE was IS NOT NULL AND distance_km > 5 AND implied_kmh > 500
"""


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic volume, median velocity and wiper usage per 1/64-degree grid cell."""
    return places.build_traffic_grid(inputs.silver_rows(spark, data_dir))


SPEED_GRID_SQL = f"""
SELECT floor(latitude * 64)::INTEGER AS cell_y, floor(longitude * 64)::INTEGER AS cell_x,
    count(*) AS messages, count(DISTINCT vin) AS vehicles,
    median(velocity) FILTER (velocity > 0) AS median_velocity,
    avg(wipers_state::INTEGER) AS wipers_share
FROM {sql.SILVER} WHERE {sql.HAS_POSITION} GROUP BY cell_y, cell_x
"""


def stop_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depots and other shared stop sites as connected components of adjacent grid cells."""
    return places.find_stop_sites(inputs.silver_rows(spark, data_dir))


STOP_SITES_SQL = f"""
WITH RECURSIVE stays AS MATERIALIZED (
    SELECT DISTINCT floor(latitude * 512)::INTEGER AS y, floor(longitude * 512)::INTEGER AS x, vin
    FROM {sql.SILVER} WHERE velocity = 0 AND {sql.HAS_POSITION}),
busy AS MATERIALIZED (
    SELECT y, x, count(*) AS vehicles FROM stays GROUP BY y, x HAVING vehicles >= 2),
reach(y, x, lesser) AS (
    SELECT y, x, [y, x] FROM busy
    UNION
    SELECT busy.y, busy.x, lesser FROM reach JOIN busy
        ON busy.y BETWEEN reach.y - 1 AND reach.y + 1 AND busy.x BETWEEN reach.x - 1 AND reach.x + 1
    WHERE lesser < [busy.y, busy.x]),
cells AS (SELECT y, x, min(lesser) AS site FROM reach GROUP BY y, x),
sites AS (
    SELECT site, count(DISTINCT (y, x)) AS site_cells, count(DISTINCT vin) AS site_vehicles
    FROM cells JOIN stays USING (y, x) GROUP BY site)
SELECT y AS cell_y, x AS cell_x, vehicles, site[1] AS site_y, site[2] AS site_x, site_cells,
    site_vehicles
FROM busy JOIN cells USING (y, x) JOIN sites USING (site)
"""


def orphan_message_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for blank VINs using nearby messages from the same make, model and year."""
    return places.suggest_missing_vins(inputs.read_deliveries(spark, data_dir))


ORPHAN_MESSAGE_RECOVERY_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT row_number() OVER () AS id, vin, {sql.BLANK_VIN} AS orphaned, timestamp, latitude,
        longitude, (trim(manufacturer), model, year) AS kind
    FROM vehicle_messages
    WHERE {sql.HAS_POSITION} AND timestamp IS NOT NULL
        AND manufacturer IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL),
nearest AS (
    SELECT lost.id, near.vin AS suggested_vin,
        abs(lost.timestamp::HUGEINT - near.timestamp) AS gap
    FROM usable AS lost JOIN usable AS near USING (kind)
    WHERE lost.orphaned AND NOT near.orphaned AND gap <= 300000
        AND {sql.distance_km("lost", "near")} <= 5
    QUALIFY row_number() OVER (PARTITION BY lost.id ORDER BY gap, near.vin) = 1)
SELECT timestamp, latitude, longitude, suggested_vin, gap::BIGINT AS gap_ms
FROM usable LEFT JOIN nearest USING (id) WHERE orphaned
"""

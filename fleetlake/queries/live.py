"""Streaming queries that run until all available input has been processed.

Rerunning a query with the same lake `root` resumes it and processes only new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.patterns import INJECTION_PATTERNS
from fleetlake.operators.injection import IDENTITY_COLUMNS, InjectionScan
from fleetlake.plans.silver import check_silver
from fleetlake.queries import inputs, sql
from fleetlake.schemas import MESSAGE_FIELDS
from fleetlake.sources.tables import stream_table
from fleetlake.streaming import alerts, layers, reports


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "vehicle_messages")


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream responses into bronze, quarantining invalid ones instead of failing."""
    responses_df = stream_table(spark, data_dir, "api_responses")
    job = layers.ingest_responses(inputs.get_or_create_lake(spark, root), responses_df)
    return job.wait().drop("received_at")


STREAM_BRONZE_INGEST_SQL = f"""
SELECT response_id, element_no, {sql.FIELDS}, date, hour FROM {sql.bronze_of(sql.FETCHED)}
"""


def stream_silver_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean the message stream, write it to silver and validate the output."""
    lake = inputs.get_or_create_lake(spark, root)
    silver_df = layers.clean_deliveries(
        lake, _read_message_stream(spark, data_dir)
    ).wait()
    check_silver(lake)
    return silver_df


STREAM_SILVER_CLEAN_SQL = f"SELECT * FROM {sql.SILVER}"


def stream_deduplicate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the message stream, regardless of how late duplicates arrive."""
    job = layers.pass_on_once(
        inputs.get_or_create_lake(spark, root), _read_message_stream(spark, data_dir)
    )
    return job.wait().select(*MESSAGE_FIELDS)


STREAM_DEDUPLICATE_SQL = f"""
SELECT DISTINCT {sql.FIELDS} FROM vehicle_messages WHERE NOT {sql.BLANK_VIN}
"""


def stream_last_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain each vehicle's last known state, handling out-of-order messages."""
    return reports.live_last_state(
        inputs.get_or_create_lake(spark, root), _read_message_stream(spark, data_dir)
    ).wait()


STREAM_LAST_STATE_SQL = f"""
SELECT vin, {sql.LAST_STATE}, count(*) AS messages FROM {sql.SILVER} GROUP BY vin
"""


def stream_top_fastest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the hourly top ten, updating past hours when late messages arrive."""
    job = reports.live_top_fastest(
        inputs.get_or_create_lake(spark, root), _read_message_stream(spark, data_dir)
    )
    return job.wait().select("date_hour", "place", "vin", "top_velocity")


STREAM_TOP_FASTEST_SQL = f"""
SELECT {sql.DATE_HOUR} AS date_hour, place::INTEGER AS place, vin, top_velocity
FROM {sql.hourly_ranks_of(sql.SILVER)} WHERE place <= 10 AND date IS NOT NULL
"""


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count data quality issues in the raw stream by arrival hour."""
    return reports.live_feed_quality(
        inputs.get_or_create_lake(spark, root), _read_message_stream(spark, data_dir)
    ).wait()


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT {sql.RECEIVED}::DATE AS received_date, hour({sql.RECEIVED})::INTEGER AS received_hour,
    count(*) AS messages, count(*) FILTER {sql.BLANK_VIN} AS blank_vins,
    count(*) FILTER (manufacturer <> trim(manufacturer)) AS padded_manufacturers,
    count(*) FILTER {sql.UNREADABLE_GEAR} AS unreadable_gears,
    count(*) - count(timestamp) AS null_timestamps, count(*) - count(velocity) AS null_velocities
FROM vehicle_messages GROUP BY received_date, received_hour
"""


def stream_injection_alerts(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = IDENTITY_COLUMNS,
    patterns: Sequence[str] = INJECTION_PATTERNS,
    root: str | None = None,
) -> DataFrame:
    """Emit an alert for each SQL injection match in the raw message stream."""
    lake = inputs.get_or_create_lake(spark, root)
    scan = InjectionScan(columns, patterns)
    return alerts.injection_alerts(
        lake, _read_message_stream(spark, data_dir), scan
    ).wait()


STREAM_INJECTION_ALERTS_SQL = f"""
SELECT vin, timestamp, received_at, column_name AS violating_column, field_value AS violating_value
FROM {sql.INJECTION_HITS}
"""


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert on velocities above the historical threshold, adding each vehicle's historical peak."""
    responses_df = stream_table(spark, data_dir, "api_responses")
    history_df = inputs.silver_rows(spark, data_dir)
    return alerts.velocity_alerts(
        inputs.get_or_create_lake(spark, root), responses_df, history_df
    ).wait()


STREAM_VELOCITY_ALERTS_SQL = f"""
WITH history AS {sql.SILVER}
SELECT response_id, element_no, vin, timestamp, velocity,
    {sql.threshold_of("history")} AS threshold,
    (SELECT max(velocity) FROM history WHERE history.vin = incoming.vin) AS earlier_top_velocity
FROM {sql.FETCHED} AS incoming
WHERE NOT {sql.BLANK_VIN} AND velocity > {sql.threshold_of("history")}
"""


def stream_message_floods(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flag vehicles that send more than 20 messages within a sliding window of ten minutes."""
    return alerts.flood_alerts(
        inputs.get_or_create_lake(spark, root), _read_message_stream(spark, data_dir)
    ).wait()


STREAM_MESSAGE_FLOODS_SQL = f"""
SELECT vin, TRY_CAST(start AS BIGINT) AS window_start_ms, count(*) AS messages,
    count(DISTINCT timestamp) AS instants
FROM (SELECT vin, timestamp, {sql.floor_to("timestamp", 300_000)} - unnest([0, 300000]) AS start
      FROM {sql.TIMED})
GROUP BY vin, start HAVING messages > 20
"""


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert when a known vehicle is inactive for over a day, resolving on its next message."""
    return alerts.silence_alerts(
        inputs.get_or_create_lake(spark, root), _read_message_stream(spark, data_dir)
    ).wait()


STREAM_SILENCE_ALERTS_SQL = f"""
SELECT vin, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY vin ORDER BY received_at) AS silent_until
FROM (SELECT DISTINCT vin, received_at FROM vehicle_messages WHERE NOT {sql.BLANK_VIN})
QUALIFY epoch_us(coalesce(silent_until, (SELECT max(received_at) FROM vehicle_messages)))
    - epoch_us(silent_from) > 86400000000
"""


def stream_unlock_after_injection(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join injection attempts to the same vehicle's door unlocks within the next 30 minutes."""
    return alerts.unlock_alerts(
        inputs.get_or_create_lake(spark, root), _read_message_stream(spark, data_dir)
    ).wait()


STREAM_UNLOCK_AFTER_INJECTION_SQL = f"""
SELECT DISTINCT vin, attack.timestamp AS attack_ms, opened.timestamp AS unlock_ms
FROM {sql.where(sql.TIMED, sql.any_injection_match("manufacturer", "model"))} AS attack
JOIN {sql.where(sql.TIMED, "front_left_door_state = 'UNLOCKED'")} AS opened USING (vin)
WHERE opened.timestamp::HUGEINT - attack.timestamp BETWEEN 1 AND 1800000
"""

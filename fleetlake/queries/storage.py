"""Queries that read and write the lake layers and CSV reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_last
from pyspark.sql.types import LongType, StringType

from fleetlake.operators.fastest import compute_hourly_peaks
from fleetlake.operators.fleet import build_vehicle_profiles
from fleetlake.operators.profiling import count_rows_per_partition
from fleetlake.operators.state import last_state
from fleetlake.plans.gold import write_anomalies
from fleetlake.plans.security import write_injection_report
from fleetlake.plans.silver import build_silver, load_silver
from fleetlake.queries import inputs, sql
from fleetlake.schemas import (
    LAST_STATE_SCHEMA,
    MESSAGE_SCHEMA,
    PARTITION_COLUMNS,
    build_schema,
)
from fleetlake.sources.literal import create_small_table
from fleetlake.sources.reports import sort_for_report, read_report, write_report
from fleetlake.sources.scope import Scope, build_partition_filter


def scan_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full bronze layer, deriving date and hour from the partition paths."""
    return inputs.create_lake_with_bronze(
        inputs.read_deliveries(spark, data_dir)
    ).bronze.read()


SCAN_ALL_SQL = f"SELECT * FROM {sql.BRONZE}"


def scan_date(
    spark: SparkSession, data_dir: str, date: str = inputs.OUTAGE_DATE
) -> DataFrame:
    """Read one date from the bronze layer without listing or scanning other partitions."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    return lake.bronze.read(Scope.parse(date))


SCAN_DATE_SQL = f"{SCAN_ALL_SQL} WHERE date = '2026-03-16'"


def scan_date_hour(
    spark: SparkSession,
    data_dir: str,
    date: str = inputs.OUTAGE_DATE,
    hour: int = inputs.OUTAGE_HOUR,
) -> DataFrame:
    """Read one hourly bronze partition without scanning the others."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    return lake.bronze.read(Scope.parse(date, hour))


SCAN_DATE_HOUR_SQL = f"{SCAN_DATE_SQL} AND hour = 17"


def partition_overwrite(
    spark: SparkSession, data_dir: str, date: str = inputs.OUTAGE_DATE
) -> DataFrame:
    """Reload one date into silver and count rows per partition to show the load is idempotent."""
    lake = inputs.create_lake_with_silver(inputs.read_deliveries(spark, data_dir))
    load_silver(
        lake,
        inputs.read_bronze_rows(spark, data_dir).where(
            build_partition_filter([Scope.parse(date)])
        ),
    )
    return count_rows_per_partition(lake.silver.read(), "row_count")


PARTITION_OVERWRITE_SQL = (
    f"SELECT date, hour, count(*) AS row_count FROM {sql.SILVER} GROUP BY ALL"
)


def csv_report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip raw messages through CSV; the only change is that empty strings become null."""
    path = inputs.create_empty_lake(spark).folder("reports", "messages")
    write_report(
        inputs.read_deliveries(spark, data_dir).select(*MESSAGE_SCHEMA.names), path
    )
    return read_report(spark, path, MESSAGE_SCHEMA, empty_as_null=True)


CSV_REPORT_ROUND_TRIP_SQL = """
SELECT nullif(vin, '') AS vin, nullif(manufacturer, '') AS manufacturer, year,
    nullif(model, '') AS model, latitude, longitude, timestamp, velocity,
    nullif(frontLeftDoorState, '') AS frontLeftDoorState, wipersState,
    nullif(gearPosition, '') AS gearPosition, nullif(driverSeatbeltState, '') AS driverSeatbeltState
FROM vehicle_messages
"""


def csv_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vehicle list as a CSV report ordered by VIN and read it back."""
    path = inputs.create_empty_lake(spark).folder("reports", "vehicles")
    profiles = build_vehicle_profiles(inputs.silver_rows(spark, data_dir))
    vehicles = profiles.select("vin", "manufacturer", "model", "year")
    write_report(vehicles, path, order=["vin"])
    return read_report(spark, path, vehicles.schema)


CSV_REPORT_SINK_SQL = f"""
SELECT vin, min(manufacturer) AS manufacturer, min(model) AS model, min(year) AS year
FROM {sql.SILVER} GROUP BY vin
"""


def csv_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the last-state CSV using its header instead of a schema and count vehicles by state."""
    path = inputs.create_empty_lake(spark).folder("reports", "states")
    write_report(last_state(inputs.silver_rows(spark, data_dir)), path)
    states = read_report(spark, path).select(
        *[col(field.name).cast(field.dataType) for field in LAST_STATE_SCHEMA[2:]]
    )
    return states.groupBy(*states.columns).agg(count("*").alias("vehicles"))


CSV_REPORT_SCAN_SQL = f"""
SELECT front_left_door_state, wipers_state, count(*) AS vehicles
FROM {sql.last_state_of(sql.SILVER)} GROUP BY ALL
"""


def report_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort hourly vehicle peaks by date and hour (nulls last), velocity descending, then VIN."""
    peaks = compute_hourly_peaks(inputs.silver_rows(spark, data_dir))
    return sort_for_report(
        peaks, [*PARTITION_COLUMNS, desc_nulls_last("top_velocity"), "vin"]
    )


REPORT_ORDERING_SQL = f"""
SELECT * EXCLUDE (place) FROM {sql.hourly_ranks_of(sql.SILVER)} ORDER BY date, hour, place
"""


def report_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomaly and injection reports and return the row counts observed on write."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    build_silver(lake)
    results = [write_anomalies(lake), write_injection_report(lake)]
    row_counts = [(result.report.name, result.rows) for result in results]
    return create_small_table(
        spark, row_counts, build_schema(report=StringType(), row_count=LongType())
    )


REPORT_ROW_COUNT_SQL = f"""
SELECT 'anomaly_report' AS report, count(*) AS row_count FROM {sql.anomalies_of(sql.SILVER)}
UNION ALL SELECT 'sql_injection_report', count(*) FROM {sql.INJECTION_HITS}
"""

"""Hourly vehicle rankings by peak velocity."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import fastest
from fleetlake.plans.gold import write_top_fastest
from fleetlake.plans.incremental import update_top_fastest
from fleetlake.queries import inputs, sql


def top_fastest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the report of the ten fastest vehicles per hour."""
    lake = inputs.create_lake_with_silver(inputs.read_deliveries(spark, data_dir))
    return write_top_fastest(lake, strict=False).report.read(lake)


TOP_FASTEST_SQL = f"SELECT * FROM {sql.top_fastest_of(sql.SILVER)}"


def top_fastest_day(
    spark: SparkSession,
    data_dir: str,
    date: str = inputs.OUTAGE_DATE,
    earlier_date: str = "2026-03-15",
) -> DataFrame:
    """Write the report for `earlier_date`, then overwrite it with the report for `date`."""
    lake = inputs.create_lake_with_silver(inputs.read_deliveries(spark, data_dir))
    write_top_fastest(lake, earlier_date, strict=False)
    return write_top_fastest(lake, date, strict=False).report.read(lake)


TOP_FASTEST_DAY_SQL = f"{TOP_FASTEST_SQL} WHERE starts_with(date_hour, '2026-03-16')"


def top_fastest_incremental(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-03-16 18:00"
) -> DataFrame:
    """Incrementally update the report with deliveries since `cutoff` and return the changes."""
    initial_df, incremental_df = inputs.split_deliveries(spark, data_dir, cutoff)
    lake = inputs.create_empty_lake(spark)
    update_top_fastest(lake, initial_df, strict=False)
    return update_top_fastest(lake, incremental_df, strict=False)


TOP_FASTEST_INCREMENTAL_SQL = f"""
WITH early AS {sql.silver_of(sql.where(sql.BRONZE, sql.received_before("2026-03-16 18:00")))}
SELECT coalesce(was.date_hour, now.date_hour) AS date_hour, coalesce(was.vin, now.vin) AS vin,
    was.top_velocity AS old_velocity, now.top_velocity AS new_velocity,
    CASE WHEN was.vin IS NULL THEN 'entered' WHEN now.vin IS NULL THEN 'left'
        WHEN old_velocity IS NOT DISTINCT FROM new_velocity THEN 'kept' ELSE 'raised' END
        AS change_type
FROM {sql.top_fastest_of("early")} AS was
FULL JOIN {sql.top_fastest_of(sql.SILVER)} AS now
    ON was.vin = now.vin AND was.date_hour IS NOT DISTINCT FROM now.date_hour
"""


def hourly_peak_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vehicles by peak velocity within each hour, with no top-ten limit."""
    return fastest.rank_hourly_peaks(inputs.silver_rows(spark, data_dir))


HOURLY_PEAK_RANK_SQL = f"SELECT * FROM {sql.hourly_ranks_of(sql.SILVER)}"


def hourly_peak_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's peak velocity per hour, without ranking."""
    return fastest.compute_hourly_peaks(inputs.silver_rows(spark, data_dir))


HOURLY_PEAK_VELOCITY_SQL = (
    f"SELECT * EXCLUDE (place) FROM {sql.hourly_ranks_of(sql.SILVER)}"
)


def top_k_per_group(
    spark: SparkSession, data_dir: str, k: int = fastest.TOP_K
) -> DataFrame:
    """Compute the `k` fastest vehicles per hour from the messages, without writing a report."""
    return fastest.get_fastest_per_hour(inputs.silver_rows(spark, data_dir), k)


TOP_K_PER_GROUP_SQL = TOP_FASTEST_SQL


def top_fastest_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's hourly top-ten appearances, first places and longest streak."""
    return fastest.summarize_ranked_vehicles(inputs.silver_rows(spark, data_dir))


TOP_FASTEST_REGULARS_SQL = f"""
WITH peaks AS (
    SELECT vin, {sql.floor_to("timestamp", 3_600_000)} // 3600000 AS hour_no, max(velocity) AS top
    FROM {sql.TIMED} WHERE velocity IS NOT NULL GROUP BY ALL),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY hour_no ORDER BY top DESC, vin) AS place
    FROM peaks QUALIFY place <= 10),
streaks AS (
    SELECT *, count(*) OVER (PARTITION BY vin, streak) AS length
    FROM (SELECT *, hour_no - row_number() OVER (PARTITION BY vin ORDER BY hour_no) AS streak
          FROM listed))
SELECT vin, count(*) AS hours_listed, count(*) FILTER (place = 1) AS hours_first,
    max(top) AS best_velocity, max(length) AS longest_streak
FROM streaks GROUP BY vin
"""

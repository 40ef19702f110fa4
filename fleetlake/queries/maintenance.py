"""Lake maintenance queries: reconciliation, backfill, upserts, compaction and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from fleetlake.functions.clock import received_date, is_received_on
from fleetlake.functions.text import has_text
from fleetlake.operators.joins import union_by_name
from fleetlake.operators.profiling import reconcile_layers, combine_partition_counts
from fleetlake.plans.backfill import backfill_arrivals, backfill_requests
from fleetlake.plans.bronze import load_deliveries
from fleetlake.plans.compaction import TARGET_FILE_BYTES, compact
from fleetlake.plans.gold import write_last_state
from fleetlake.plans.incremental import list_received_dates, readings_table
from fleetlake.plans.refresh import refresh_lake
from fleetlake.plans.retention import apply_retention
from fleetlake.plans.silver import build_silver, load_silver
from fleetlake.queries import inputs, sql
from fleetlake.schemas import PARTITION_COLUMNS
from fleetlake.sources.tables import read_table

# Default timestamp of the last silver build.
LAST_BUILD = "2026-03-17 00:00"


def layer_reconciliation(
    spark: SparkSession, data_dir: str, cutoff: str = LAST_BUILD
) -> DataFrame:
    """Reconcile silver built at `cutoff` against bronze to find partitions with missing rows."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    early_df, _ = inputs.split_deliveries(spark, data_dir, cutoff)
    load_silver(lake, early_df)
    return reconcile_layers(lake.bronze.read(), lake.silver.read())


LAYER_RECONCILIATION_SQL = f"""
SELECT date, hour, count(*) AS bronze_rows, count(*) FILTER {sql.BLANK_VIN} AS blank_vin_rows,
    count(*) FILTER (NOT {sql.BLANK_VIN} AND {sql.received_before(LAST_BUILD)}) AS silver_rows,
    bronze_rows - blank_vin_rows - silver_rows AS missing_rows,
    CASE WHEN missing_rows = 0 THEN 'complete' WHEN silver_rows = 0 THEN 'absent' ELSE 'stale' END
        AS status
FROM {sql.BRONZE} GROUP BY date, hour
"""


def late_partition_backfill(
    spark: SparkSession, data_dir: str, cutoff: str = LAST_BUILD
) -> DataFrame:
    """Backfill and summarize only the silver partitions with data received since `cutoff`."""
    early_df, late_df = inputs.split_deliveries(spark, data_dir, cutoff)
    lake = inputs.create_lake_with_bronze(early_df)
    backfill_arrivals(lake)
    load_deliveries(lake, late_df)
    return backfill_arrivals(lake)


LATE_PARTITION_BACKFILL_SQL = f"""
WITH vehicles AS (
    SELECT date, hour, vin, count(*) FILTER {sql.received_before(LAST_BUILD)} AS was, count(*) AS n
    FROM {sql.BRONZE} WHERE NOT {sql.BLANK_VIN} GROUP BY ALL)
SELECT date, hour, sum(was)::BIGINT AS rows_before, sum(n)::BIGINT AS rows_after,
    count(*) FILTER (was = 0) AS vehicles_added
FROM vehicles GROUP BY date, hour HAVING rows_after > rows_before
"""


def scope_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the date and hour of each refresh request and backfill the valid ones."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    return backfill_requests(lake, read_table(spark, data_dir, "refresh_requests"))


SCOPE_BACKFILL_SQL = f"""
WITH requests AS (
    SELECT *, CASE WHEN scope_date IS NULL AND scope_hour IS NOT NULL THEN 'hour_without_date'
        WHEN length(scope_date) <> 10
            OR TRY_CAST(scope_date AS DATE)::VARCHAR IS DISTINCT FROM scope_date THEN 'bad_date'
        WHEN scope_hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' ELSE 'ok' END AS status
    FROM refresh_requests)
SELECT request_id, status,
    CASE WHEN status = 'ok' THEN count(received_at) END AS bronze_rows,
    CASE WHEN status = 'ok' THEN count(*) FILTER (NOT {sql.BLANK_VIN}) END AS silver_rows
FROM requests LEFT JOIN {sql.BRONZE}
    ON (scope_date IS NULL OR scope_date = date::VARCHAR)
    AND (scope_hour IS NULL OR scope_hour = hour)
GROUP BY request_id, status
"""


def silver_merge_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert daily batches of deliveries, keeping the latest record per VIN and timestamp.

    The first day is then replayed, which has no effect because the merge is idempotent.
    """
    deliveries_df = inputs.read_deliveries(spark, data_dir)
    table = readings_table(inputs.get_or_create_lake(spark, root))
    days = table.catch_up(deliveries_df)
    if days:
        table.merge(deliveries_df.where(is_received_on(days[0])))
    return table.stored.read()


SILVER_MERGE_CORRECTIONS_SQL = f"""
SELECT vin, timestamp, received_at, velocity, front_left_door_state, wipers_state
FROM {sql.silver_of(sql.BRONZE, "received_at")} WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vin, timestamp ORDER BY received_at DESC,
    velocity DESC NULLS LAST, front_left_door_state DESC NULLS LAST,
    wipers_state DESC NULLS LAST) = 1
"""


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Load bronze in daily batches, compact it, and count rows and files per partition."""
    deliveries_df = inputs.read_deliveries(spark, data_dir)
    lake = inputs.create_empty_lake(spark)
    for day in list_received_dates(deliveries_df):
        load_deliveries(lake, deliveries_df.where(is_received_on(day)))
    file_counts_df = compact(lake.bronze, target_bytes)
    partition_stats_df = (
        lake.bronze.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count_distinct(received_date()).alias("appends"),
            count("*").alias("row_count"),
        )
    )
    return combine_partition_counts(partition_stats_df, file_counts_df)


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    first_run: str = "2026-03-18",
    second_run: str = "2026-03-19",
    age_days: int = 3,
) -> DataFrame:
    """Apply retention before and after a refresh; return row counts and last state per VIN."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    build_silver(lake)
    apply_retention(lake, first_run, age_days)
    refresh_lake(
        lake, inputs.recorded_service(spark, data_dir), skip_gold=True, strict=False
    )
    apply_retention(lake, second_run, age_days)
    last_state_df = write_last_state(lake, strict=False).report.read(lake)

    layers = {
        "archived_rows": lake.archive,
        "bronze_rows": lake.bronze,
        "silver_rows": lake.silver,
    }
    vin = when(has_text(col("vin")), col("vin")).alias("vin")
    all_layers_df = union_by_name(
        layer.read().select(vin, lit(1).alias(name)) for name, layer in layers.items()
    )
    counts_df = all_layers_df.groupBy("vin").agg(
        *[count(name).alias(name) for name in layers]
    )
    return counts_df.join(last_state_df, "vin", "left")


BRONZE_RETENTION_SQL = f"""
WITH messages AS (
    SELECT *, coalesce(date < '2026-03-16', false) AS expired FROM {sql.bronze_with_ingested()}),
counts AS (
    SELECT CASE WHEN NOT {sql.BLANK_VIN} THEN vin END AS vin,
        count(*) FILTER (expired) AS archived_rows, count(*) FILTER (NOT expired) AS bronze_rows,
        count(*) FILTER (NOT expired AND NOT {sql.BLANK_VIN}) AS silver_rows
    FROM messages GROUP BY 1)
FROM counts LEFT JOIN {sql.last_state_of(sql.silver_of("messages"))} USING (vin)
"""

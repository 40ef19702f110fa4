"""Gold layer builds and end-to-end refreshes from the message service to gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_sum,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType

from fleetlake.functions.clock import parse_hour_label
from fleetlake.functions.text import ascii_upper, trim_spaces
from fleetlake.operators.joins import union_by_name
from fleetlake.operators.profiling import (
    count_rows_per_partition,
    combine_partition_counts,
)
from fleetlake.plans.erasure import erase_vehicles
from fleetlake.plans.gold import TOP_FASTEST_REPORT, ReportOutcome, build_gold
from fleetlake.plans.lake import Lake
from fleetlake.plans.refresh import refresh_lake
from fleetlake.plans.silver import build_silver, rebuild_scopes
from fleetlake.queries import inputs, sql
from fleetlake.schemas import build_schema
from fleetlake.sources.literal import create_small_table
from fleetlake.sources.scope import Scope, collect_partitions
from fleetlake.sources.scratch import materialize

_GATE_STATUS = build_schema(
    report=StringType(),
    step_no=IntegerType(),
    status=StringType(),
    row_count=LongType(),
    violations=LongType(),
)


def _read_report_rows(lake: Lake, outcomes: Sequence[ReportOutcome]) -> DataFrame:
    """Read and union the stored reports, adding a `report` column with each report's name."""
    reports = [outcome.report for outcome in outcomes]
    df = union_by_name(
        r.read(lake).select(lit(r.name).alias("report"), "*") for r in reports
    )
    return df.drop("manufacturer", "model", "year")


def _compute_lake_totals(lake: Lake, outcomes: Sequence[ReportOutcome]) -> DataFrame:
    """Count rows and distinct VINs and sum velocities per layer and report (null if skipped)."""

    def compute_totals(name: str, df: DataFrame, is_written: bool = True) -> DataFrame:
        velocity_cols = [
            col(column) for column in df.columns if column.endswith("velocity")
        ]
        metrics = {
            "row_count": count("*"),
            "vin_count": count_distinct("vin"),
            "velocity_sum": try_sum(coalesce(*velocity_cols, lit(None).cast("long"))),
        }
        return df.agg(
            lit(name).alias("dataset"),
            *[
                when(lit(is_written), metric).alias(alias)
                for alias, metric in metrics.items()
            ],
        )

    layer_totals = [
        compute_totals("bronze", lake.bronze.read()),
        compute_totals("silver", lake.silver.read()),
    ]
    report_totals = [
        compute_totals(
            outcome.report.name, outcome.report.read(lake), outcome.status != "skipped"
        )
        for outcome in outcomes
    ]
    return union_by_name([*layer_totals, *report_totals])


def gold_reports(
    spark: SparkSession, data_dir: str, date: str | None = inputs.OUTAGE_DATE
) -> DataFrame:
    """Build and return the three gold reports for a date, with quality gates between them."""
    lake = inputs.create_lake_with_silver(inputs.read_deliveries(spark, data_dir))
    return _read_report_rows(lake, build_gold(lake, date, strict=False))


GOLD_REPORTS_SQL = f"""SELECT * FROM {sql.gold_of(sql.SILVER, "date = '2026-03-16'")}"""


def gold_gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold for all dates and return each report's status: passed, failed or skipped."""
    lake = inputs.create_lake_with_silver(inputs.read_deliveries(spark, data_dir))
    rows = []
    for step_no, outcome in enumerate(build_gold(lake, strict=False), start=1):
        violations = (
            None if outcome.status == "skipped" else sum(outcome.failures.values())
        )
        rows.append(
            (outcome.report.name, step_no, outcome.status, outcome.rows, violations)
        )
    return create_small_table(spark, rows, _GATE_STATUS)


GOLD_GATE_STATUS_SQL = f"""
WITH steps(report, step_no, n, bad) AS (
    SELECT 'vin_last_state', 1, count(*), count(*) - count(last_reported_timestamp)
    FROM {sql.last_state_of(sql.SILVER)}
    UNION ALL
    SELECT 'top_fastest', 2, count(*), count(*) - count(top_velocity)
    FROM {sql.top_fastest_of(sql.SILVER)}
    UNION ALL
    SELECT 'anomaly_report', 3, count(*), 0 FROM {sql.anomalies_of(sql.SILVER)}),
gated AS (SELECT *, sum(bad) OVER (ORDER BY step_no) = bad AS reached FROM steps)
SELECT report, step_no,
    CASE WHEN NOT reached THEN 'skipped' WHEN bad > 0 THEN 'failed' ELSE 'passed' END AS status,
    CASE WHEN reached THEN n END AS row_count, CASE WHEN reached THEN bad END AS violations
FROM gated
"""


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the service's responses through bronze, silver and gold, and return the reports."""
    lake = inputs.create_empty_lake(spark)
    result = refresh_lake(lake, inputs.recorded_service(spark, data_dir), strict=False)
    return _read_report_rows(lake, result.reports)


LAKE_REFRESH_SQL = f"SELECT * FROM {sql.gold_of(sql.silver_of(sql.INGESTED))}"


def lake_refresh_scoped(
    spark: SparkSession,
    data_dir: str,
    date: str = inputs.OUTAGE_DATE,
    hour: int | None = inputs.OUTAGE_HOUR,
) -> DataFrame:
    """Refresh one hour of a populated lake and return totals for each layer and report."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    build_silver(lake)
    result = refresh_lake(
        lake, inputs.recorded_service(spark, data_dir), date, hour, strict=False
    )
    return _compute_lake_totals(lake, result.reports)


_WITH_FETCHED_HOUR = sql.silver_of(
    sql.bronze_with_ingested("date = '2026-03-16' AND hour = 17")
)
LAKE_REFRESH_SCOPED_SQL = (
    f"FROM {sql.lake_totals_of(sql.bronze_with_ingested(), _WITH_FETCHED_HOUR)}"
)


def vehicle_erasure(
    spark: SparkSession,
    data_dir: str,
    manufacturer: str = "Cindrelle-Vos",
    date: str = inputs.OUTAGE_DATE,
) -> DataFrame:
    """Erase a manufacturer's vehicles, refresh the lake, and return totals after each stage."""
    deliveries_df = inputs.read_deliveries(spark, data_dir)
    lake = inputs.create_lake_with_bronze(deliveries_df)
    build_silver(lake)
    build_gold(lake, date, strict=False)

    normalized_manufacturer, target_manufacturer = (
        ascii_upper(trim_spaces(name))
        for name in (col("manufacturer"), lit(manufacturer))
    )
    erase_vehicles(
        lake, deliveries_df.where(normalized_manufacturer == target_manufacturer)
    )
    post_erasure_df = materialize(
        _compute_lake_totals(lake, build_gold(lake, date, strict=False)), "totals"
    )
    result = refresh_lake(
        lake, inputs.recorded_service(spark, data_dir), date, strict=False
    )
    stage_totals = {
        "erased": post_erasure_df,
        "refreshed": _compute_lake_totals(lake, result.reports),
    }
    return union_by_name(
        df.select(lit(stage).alias("stage"), "*") for stage, df in stage_totals.items()
    )


def _exclude_erased_sql(table: str) -> str:
    return (
        f"(FROM {table} ANTI JOIN erased ON {sql.normalize_name('vin')} = erased.name)"
    )


_WITH_FETCHED_DAY = sql.silver_of(sql.bronze_with_ingested("date = '2026-03-16'"))
VEHICLE_ERASURE_SQL = f"""
WITH erased AS (
    SELECT DISTINCT {sql.normalize_name("vin")} AS name FROM vehicle_messages
    WHERE NOT {sql.BLANK_VIN} AND {sql.normalize_name("manufacturer")} = 'CINDRELLE-VOS')
SELECT 'erased' AS stage, *
FROM {sql.lake_totals_of(_exclude_erased_sql(sql.BRONZE), _exclude_erased_sql(sql.SILVER))}
UNION ALL SELECT 'refreshed', *
FROM {sql.lake_totals_of(_exclude_erased_sql(sql.bronze_with_ingested()), _exclude_erased_sql(_WITH_FETCHED_DAY))}
"""


def lake_refresh_resume(
    spark: SparkSession, data_dir: str, stopped_before: str = "2026-03-18"
) -> DataFrame:
    """Resume a refresh interrupted in the silver build and count rows per layer and partition."""
    lake = inputs.create_empty_lake(spark)
    source = inputs.recorded_service(spark, data_dir)
    refresh_lake(lake, source, skip_silver=True, skip_gold=True, strict=False)
    processed_df = lake.bronze.read().where(
        col("date") < Scope.parse(stopped_before).date
    )
    rebuild_scopes(lake, collect_partitions(processed_df))

    refresh_lake(lake, skip_bronze=True, skip_gold=True)
    refresh_lake(lake, skip_bronze=True, skip_silver=True, strict=False)
    report_df = TOP_FASTEST_REPORT.read(lake).withColumns(
        parse_hour_label(col("date_hour"))
    )
    return combine_partition_counts(
        count_rows_per_partition(lake.bronze.read(), "bronze_rows"),
        count_rows_per_partition(lake.silver.read(), "silver_rows"),
        count_rows_per_partition(report_df, "report_rows"),
    )


LAKE_REFRESH_RESUME_SQL = f"""
WITH bronze AS (SELECT *, NOT {sql.BLANK_VIN} AS kept FROM {sql.INGESTED}),
never_timed AS (SELECT vin FROM bronze WHERE kept GROUP BY vin HAVING count(timestamp) = 0)
SELECT date, hour, count(*) AS bronze_rows, count(*) FILTER (kept) AS silver_rows,
    CASE WHEN EXISTS (FROM never_timed) THEN 0
        ELSE least(10, count(DISTINCT vin) FILTER (kept)) END AS report_rows
FROM bronze GROUP BY date, hour
"""

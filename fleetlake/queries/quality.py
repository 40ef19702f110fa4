"""Data quality checks and profiling queries for the message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlake.functions.clock import received_date
from fleetlake.operators.cleaning import clean
from fleetlake.operators.fastest import get_fastest_per_hour
from fleetlake.operators.profiling import compute_lateness, profile_fields
from fleetlake.operators.quality import (
    Check,
    evaluate_checks,
    last_state_checks,
    max_group_size_check,
    silver_checks,
    top_fastest_checks,
)
from fleetlake.operators.state import last_state, build_partial_summaries
from fleetlake.plans.gold import Report, publish
from fleetlake.queries import inputs, sql


def _layer_checks_sql(layer: str, gear_column: str) -> str:
    is_invalid_gear = f"{gear_column} IS NOT NULL AND {sql.parse_int(f'{gear_column}::VARCHAR')} IS NULL"
    return sql.check_rows(
        {
            "no null or empty vins": sql.where(layer, sql.BLANK_VIN),
            "no trailing spaces in manufacturer": sql.where(
                layer, "manufacturer <> trim(manufacturer)"
            ),
            "gear_position is integer": sql.where(layer, is_invalid_gear),
            "one message per vin and timestamp": f"""(
                SELECT 1 FROM {layer} WHERE vin IS NOT NULL AND timestamp IS NOT NULL
                GROUP BY vin, timestamp HAVING count(*) > 1)""",
        }
    )


_BRONZE_CHECKS_SQL = _layer_checks_sql(sql.BRONZE, "gearPosition")
_REPORT_CHECKS_SQL = sql.report_checks_of(
    sql.last_state_of(sql.SILVER), sql.top_fastest_of(sql.SILVER)
)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver checks and a custom uniqueness check on both bronze and silver."""
    custom_checks = {
        "one message per vin and timestamp": max_group_size_check(
            "vin", "timestamp", ignore_nulls=True
        )
    }

    def check_layer(layer: str, rows: DataFrame, gear_column: str) -> DataFrame:
        results_df = evaluate_checks(rows, silver_checks(gear_column) | custom_checks)
        return results_df.select(lit(layer).alias("layer"), "*")

    bronze_results_df = check_layer(
        "bronze", inputs.read_bronze_rows(spark, data_dir), "gearPosition"
    )
    silver_results_df = check_layer(
        "silver", inputs.silver_rows(spark, data_dir), "gear_position"
    )
    return bronze_results_df.unionByName(silver_results_df)


QUALITY_GATE_SQL = f"""
SELECT 'bronze' AS layer, * FROM {_BRONZE_CHECKS_SQL}
UNION ALL SELECT 'silver', * FROM {_layer_checks_sql(sql.SILVER, "gear_position")}
"""


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold report checks as a dry run, without writing the reports."""
    silver_df = inputs.silver_rows(spark, data_dir)
    state_results_df = evaluate_checks(
        last_state(silver_df, states=()), last_state_checks()
    )
    return state_results_df.unionByName(
        evaluate_checks(get_fastest_per_hour(silver_df), top_fastest_checks())
    )


RUN_CHECKS_SQL = f"SELECT * FROM {_REPORT_CHECKS_SQL}"


def _run_single_check(
    rows: DataFrame, checks: dict[str, Check], name: str
) -> DataFrame:
    return evaluate_checks(rows, {name: checks[name]})


def _run_raw_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _run_single_check(
        inputs.read_deliveries(spark, data_dir), silver_checks("gearPosition"), name
    )


def check_blank_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages with a null or blank VIN, which cleaning will drop."""
    return _run_raw_check(spark, data_dir, "no null or empty vins")


CHECK_BLANK_VIN_SQL = (
    f"FROM {_BRONZE_CHECKS_SQL} WHERE check_name = 'no null or empty vins'"
)


def check_manufacturer_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages with spaces around the manufacturer, which cleaning will trim."""
    return _run_raw_check(spark, data_dir, "no trailing spaces in manufacturer")


CHECK_MANUFACTURER_TRIMMED_SQL = f"""
FROM {_BRONZE_CHECKS_SQL} WHERE check_name = 'no trailing spaces in manufacturer'
"""


def check_gear_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages with a non-integer gear, which cleaning will map to an integer or null."""
    return _run_raw_check(spark, data_dir, "gear_position is integer")


CHECK_GEAR_INTEGER_SQL = (
    f"FROM {_BRONZE_CHECKS_SQL} WHERE check_name = 'gear_position is integer'"
)


def _read_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(
        inputs.read_bronze_rows(spark, data_dir).withColumn("day", received_date()),
        ["day"],
    )


def _check_stored_report(
    rows: DataFrame, checks: dict[str, Check], name: str
) -> DataFrame:
    """Publish `rows` as a report, read it back, and run the named check on it."""
    lake = inputs.create_empty_lake(rows.sparkSession)
    report = Report("daily", "gold/daily", rows.schema)
    return _run_single_check(
        publish(lake, report, rows).report.read(lake), checks, name
    )


def _check_daily_states(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    daily_states_df = build_partial_summaries(
        _read_daily_rows(spark, data_dir), states=(), by=["day"]
    )
    return _check_stored_report(daily_states_df, last_state_checks(), name)


_DAILY_SQL = sql.silver_of(sql.BRONZE, f"{sql.RECEIVED}::DATE AS day")
_DAILY_CHECKS_SQL = sql.report_checks_of(
    f"(SELECT vin, max(timestamp) AS last_reported_timestamp FROM {_DAILY_SQL} GROUP BY vin, day)",
    f"""(SELECT {sql.DATE_HOUR} AS date_hour, max(velocity) AS top_velocity
        FROM {_DAILY_SQL} GROUP BY day, date, hour, vin
        QUALIFY row_number() OVER (PARTITION BY day, date, hour
            ORDER BY top_velocity DESC NULLS LAST, vin) <= 10)""",
)


def check_unique_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate VINs when a last-state report is appended for each daily batch."""
    return _check_daily_states(spark, data_dir, "no duplicate vins")


CHECK_UNIQUE_VIN_SQL = (
    f"FROM {_DAILY_CHECKS_SQL} WHERE check_name = 'no duplicate vins'"
)


def check_timestamp_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null `last_reported_timestamp` values in the last-state reports of daily batches."""
    return _check_daily_states(spark, data_dir, "no null last_reported_timestamp")


CHECK_TIMESTAMP_NOT_NULL_SQL = f"""
FROM {_DAILY_CHECKS_SQL} WHERE check_name = 'no null last_reported_timestamp'
"""


def check_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours with more than ten rows when each daily batch appends its hourly top ten."""
    fastest_df = get_fastest_per_hour(_read_daily_rows(spark, data_dir), by=["day"])
    return _check_stored_report(
        fastest_df, top_fastest_checks(), "at most 10 rows per date_hour"
    )


CHECK_GROUP_SIZE_SQL = f"""
FROM {_DAILY_CHECKS_SQL} WHERE check_name = 'at most 10 rows per date_hour'
"""


def check_velocity_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null `top_velocity` values in the fastest-vehicles report, without writing it."""
    fastest_df = get_fastest_per_hour(inputs.silver_rows(spark, data_dir))
    return _run_single_check(fastest_df, top_fastest_checks(), "no null top_velocity")


CHECK_VELOCITY_NOT_NULL_SQL = (
    f"{RUN_CHECKS_SQL} WHERE check_name = 'no null top_velocity'"
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field per received date to track drift in null rates and cardinality."""
    return profile_fields(inputs.read_deliveries(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT {sql.RECEIVED}::DATE AS received_date, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        {f"max(length({name}))" if sql_type == "VARCHAR" else "NULL"}::INTEGER AS max_length
    FROM vehicle_messages GROUP BY received_date
    """ for name, sql_type in sql.FIELD_TYPES.items())


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message arrival delays to size the lookback window for reprocessing."""
    return compute_lateness(inputs.read_deliveries(spark, data_dir))


MESSAGE_LATENESS_SQL = f"""
WITH arrivals AS (
    SELECT timestamp, {sql.RECEIVED} AS received,
        least({sql.floor_to("epoch_us(received_at)", 1000)} // 1000 - timestamp,
            9223372036854775807)::BIGINT AS delay
    FROM vehicle_messages WHERE timestamp IS NOT NULL),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY date_trunc('hour', received) ORDER BY delay)
        // count(*) OVER (PARTITION BY date_trunc('hour', received)) AS share
    FROM arrivals)
SELECT received::DATE AS received_date, hour(received)::INTEGER AS received_hour,
    count(*) AS messages, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (timestamp < epoch_ms(date_trunc('hour', received))) AS in_earlier_hour,
    count(*) FILTER (timestamp < epoch_ms(date_trunc('day', received))) AS in_earlier_day,
    min(delay) FILTER (share >= 50) AS p50_delay_ms,
    min(delay) FILTER (share >= 95) AS p95_delay_ms, max(delay) AS max_delay_ms
FROM ranked GROUP BY received_date, received_hour
"""

"""Queries that fetch messages from the service and ingest them into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructType

from fleetlake.operators.cleaning import with_partition_columns
from fleetlake.operators.ingest import (
    audit_requests,
    flatten_extra_fields,
    extract_messages,
    summarize_schema_drift,
    summarize_runs,
)
from fleetlake.operators.profiling import (
    count_rows_per_partition,
    combine_partition_counts,
)
from fleetlake.plans.bronze import fetch_messages, ingest, merge_deliveries
from fleetlake.plans.refresh import refresh_lake
from fleetlake.queries import inputs, sql
from fleetlake.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_FIELDS,
    PARTITION_COLUMNS,
    build_schema,
)
from fleetlake.sources.scratch import materialize
from fleetlake.sources.service import (
    BATCH_SIZE,
    TOTAL_MESSAGES,
    FetchPlan,
    ResponseSource,
)

# Message schema extended with the fields added by newer firmware.
WIDER_MESSAGE = build_schema(
    MESSAGE_SCHEMA, fuelLevel=DoubleType(), firmware=StringType()
)


def api_batch_fetch(
    spark: SparkSession,
    data_dir: str,
    total: int = TOTAL_MESSAGES,
    batch_size: int = BATCH_SIZE,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Fetch messages in batches and classify each response as full, short or failed.

    Without a `source`, the recorded runs are replayed with their original request sizes; a
    different `total` or `batch_size` only triggers a warning.
    """
    source = source or inputs.recorded_service(spark, data_dir)
    return audit_requests(source.fetch(spark, FetchPlan(total, batch_size)))


API_BATCH_FETCH_SQL = f"""
SELECT response_id, run_id, request_no, amount, len(page) AS messages,
    CASE WHEN page IS NULL THEN 'failed' WHEN len(page) < amount THEN 'short' ELSE 'full' END
        AS outcome,
    (sum(amount) OVER run)::BIGINT AS requested_so_far
FROM {sql.PAGES}
WINDOW run AS (PARTITION BY run_id ORDER BY request_no, response_id)
QUALIFY sum((page IS NULL)::INTEGER) OVER run = (page IS NULL)::INTEGER
"""


def http_batch_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the raw messages for bronze, excluding any run with an invalid response."""
    fetch_result = fetch_messages(spark, inputs.recorded_service(spark, data_dir))
    return fetch_result.messages.drop("received_at")


HTTP_BATCH_SOURCE_SQL = (
    f"SELECT response_id, element_no, {sql.FIELDS} FROM {sql.INGESTED}"
)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetched messages into an empty bronze layer and return its contents."""
    lake = inputs.create_empty_lake(spark)
    ingest(lake, inputs.recorded_service(spark, data_dir))
    return lake.bronze.read().drop("received_at")


BRONZE_INGEST_SQL = f"SELECT {sql.FIELDS}, date, hour FROM {sql.INGESTED}"


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages requested, rows ingested and partitions affected per ingestion run."""
    return summarize_runs(inputs.responses(spark, data_dir))


INGEST_SUMMARY_SQL = f"""
WITH asked AS (
    SELECT run_id, bool_and(page IS NOT NULL) AS accepted, count(*) AS requests,
        sum(amount)::BIGINT AS requested
    FROM {sql.PAGES} GROUP BY run_id),
landed AS (
    SELECT run_id, count(*) AS n, count(DISTINCT {sql.DATE_HOUR}) AS hours
    FROM {sql.INGESTED} GROUP BY run_id)
SELECT asked.*, coalesce(n, 0) AS rows_ingested, coalesce(hours, 0) AS partition_count
FROM asked LEFT JOIN landed USING (run_id)
"""


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append messages to a populated bronze layer and count rows per partition before and after."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    before_df = materialize(
        count_rows_per_partition(lake.bronze.read(), "rows_before"), "row-counts"
    )
    ingest(lake, inputs.recorded_service(spark, data_dir))
    counts_df = combine_partition_counts(
        before_df, count_rows_per_partition(lake.bronze.read(), "rows_after")
    )
    rows_added = (counts_df.rows_after - counts_df.rows_before).alias("rows_added")
    return counts_df.select(*PARTITION_COLUMNS, "rows_before", rows_added, "rows_after")


BRONZE_APPEND_SQL = f"""
SELECT date, hour, count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM (SELECT date, hour, false AS added FROM {sql.BRONZE}
      UNION ALL SELECT date, hour, true FROM {sql.INGESTED})
GROUP BY date, hour
"""


def merge_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert fetched messages that are not already in bronze and return the inserted rows."""
    lake = inputs.create_lake_with_bronze(inputs.read_deliveries(spark, data_dir))
    fetch_result = fetch_messages(spark, inputs.recorded_service(spark, data_dir))
    return merge_deliveries(lake.bronze, fetch_result.messages).select(
        *MESSAGE_FIELDS, *PARTITION_COLUMNS
    )


MERGE_NEW_MESSAGES_SQL = f"""
{BRONZE_INGEST_SQL} EXCEPT SELECT {sql.FIELDS}, date, hour FROM {sql.BRONZE}
"""


def union_batches(
    spark: SparkSession, data_dir: str, schema: StructType = WIDER_MESSAGE
) -> DataFrame:
    """Union the messages from all valid pages under one schema, allowing missing fields."""
    return extract_messages(inputs.responses(spark, data_dir), schema).drop(
        "received_at"
    )


UNION_BATCHES_SQL = f"""
SELECT response_id, element_no, {sql.FIELDS},
    {sql.json_field("fuelLevel", "DOUBLE")}, {sql.json_field("firmware", "VARCHAR")}
FROM {sql.FETCHED}
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the responses, with first and last seen times."""
    return summarize_schema_drift(inputs.responses(spark, data_dir))


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH sent AS (
    SELECT requested_at, entry.key AS field_name, entry.type
    FROM {sql.ELEMENTS}, json_each(element) AS entry
    QUALIFY row_number() OVER (
        PARTITION BY response_id, element_no, entry.key ORDER BY entry.id DESC) = 1)
SELECT field_name,
    CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
    count(*) AS messages, min(requested_at) AS first_seen, max(requested_at) AS last_seen,
    field_name IN {tuple(sql.FIELD_TYPES)} AS expected
FROM sent GROUP BY field_name, json_type
"""


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, cutoff: str = inputs.SECOND_FETCH
) -> DataFrame:
    """Refresh a lake with three roots twice, and list what bronze holds in undeclared fields."""
    lake = inputs.create_empty_lake(spark, apart=["bronze", "silver", "gold"])
    for source in inputs.split_recorded_service(spark, data_dir, cutoff):
        refresh_lake(lake, source, strict=False)
    return flatten_extra_fields(lake.bronze.with_stored_columns().read())


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
SELECT vin, timestamp, steps[1] AS field_name,
    coalesce(array_to_string(steps[2:], '/'), '') AS path, text_value,
    CASE WHEN kind NOT IN ('VARCHAR', 'BOOLEAN') THEN node::DOUBLE END AS number_value,
    CASE WHEN kind = 'BOOLEAN' THEN node::BOOLEAN END AS boolean_value
FROM {sql.UNDECLARED_NODES} WHERE kind NOT IN ('ARRAY', 'OBJECT')
"""


def partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries with partition columns derived from their event time."""
    return with_partition_columns(inputs.read_deliveries(spark, data_dir))


PARTITION_COLUMNS_SQL = f"SELECT * FROM {sql.BRONZE}"

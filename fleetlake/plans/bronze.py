"""Ingest raw messages into the bronze layer."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, input_file_name, size
from pyspark.sql.types import StructType

from fleetlake.functions.clock import epoch_hour
from fleetlake.operators.cleaning import with_partition_columns
from fleetlake.operators.duplicates import (
    VERSION_KEY,
    first_deliveries,
    find_new_messages,
)
from fleetlake.operators.ingest import extract_messages, undeclared_keys
from fleetlake.operators.joins import null_safe_join
from fleetlake.plans.lake import Lake
from fleetlake.plans.policies import exclude_erased
from fleetlake.schemas import MESSAGE_SCHEMA
from fleetlake.sources.fields import register_fields
from fleetlake.sources.layer import Layer, rebalance_partitions
from fleetlake.sources.parquet import use_small_tasks
from fleetlake.sources.scope import collect_partitions
from fleetlake.sources.scratch import StageFn, materialize
from fleetlake.sources.service import FetchPlan, ResponseSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchResult:
    """The `responses` of successful runs, and the `failed_runs` with their first failed request.

    `undeclared` holds, for each of those responses, the `keys` that are missing from `schema`.
    """

    responses: DataFrame
    schema: StructType
    undeclared: DataFrame
    failed_runs: DataFrame
    failed_run_count: int

    @property
    def messages(self) -> DataFrame:
        """Messages from the successful runs, parsed with the declared schema."""
        return extract_messages(self.responses, self.schema)


@dataclass(frozen=True)
class IngestResult:
    """Ingestion summary: rows written, dated partitions affected and failed runs skipped."""

    rows: int
    partitions: int
    failed_runs: DataFrame
    failed_run_count: int


def fetch_messages(
    spark: SparkSession,
    source: ResponseSource,
    plan: FetchPlan = FetchPlan(),
    schema: StructType = MESSAGE_SCHEMA,
) -> FetchResult:
    """Fetch messages from the source, discarding any run that has an invalid response.

    A first pass over the responses finds failed runs and undeclared fields, both of which must be
    known before any message is written.
    """
    responses_df = source.fetch(spark, plan)
    keys_col = undeclared_keys(schema).alias("keys")
    keys_df = materialize(
        responses_df.select("run_id", "request_no", keys_col), "pages"
    )
    invalid_df = keys_df.where(col("keys").isNull())
    failed_runs_df = invalid_df.groupBy("run_id").agg(
        F.min("request_no").alias("request_no")
    )
    failed_run_count = failed_runs_df.count()
    if failed_run_count:
        log.warning(
            "%d fetch runs had a bad response and are left out", failed_run_count
        )
    valid_df, valid_keys_df = (
        df.join(failed_runs_df, "run_id", "anti") for df in (responses_df, keys_df)
    )
    return FetchResult(
        valid_df, schema, valid_keys_df.select("keys"), failed_runs_df, failed_run_count
    )


def ingest(
    lake: Lake, source: ResponseSource, plan: FetchPlan = FetchPlan()
) -> IngestResult:
    """Fetch messages and append them to bronze with all their fields, partitioned by event time."""
    fetch_result = fetch_messages(lake.spark, source, plan, lake.message_schema)
    extra_fields = register_fields(lake.bronze, fetch_result.undeclared)
    messages_df = extract_messages(
        fetch_result.responses, StructType([*fetch_result.schema, *extra_fields])
    )
    distinct_hours = collect_set(epoch_hour(col("date"), col("hour")))
    write_metrics = Observation()
    # Observe after the shuffle, in the write tasks, so stage retries do not double-count rows.
    lake.bronze.widened(extra_fields).append(
        rebalance_partitions(
            with_partition_columns(exclude_erased(lake, messages_df))
        ).observe(
            write_metrics,
            count("*").alias("rows"),
            size(distinct_hours).alias("partitions"),
        )
    )
    row_count = write_metrics.get["rows"]
    partition_count = write_metrics.get["partitions"]
    log.info("ingested %d rows into %d partitions", row_count, partition_count)
    return IngestResult(
        row_count,
        partition_count,
        fetch_result.failed_runs,
        fetch_result.failed_run_count,
    )


def load_deliveries(lake: Lake, deliveries: DataFrame) -> None:
    """Append previously collected messages, such as an archive, to bronze."""
    lake.bronze.append(
        rebalance_partitions(with_partition_columns(exclude_erased(lake, deliveries)))
    )


def merge_deliveries(
    layer: Layer, deliveries: DataFrame, stage: StageFn = materialize
) -> DataFrame:
    """Append the first delivery of each message not yet in the layer, and return the new rows.

    Only vin and timestamp are scanned in the affected partitions; full rows are read only from
    files with matching keys. The merge is idempotent: rerunning it, even after a partial failure,
    creates no duplicates.
    """
    incoming_df = first_deliveries(
        with_partition_columns(deliveries).select(*layer.schema.names)
    )
    with use_small_tasks(deliveries):
        if not layer.exists:
            layer.append(rebalance_partitions(incoming_df))
            return layer.read()
        incoming_df = stage(incoming_df, "incoming")
    layer.recover()
    join_keys = list(VERSION_KEY)
    existing_keys_df = layer.read(collect_partitions(incoming_df)).select(
        *join_keys, input_file_name().alias("file")
    )
    matched_files_df = null_safe_join(
        existing_keys_df, incoming_df.select(*join_keys), join_keys, "semi"
    ).select("file")
    candidates_df = layer.read_files(
        row.file for row in matched_files_df.distinct().collect()
    )
    new_df = stage(find_new_messages(incoming_df, candidates_df), "unseen")
    layer.append(rebalance_partitions(new_df))
    return new_df

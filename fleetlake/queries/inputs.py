"""Helpers that read query input tables as DataFrames or load them into a new lake."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetlake.operators.cleaning import clean, with_partition_columns
from fleetlake.plans.bronze import load_deliveries
from fleetlake.plans.lake import Lake
from fleetlake.plans.silver import load_silver
from fleetlake.sources.parquet import repartition_if_small
from fleetlake.sources.scratch import create_scratch_folder
from fleetlake.sources.service import RecordedService
from fleetlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Default date and hour for scoped queries, corresponding to a feed outage.
OUTAGE_DATE = "2026-03-16"
OUTAGE_HOUR = 17

# Default cutoff between the first and second fetch for queries that fetch twice.
SECOND_FETCH = "2026-03-18 12:00"


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all message deliveries received by the collector."""
    return read_table(spark, data_dir, "vehicle_messages")


def split_at(df: DataFrame, column: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose `column` lies before a UTC time such as "2026-03-16 18:00", and the rest."""
    is_before_cutoff = col(column) < dt.datetime.fromisoformat(cutoff).replace(
        tzinfo=dt.UTC
    )
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def split_deliveries(
    spark: SparkSession, data_dir: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into those received before `cutoff` and those received at or after it."""
    return split_at(read_deliveries(spark, data_dir), "received_at", cutoff)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read recorded API responses, repartitioning small inputs as their JSON expands greatly."""
    return repartition_if_small(
        read_table(spark, data_dir, "api_responses"), "response_id"
    )


def recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Create a source that replays the recorded API responses."""
    return RecordedService(responses(spark, data_dir))


def split_recorded_service(
    spark: SparkSession, data_dir: str, cutoff: str
) -> list[RecordedService]:
    """Split recorded runs into two sources: those that started before `cutoff`, and the rest."""
    responses_df = responses(spark, data_dir)
    runs_df = responses_df.groupBy("run_id").agg(F.min("requested_at").alias("began"))
    splits = split_at(runs_df, "began", cutoff)
    return [
        RecordedService(responses_df.join(split_df, "run_id", "semi"))
        for split_df in splits
    ]


def read_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries and add partition columns, without writing to bronze."""
    return with_partition_columns(read_deliveries(spark, data_dir))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries and apply the silver cleaning rules, without writing to silver."""
    return clean(read_bronze_rows(spark, data_dir))


def create_empty_lake(spark: SparkSession, apart: Sequence[str] = ()) -> Lake:
    """Create a lake in shared scratch space, with a separate root for each folder in `apart`."""
    locations = {name: create_scratch_folder(spark, name).path for name in apart}
    lake = Lake(spark, create_scratch_folder(spark, "lake").path, locations=locations)
    log.info("working in %s", lake.root)
    return lake


def get_or_create_lake(spark: SparkSession, root: str | None) -> Lake:
    """Open the lake at `root` to resume an earlier run, or create one if no root is given."""
    return Lake(spark, root) if root else create_empty_lake(spark)


def create_lake_with_bronze(deliveries_df: DataFrame) -> Lake:
    """Create a lake and load the deliveries into bronze."""
    lake = create_empty_lake(deliveries_df.sparkSession)
    load_deliveries(lake, deliveries_df)
    return lake


def create_lake_with_silver(deliveries_df: DataFrame) -> Lake:
    """Create a lake and load the cleaned deliveries into silver."""
    lake = create_empty_lake(deliveries_df.sparkSession)
    load_silver(lake, deliveries_df)
    return lake

"""Clean bronze data to build the silver layer and its related tables."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame

from fleetlake.operators.cleaning import (
    clean,
    find_cleaning_issues,
    filter_has_vin,
    with_partition_columns,
)
from fleetlake.operators.duplicates import deduplicate_messages
from fleetlake.operators.quality import enforce_checks, silver_checks
from fleetlake.plans.lake import Lake
from fleetlake.plans.policies import apply_policies
from fleetlake.sources.layer import rebalance_partitions
from fleetlake.sources.parquet import use_small_tasks, store_table
from fleetlake.sources.scope import Scope


def build_silver(
    lake: Lake, date: str | dt.date | None = None, hour: int | None = None
) -> None:
    """Build silver from all of bronze, one date or one hour, then validate the entire layer.

    Reruns are idempotent: they overwrite partitions and do not restore purged rows. Raises
    `QualityError` if a check fails.
    """
    rebuild_scopes(lake, [Scope.parse(date, hour)])


def rebuild_scopes(lake: Lake, scopes: Collection[Scope]) -> None:
    """Rebuild any number of scopes like `build_silver`, in a single write and without a shuffle."""
    lake.silver.replace_partitions(
        apply_policies(lake, clean(lake.bronze.required().read(scopes)))
    )
    check_silver(lake)


def check_silver(lake: Lake) -> None:
    """Run the data quality checks on all of silver, raising `QualityError` if any fail."""
    enforce_checks(lake.silver.read(), silver_checks(), "silver")


def load_silver(lake: Lake, deliveries_df: DataFrame) -> None:
    """Clean and load complete partitions of deliveries directly into silver, bypassing bronze."""
    cleaned_df = clean(rebalance_partitions(with_partition_columns(deliveries_df)))
    lake.silver.replace_partitions(apply_policies(lake, cleaned_df))


def quarantine_faults(lake: Lake) -> DataFrame:
    """Overwrite and return the table of data cleaning drops or nulls, partitioned by reason."""
    issues_df = find_cleaning_issues(lake.bronze.read())
    return store_table(
        issues_df, lake.folder("quarantine", "cleaning"), partition_by="reason"
    )


def store_distinct_messages(lake: Lake, deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate, clean and store messages with their first arrival time and delivery count."""
    deduplicated_df = with_partition_columns(
        deduplicate_messages(filter_has_vin(deliveries_df))
    )
    cleaned_df = clean(deduplicated_df, keep=["first_received_at", "copies"])
    with use_small_tasks(deliveries_df):
        lake.silver_distinct.replace_partitions(rebalance_partitions(cleaned_df))
    return lake.silver_distinct.read()

"""Backfill silver partitions, either for newly arrived messages or on operator request."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, grouping, lit, when

from fleetlake.operators.cleaning import filter_has_vin
from fleetlake.operators.joins import null_safe_join
from fleetlake.operators.profiling import (
    count_rows_per_partition,
    combine_partition_counts,
)
from fleetlake.plans.lake import Lake
from fleetlake.plans.silver import rebuild_scopes
from fleetlake.schemas import PARTITION_COLUMNS
from fleetlake.sources.files import Journal
from fleetlake.sources.scope import DATE_FORMAT, Scope
from fleetlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def _collect_partition_counts(df: DataFrame) -> dict[Scope, int]:
    count_rows = count_rows_per_partition(df, "rows").collect()
    return {Scope.of_partition(date, hour): count for date, hour, count in count_rows}


def _find_changed_partitions(
    counts: dict[Scope, int], processed: dict[str, int]
) -> list[Scope]:
    return [
        scope
        for scope, n in counts.items()
        if n != processed.get(scope.partition_folder)
    ]


def _merge_processed_counts(
    processed: dict[str, int], counts: dict[Scope, int]
) -> dict[str, int]:
    return processed | {scope.partition_folder: n for scope, n in counts.items()}


def _progress_journal(lake: Lake) -> Journal:
    return Journal(lake.spark, lake.folder("progress", "silver_arrivals"))


def reset_progress(lake: Lake, scopes: Collection[Scope]) -> None:
    """Mark dates or partitions for the next backfill. Call before deleting their bronze rows."""
    processed = _progress_journal(lake).latest()
    folders = {scope.folder for scope in scopes}
    if processed and folders:
        for counts in processed.values():
            for name in [
                name for name in counts if {name, name.partition("/")[0]} & folders
            ]:
                del counts[name]
        _progress_journal(lake).add(processed)


def backfill_arrivals(lake: Lake) -> DataFrame:
    """Rebuild the silver partitions that have new bronze messages since the last run.

    Returns one row per rebuilt partition with `rows_before`, `rows_after` and `vehicles_added`.
    The result is lazy, so evaluate it before silver changes again.

    Ingestion is append-only, so progress is tracked as the processed row count per partition.
    Unlike a timestamp watermark, this also detects out-of-order loads and needs no column scan.
    Progress is committed last, so an interrupted run can safely be retried.
    """
    lake.silver.recover()
    journal = _progress_journal(lake)
    processed = journal.latest() or {"rows": {}, "identified": {}}
    counts = {"rows": _collect_partition_counts(lake.bronze.read())}
    changed_partitions = _find_changed_partitions(counts["rows"], processed["rows"])
    counts["identified"] = _collect_partition_counts(
        filter_has_vin(lake.bronze.read(changed_partitions))
    )
    stale_partitions = _find_changed_partitions(
        counts["identified"], processed["identified"]
    )

    def count_rows_per_vehicle(count_col: str) -> DataFrame:
        return (
            lake.silver.read(stale_partitions)
            .groupBy(*PARTITION_COLUMNS, "vin")
            .agg(F.count("*").alias(count_col))
        )

    before_df = materialize(count_rows_per_vehicle("before"), "silver-before")
    if stale_partitions:
        rebuild_scopes(lake, stale_partitions)
    if changed_partitions:
        journal.add(
            {
                metric: _merge_processed_counts(processed[metric], counts[metric])
                for metric in counts
            }
        )
    log.info("rebuilt %d silver partitions for new arrivals", len(stale_partitions))
    return (
        before_df.unionByName(count_rows_per_vehicle("after"), allowMissingColumns=True)
        .groupBy(*PARTITION_COLUMNS, "vin")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .fillna(0, ["before", "after"])
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            count_if(col("before") == 0).alias("vehicles_added"),
        )
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate `scope_date` and `scope_hour`; return `request_id`, `status`, `date` and `hour`."""
    raw_date = col("scope_date")
    hour = col("scope_hour")
    date = when(
        raw_date.rlike(rf"\A(?!0000){DATE_FORMAT}\z"), raw_date.try_cast("date")
    )
    status = (
        when(raw_date.isNull() & hour.isNotNull(), "hour_without_date")
        .when(raw_date.isNotNull() & date.isNull(), "bad_date")
        .when(~hour.between(0, 23), "bad_hour")
        .otherwise("ok")
    )
    return requests_df.select(
        "request_id", status.alias("status"), date.alias("date"), hour.alias("hour")
    )


def backfill_requests(lake: Lake, requests_df: DataFrame) -> DataFrame:
    """Rebuild silver for all valid requests in a single write, even if their scopes overlap.

    Returns each request with its `status` and, if valid, its bronze and silver row counts.
    """
    validated_df = validate_requests(requests_df)
    is_valid = col("status") == "ok"
    scopes = [
        Scope(*row)
        for row in validated_df.where(is_valid)
        .select(*PARTITION_COLUMNS)
        .distinct()
        .collect()
    ]
    if scopes:
        rebuild_scopes(lake, scopes)

    layers = {"bronze_rows": lake.bronze, "silver_rows": lake.silver}
    count_dfs = [
        count_rows_per_partition(layer.read(scopes), name)
        for name, layer in layers.items()
    ]
    # Each rollup subtotal maps to a scope. Messages with a null date count only in the grand total.
    totals_df = (
        combine_partition_counts(*count_dfs)
        .rollup(*PARTITION_COLUMNS)
        .agg(
            grouping("date").alias("all_dates"),
            *[F.sum(name).alias(name) for name in layers],
        )
        .where(col("date").isNotNull() | (col("all_dates") == 1))
    )
    return null_safe_join(validated_df, totals_df, PARTITION_COLUMNS, "left").select(
        "request_id",
        "status",
        *[when(is_valid, coalesce(name, lit(0))).alias(name) for name in layers],
    )

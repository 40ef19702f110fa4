"""Permanently erase vehicles from a lake's layers, quarantine tables and reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, monotonically_increasing_id

from fleetlake.plans.backfill import reset_progress
from fleetlake.plans.lake import Lake
from fleetlake.plans.policies import select_erased, record_erasure, exclude_erased
from fleetlake.plans.silver import quarantine_faults
from fleetlake.sources import files
from fleetlake.sources.layer import Layer, rebalance_partitions
from fleetlake.sources.parquet import fits_broadcast, store_table
from fleetlake.sources.reports import sort_for_report, read_report_as_text, write_report
from fleetlake.sources.scope import Scope, collect_partitions
from fleetlake.sources.scratch import temporary_tables

log = logging.getLogger(__name__)


def erase_vehicles(lake: Lake, vehicles_df: DataFrame) -> None:
    """Delete all rows whose `vin` is in `vehicles_df`, ignoring ASCII case and surrounding spaces.

    Covers all message layers, expired states, quarantined messages and CSV reports. Only
    partitions and reports with matching rows are rewritten. The erasure is recorded first, so that
    later loads honour it and a restart completes it.

    Logged or quarantined responses, and the tables and state of incremental and streaming reports
    and alerts, are not rewritten. Let those expire, or rebuild them.
    """
    record_erasure(lake, vehicles_df)
    reset_progress(lake, _erase_from_layer(lake, lake.bronze))
    auxiliary_layers = (
        lake.archive,
        lake.first_deliveries,
        lake.silver_distinct,
        lake.held_out,
    )
    for layer in (lake.silver, lake.expired_states, *auxiliary_layers):
        _erase_from_layer(lake, layer)
    if files.exists(lake.spark, lake.folder("quarantine", "cleaning")):
        quarantine_faults(lake)
    for path in _list_table_paths(lake, "quarantine/hostile"):
        _erase_from_table(lake, path)
    for path in _list_table_paths(lake, "gold") + _list_table_paths(lake, "reports"):
        _erase_from_report(lake, path)


def _list_table_paths(lake: Lake, parent: str) -> list[str]:
    names = {
        f"{parent}/{name}" for name in files.list_names(lake.spark, lake.folder(parent))
    }
    names.update(name for name in lake.locations if name.startswith(f"{parent}/"))
    paths = map(lake.folder, sorted(names))
    return [path for path in paths if files.glob_paths(lake.spark, path, "part-*")]


def _erase_from_layer(lake: Lake, layer: Layer) -> list[Scope]:
    layer.recover()
    if not layer.exists:
        return []
    with temporary_tables() as stage:
        df = layer.read()
        # Hashing is expensive, so hash each distinct vin value rather than every message.
        distinct_vins_df = stage(df.select("vin").distinct(), "vins")
        erased_vins_df = stage(select_erased(lake, distinct_vins_df), "erased-vins")
        partitions = collect_partitions(df.join(erased_vins_df, "vin", "semi"))
        if partitions:
            full_schema_layer = layer.with_stored_columns(partitions)
            retained_df = full_schema_layer.read(partitions).join(
                erased_vins_df, "vin", "anti"
            )
            # A broadcast join preserves partitioning, so rebalance only after a shuffle join.
            full_schema_layer.rewrite(
                partitions,
                (
                    retained_df
                    if fits_broadcast(erased_vins_df)
                    else rebalance_partitions(retained_df)
                ),
            )
            log.info(
                "erased vehicles from %d partitions of %s", len(partitions), layer.path
            )
    return partitions


def _erase_from_table(lake: Lake, path: str) -> None:
    df = lake.spark.read.parquet(path)
    if not select_erased(lake, df).isEmpty():
        with temporary_tables() as stage:
            store_table(stage(exclude_erased(lake, df), "kept-rows"), path)


def _erase_from_report(lake: Lake, path: str) -> None:
    df = read_report_as_text(lake.spark, path)
    if "vin" in df.columns and not select_erased(lake, df).isEmpty():
        order_cols = {
            "_file": input_file_name(),
            "_line": monotonically_increasing_id(),
        }
        retained_df = sort_for_report(
            exclude_erased(lake, df.withColumns(order_cols)), list(order_cols)
        )
        write_report(retained_df.drop(*order_cols), path)

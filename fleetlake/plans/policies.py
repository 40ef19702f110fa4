"""Permanent exclusion policies for erased vehicles and purged rows.

Both are stored in the lake's `policies` folder and applied by every job that loads a layer.
"""

import operator
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, unhex

from fleetlake.functions.text import ascii_upper, trim_spaces
from fleetlake.operators.cleaning import filter_has_vin
from fleetlake.operators.injection import InjectionScan
from fleetlake.plans.lake import Lake
from fleetlake.sources import files


def _purge_journal(lake: Lake) -> files.Journal:
    return files.Journal(lake.spark, lake.folder("policies", "purges"))


def record_purge(lake: Lake, scan: InjectionScan) -> None:
    """Record a purge policy that excludes rows matching `scan` from future silver loads."""
    existing_entries = _purge_journal(lake).latest() or []
    entry = asdict(scan) | {
        "columns": list(scan.columns),
        "patterns": list(scan.patterns),
    }
    if entry not in existing_entries:
        _purge_journal(lake).add([*existing_entries, entry])


def get_purge_condition(lake: Lake) -> Column | None:
    """Return a predicate for silver rows matching any recorded purge, or None if there are none."""
    scans = [InjectionScan(**entry) for entry in _purge_journal(lake).latest() or []]
    return (
        reduce(operator.or_, [scan.is_hostile() for scan in scans]) if scans else None
    )


def _hash_vin() -> Column:
    """Hash the trimmed, ASCII-uppercased vin with SHA-256 to avoid storing it in plaintext."""
    return unhex(sha2(ascii_upper(trim_spaces(col("vin"))), 256))


def record_erasure(lake: Lake, vehicles_df: DataFrame) -> None:
    """Record each `vin` for exclusion from future loads of any layer. Blank vins are ignored."""
    vin_hashes_df = (
        filter_has_vin(vehicles_df).select(_hash_vin().alias("_erased")).distinct()
    )
    vin_hashes_df.write.mode("append").parquet(lake.folder("policies", "erased"))


def _join_erased(lake: Lake, df: DataFrame, how: str) -> DataFrame:
    erased_df = lake.spark.read.schema("_erased binary").parquet(
        lake.folder("policies", "erased")
    )
    return df.join(erased_df, _hash_vin() == col("_erased"), how)


def select_erased(lake: Lake, df: DataFrame) -> DataFrame:
    """Return the rows of erased vehicles. Requires at least one recorded erasure."""
    return _join_erased(lake, df, "semi")


def exclude_erased(lake: Lake, df: DataFrame) -> DataFrame:
    """Filter out the rows of erased vehicles. Rows without a vin are retained."""
    has_erasures = files.exists(lake.spark, lake.folder("policies", "erased"))
    return _join_erased(lake, df, "anti") if has_erasures else df


def apply_policies(lake: Lake, cleaned_df: DataFrame) -> DataFrame:
    """Filter out cleaned rows that a purge or erasure policy excludes from silver."""
    purge_condition = get_purge_condition(lake)
    return exclude_erased(
        lake,
        cleaned_df if purge_condition is None else cleaned_df.where(~purge_condition),
    )

"""Tables updated incrementally by merging new deliveries, without rescanning history.

Every merge keeps the maximum of the existing and incoming values, so merges are idempotent and
independent of batch order.
"""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_date

from fleetlake.functions.clock import received_date, is_received_on, utc_date
from fleetlake.operators.cleaning import clean, with_partition_columns
from fleetlake.operators.duplicates import get_latest_versions, to_reading_versions
from fleetlake.operators.fastest import (
    get_fastest_per_hour,
    diff_rankings,
    merge_fastest,
)
from fleetlake.operators.state import merge_summaries, build_partial_summaries
from fleetlake.plans.gold import TOP_FASTEST_REPORT, publish_top_fastest
from fleetlake.plans.lake import Lake
from fleetlake.plans.policies import apply_policies, exclude_erased
from fleetlake.schemas import DELIVERY_SCHEMA, TOP_FASTEST_SCHEMA
from fleetlake.sources.literal import create_empty_table
from fleetlake.sources.scratch import materialize
from fleetlake.sources.versioned import VersionedTable


def list_received_dates(deliveries_df: DataFrame) -> list[dt.date]:
    """Return the distinct UTC dates on which messages were received, in ascending order."""
    return sorted(
        date for (date,) in deliveries_df.select(received_date()).distinct().collect()
    )


@dataclass(frozen=True)
class MergedTable:
    """A versioned table and the transformation that turns a batch of deliveries into updates."""

    stored: VersionedTable
    prepare: Callable[[DataFrame], DataFrame]

    def merge(self, deliveries_df: DataFrame, position: str | None = None) -> None:
        """Merge one batch. Readers and restarts see the previous version until it commits."""
        self._create(deliveries_df)
        self.stored.merge(self.prepare(deliveries_df), position)

    def catch_up(self, deliveries_df: DataFrame) -> list[dt.date]:
        """Merge each received date in order, resuming from the checkpoint, and return the dates.

        The last committed date is reprocessed, as more messages may since have arrived for it.
        """
        self._create(deliveries_df)
        checkpoint_date = self.stored.position
        if checkpoint_date:
            deliveries_df = deliveries_df.where(
                col("received_at") >= lit(f"{checkpoint_date} 00:00:00Z")
            )
        dates = list_received_dates(deliveries_df)
        for date in dates:
            self.merge(deliveries_df.where(is_received_on(date)), date.isoformat())
        return dates

    def _create(self, deliveries_df: DataFrame) -> None:
        if not self.stored.exists:
            self.stored.create(
                self.prepare(
                    create_empty_table(deliveries_df.sparkSession, DELIVERY_SCHEMA)
                ).schema
            )


def last_state_table(lake: Lake) -> MergedTable:
    """Return the per-vehicle summary table that `plain_states` turns into the last-state report."""
    table = VersionedTable(
        lake.spark,
        lake.folder("tables", "last_state"),
        combine=lambda old_df, new_df: merge_summaries(old_df.unionByName(new_df)),
    )
    return MergedTable(
        table,
        lambda batch_df: build_partial_summaries(
            clean(with_partition_columns(batch_df))
        ),
    )


def readings_table(lake: Lake) -> MergedTable:
    """Return the table holding the latest version of each reading.

    It is as large as silver, so it is segmented by day, and a segment is rewritten only once its
    late-arriving data reaches half its size.
    """
    table = VersionedTable(
        lake.spark,
        lake.folder("tables", "readings"),
        combine=lambda old_df, new_df: get_latest_versions(old_df.unionByName(new_df)),
        segment=unix_date(utc_date(col("timestamp"))),
        slack=0.5,
    )
    return MergedTable(
        table, lambda batch_df: get_latest_versions(to_reading_versions(batch_df))
    )


def update_top_fastest(
    lake: Lake, deliveries_df: DataFrame, strict: bool = True
) -> DataFrame:
    """Incrementally update the fastest-vehicles report using only new deliveries.

    Returns a per-entry diff of the old and new reports. The ranking is stored in a versioned
    table, seeded from the existing report if there is one. The report is only an export of that
    table, so a failed update loses no data.
    """
    table = VersionedTable(
        lake.spark,
        lake.folder("tables", "top_fastest"),
        combine=lambda old_df, new_df: merge_fastest(
            exclude_erased(lake, old_df), new_df
        ).drop("place"),
    ).create(TOP_FASTEST_SCHEMA)
    fastest_df = get_fastest_per_hour(
        apply_policies(lake, clean(with_partition_columns(deliveries_df)))
    )
    previous_df = table.read()
    if table.position is None:
        previous_df = TOP_FASTEST_REPORT.read(lake)
        fastest_df = fastest_df.unionByName(previous_df)
    table.merge(fastest_df, position="started")
    changes_df = materialize(diff_rankings(previous_df, table.read()), "report-changes")
    publish_top_fastest(lake, table.read(), strict=strict)
    return changes_df

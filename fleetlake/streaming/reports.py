"""Streaming reports, each stored as a versioned table under the lake's `live` directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, unix_date

from fleetlake.functions.clock import parse_hour_label
from fleetlake.operators.cleaning import clean, with_partition_columns
from fleetlake.operators.fastest import TOP_K, merge_fastest, rank_top_k_per_hour
from fleetlake.operators.profiling import count_feed_violations
from fleetlake.operators.state import SUMMARY_COLUMNS, plain_states, summary_columns
from fleetlake.plans.lake import Lake
from fleetlake.schemas import PARTITION_COLUMNS, SILVER_SCHEMA
from fleetlake.sources.literal import create_empty_table
from fleetlake.sources.versioned import CombineFn, VersionedTable
from fleetlake.streaming.runner import StreamJob, start


def get_last_state_table(lake: Lake) -> VersionedTable:
    """Return the `live_last_state` table. It sets `slack` as a batch updates few of its many rows."""
    path = lake.folder("live", "last_state")
    return VersionedTable(
        lake.spark, path, _keep_latest_by("vin"), segment=lit(0), slack=0.5
    )


def live_last_state(
    lake: Lake, deliveries: DataFrame, interval: str | None = None
) -> StreamJob:
    """Maintain each vehicle's last known state and message count, regardless of arrival order."""
    summaries_df = (
        clean(with_partition_columns(deliveries))
        .select("vin", *summary_columns())
        .groupBy("vin")
        .agg(
            *[F.max(name).alias(name) for name in SUMMARY_COLUMNS],
            count("*").alias("messages")
        )
    )
    return _upsert_aggregate(
        lake,
        "last_state",
        plain_states(summaries_df),
        get_last_state_table(lake),
        interval,
    )


def live_feed_quality(
    lake: Lake, deliveries: DataFrame, interval: str | None = None
) -> StreamJob:
    """Maintain counts of messages with data quality violations per hour received."""
    combine = _keep_latest_by("received_date", "received_hour")
    table = VersionedTable(lake.spark, lake.folder("live", "feed_quality"), combine)
    return _upsert_aggregate(
        lake, "feed_quality", count_feed_violations(deliveries), table, interval
    )


def live_top_fastest(
    lake: Lake, deliveries: DataFrame, k: int = TOP_K, interval: str | None = None
) -> StreamJob:
    """Maintain the `k` fastest vehicles per hour, including late data but not rows with a null date.

    The output table is the only state. A batch rewrites only the dates it touches.
    """
    table = VersionedTable(
        lake.spark,
        lake.folder("live", "top_fastest"),
        combine=lambda existing_df, updates_df: merge_fastest(
            existing_df, updates_df, k
        ),
        segment=unix_date(parse_hour_label(col("date_hour"))["date"]),
    ).create(rank_top_k_per_hour(create_empty_table(lake.spark, SILVER_SCHEMA)).schema)
    dated_df = clean(with_partition_columns(deliveries)).dropna(subset="date")
    writer = dated_df.select(
        "vin", "velocity", *PARTITION_COLUMNS
    ).writeStream.foreachBatch(
        lambda batch_df, _batch_id: table.merge(rank_top_k_per_hour(batch_df, k))
    )
    return StreamJob([start(lake, "top_fastest", writer, interval)], table.read)


def _keep_latest_by(*keys: str) -> CombineFn:
    """Return a combine function that keeps the latest row per key, by highest `messages` count."""

    def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*existing_df.drop(*keys).columns), "messages").alias(
            "row"
        )
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*keys)
            .agg(latest_row)
            .select(*keys, "row.*")
        )

    return combine


def _upsert_aggregate(
    lake: Lake,
    name: str,
    aggregate_df: DataFrame,
    table: VersionedTable,
    interval: str | None,
) -> StreamJob:
    """Upsert the updated rows of a streaming aggregation into a table on each batch."""
    table.create(aggregate_df.schema)
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _batch_id: table.merge(updates_df)
    )
    return StreamJob([start(lake, name, writer, interval)], table.read)

"""Streaming alerts on incoming messages, stored under the lake's `alerts` folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from fleetlake.functions.clock import utc_date
from fleetlake.operators import incidents
from fleetlake.operators.cleaning import filter_has_vin, filter_has_timestamp
from fleetlake.operators.ingest import extract_messages
from fleetlake.operators.injection import STANDARD_SCAN, InjectionScan
from fleetlake.operators.thresholds import compute_velocity_thresholds
from fleetlake.plans.lake import Lake
from fleetlake.schemas import select_message_fields
from fleetlake.sources.literal import create_empty_table
from fleetlake.sources.scratch import materialize, temporary_tables
from fleetlake.sources.versioned import CombineFn, VersionedTable
from fleetlake.streaming.ledger import EventStore
from fleetlake.streaming.runner import StreamJob, parquet_sink, start


def injection_alerts(
    lake: Lake,
    deliveries: DataFrame,
    scan: InjectionScan = STANDARD_SCAN,
    interval: str | None = None,
) -> StreamJob:
    """Append an alert for each message and column flagged by the injection scan."""
    alerts_df = scan.hits(deliveries).select(
        "vin", "timestamp", "received_at", "violating_column", "violating_value"
    )
    return _start_stateless_alerts(lake, "injections", alerts_df, interval)


def velocity_alerts(
    lake: Lake, responses: DataFrame, history: DataFrame, interval: str | None = None
) -> StreamJob:
    """Append an alert for each incoming message whose velocity exceeds the historical threshold.

    The silver `history` is aggregated once at startup and is not refreshed while the job runs.
    """
    threshold = lit(compute_velocity_thresholds(history).first().threshold).cast(
        "double"
    )
    max_velocity_df = history.groupBy("vin").agg(
        F.max("velocity").alias("earlier_top_velocity")
    )
    messages_df = extract_messages(
        responses, select_message_fields("vin", "timestamp", "velocity")
    )
    alerts_df = (
        filter_has_vin(messages_df)
        .where(col("velocity") > threshold)
        .join(materialize(max_velocity_df, "velocity-records"), "vin", "left")
        .select(
            "response_id",
            "element_no",
            "vin",
            "timestamp",
            "velocity",
            threshold.alias("threshold"),
            "earlier_top_velocity",
        )
    )
    return _start_stateless_alerts(lake, "velocities", alerts_df, interval)


def flood_alerts(
    lake: Lake,
    deliveries: DataFrame,
    limit: int = incidents.FLOOD_LIMIT,
    interval: str | None = None,
) -> StreamJob:
    """Maintain a table of ten-minute windows in which a vehicle sent more than `limit` messages."""

    # Counts only increase, so the maximum is correct even if a batch saw only part of a window.
    def merge_max_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        windows = existing_df.unionByName(new_df).groupBy("vin", "window_start_ms")
        return windows.agg(
            F.max("messages").alias("messages"), F.max("instants").alias("instants")
        )

    return _start_correlated_alerts(
        lake,
        "floods",
        filter_has_timestamp(filter_has_vin(deliveries)).select("vin", "timestamp"),
        collapse=incidents.message_instants,
        reach_ms=incidents.FLOOD_STEP_MS,
        find=lambda instants_df: incidents.detect_message_floods(instants_df, limit),
        alert_time="window_start_ms",
        combine=merge_max_counts,
        interval=interval,
    )


def unlock_alerts(
    lake: Lake, deliveries: DataFrame, interval: str | None = None
) -> StreamJob:
    """Maintain a table of attacks and subsequent door unlocks, regardless of arrival order."""
    return _start_correlated_alerts(
        lake,
        "unlocks",
        incidents.extract_security_events(deliveries),
        collapse=lambda events_df: events_df.distinct(),
        reach_ms=incidents.UNLOCK_WINDOW_MS,
        find=incidents.unlocks_after_attacks,
        alert_time="attack_ms",
        combine=lambda existing_df, new_df: existing_df.unionByName(new_df).distinct(),
        interval=interval,
    )


def silence_alerts(
    lake: Lake,
    deliveries: DataFrame,
    silence_ms: int = incidents.INACTIVITY_GAP_MS,
    interval: str | None = None,
) -> StreamJob:
    """Alert on vehicle inactivity gaps longer than `silence_ms`. Ongoing gaps have no end time.

    The table stores each vehicle's activity spans, so an out-of-order delivery can shorten, split
    or retract an alert. Each micro-batch appends only its own spans, which are merged with the
    existing ones during compaction. Inactivity gaps are derived at read time.
    """

    def merge_spans(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return incidents.merge_activity_spans(
            existing_df.unionByName(new_df), silence_ms
        )

    arrivals_df = deliveries.select("vin", "received_at")
    path = lake.folder("alerts", "silences")
    table = VersionedTable(lake.spark, path, merge_spans, segment=lit(0), slack=0.5)
    table.create(
        incidents.build_activity_spans(
            create_empty_table(lake.spark, arrivals_df.schema)
        ).schema
    )

    def read_alerts() -> DataFrame:
        return incidents.find_inactivity_gaps(table.read(), silence_ms)

    writer = arrivals_df.writeStream.foreachBatch(
        lambda batch_df, _batch_id: table.merge(
            incidents.build_activity_spans(batch_df, silence_ms)
        )
    )
    return StreamJob([start(lake, "silences", writer, interval)], read_alerts)


def _start_stateless_alerts(
    lake: Lake, name: str, alerts_df: DataFrame, interval: str | None
) -> StreamJob:
    """Start a stateless query that appends alerts to a Parquet sink."""
    path = lake.folder("alerts", name)
    query = start(lake, name, parquet_sink(alerts_df, path), interval)
    return StreamJob(
        [query], lambda: lake.spark.read.schema(alerts_df.schema).parquet(path)
    )


def _start_correlated_alerts(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    *,
    collapse: Callable[[DataFrame], DataFrame],
    reach_ms: int,
    find: Callable[[DataFrame], DataFrame],
    alert_time: str,
    combine: CombineFn,
    interval: str | None,
) -> StreamJob:
    """Start a query that runs `find` on each micro-batch plus stored events within `reach_ms`."""
    event_store = EventStore(lake.folder("ledgers", name), reach_ms)
    alert_day = unix_date(utc_date(col(alert_time)))
    table = VersionedTable(
        lake.spark, lake.folder("alerts", name), combine, segment=alert_day, slack=0.5
    )
    table.create(
        find(collapse(create_empty_table(lake.spark, stream_df.schema))).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables() as stage:
            table.merge(
                find(
                    event_store.add_and_recall(
                        stage(collapse(batch_df), "events"), batch_id
                    )
                )
            )

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return StreamJob([start(lake, name, writer, interval)], table.read)

"""Persistent event store for correlating streaming events, however late they arrive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, try_multiply

from fleetlake.functions.clock import floor_div, utc_date, utc_hour
from fleetlake.plans.compaction import compact
from fleetlake.sources.layer import Layer, rebalance_partitions
from fleetlake.sources.scope import collect_partitions

# Number of batches between compactions of the event store's small files.
BATCHES_PER_COMPACTION = 100


@dataclass(frozen=True)
class EventStore:
    """Events with a `vin` and a `timestamp`, stored in a layer partitioned by hour.

    Two events are correlated only if they share a VIN and are at most `reach_ms` apart, so a late
    event only requires reading the one or two hourly partitions around it.
    """

    path: str
    reach_ms: int

    def add_and_recall(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's events and return them with their vehicles' events within `reach_ms`.

        Matching is by time bucket, so the result may include some events beyond that range.
        """
        time_bucket = floor_div(col("timestamp"), self.reach_ms)
        partitioned_df = events_df.withColumns(self._partition(time_bucket))
        layer = Layer(events_df.sparkSession, self.path, partitioned_df.schema)
        layer.append_once(rebalance_partitions(partitioned_df), "ledger", batch_id)
        if batch_id == 0:
            return events_df
        if batch_id % BATCHES_PER_COMPACTION == 0:
            compact(layer)
        join_keys_df = events_df.select(
            "vin", explode(sequence(time_bucket - 1, time_bucket + 1)).alias("slot")
        )
        partitions = collect_partitions(
            join_keys_df.withColumns(self._partition(col("slot")))
        )
        matched_df = (
            layer.read(partitions)
            .withColumn("slot", time_bucket)
            .join(join_keys_df, ["vin", "slot"], "semi")
        )
        return matched_df.select(*events_df.columns)

    def _partition(self, time_bucket: Column) -> dict[str, Column]:
        """Return the partition columns for a bucket's start time, or nulls if it is out of range."""
        start_ms = try_multiply(time_bucket, lit(self.reach_ms))
        return {"date": utc_date(start_ms), "hour": utc_hour(start_ms)}

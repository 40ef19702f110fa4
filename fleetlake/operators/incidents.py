"""Incident detection: message floods, inactivity gaps and door unlocks after an attack."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    pmod,
    try_multiply,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from fleetlake.functions.clock import DAY_MS, MINUTE_MS, floor_div
from fleetlake.functions.text import has_text
from fleetlake.operators.cleaning import filter_has_vin, filter_has_timestamp
from fleetlake.operators.injection import VEHICLE_ATTACK_SCAN, InjectionScan

# A flood is more than this many messages in a sliding window two steps long.
FLOOD_LIMIT = 20
FLOOD_STEP_MS = 5 * MINUTE_MS

# An unlock is suspicious for this long after an attack.
UNLOCK_WINDOW_MS = 30 * MINUTE_MS

# A vehicle is inactive once no message has been received from it for longer than this.
INACTIVITY_GAP_MS = DAY_MS


def message_instants(messages: DataFrame) -> DataFrame:
    """Count `messages` per vehicle and timestamp."""
    return messages.groupBy("vin", "timestamp").agg(count("*").alias("messages"))


def detect_message_floods(
    message_counts: DataFrame, limit: int = FLOOD_LIMIT, step_ms: int = FLOOD_STEP_MS
) -> DataFrame:
    """Return the sliding windows in which a vehicle sent more than `limit` messages.

    Windows last `2 * step_ms` and slide by `step_ms`. The input may repeat a VIN and timestamp.
    """
    step_counts = (
        message_counts.groupBy(
            "vin", floor_div(col("timestamp"), step_ms).alias("step")
        )
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("timestamp").alias("instants"),
        )
        .withColumn("first_step", explode(array(col("step") - 1, "step")))
    )
    return (
        step_counts.groupBy(
            "vin", try_multiply("first_step", lit(step_ms)).alias("window_start_ms")
        )
        .agg(F.sum("messages").alias("messages"), F.sum("instants").alias("instants"))
        .where(col("messages") > limit)
    )


def extract_security_events(
    messages: DataFrame, scan: InjectionScan = VEHICLE_ATTACK_SCAN
) -> DataFrame:
    """Return messages with a VIN and timestamp that are flagged as `attack`, `unlock` or both."""
    is_attack = scan.is_hostile().alias("attack")
    is_unlock = col("frontLeftDoorState").eqNullSafe("UNLOCKED").alias("unlock")
    events = filter_has_timestamp(filter_has_vin(messages)).select(
        "vin", "timestamp", is_attack, is_unlock
    )
    return events.where(col("unlock") | col("attack"))


def unlocks_after_attacks(
    events: DataFrame, reach_ms: int = UNLOCK_WINDOW_MS
) -> DataFrame:
    """Pair each distinct attack with the same vehicle's distinct unlocks in the next `reach_ms`.

    The range join is bucketed by time, so an attack is compared with unlocks in only two buckets.
    To handle skew, attacks are salted and each unlock is replicated only for the salts in its
    bucket. This spreads a hot key over many tasks without inflating low-volume keys.
    """
    time_bucket = floor_div(col("timestamp"), reach_ms)
    join_keys = ["vin", "slot", "salt"]
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def bucket_events(event_type: str, bucket: Column) -> DataFrame:
        distinct_events = events.where(event_type).select("vin", "timestamp").distinct()
        return distinct_events.select(
            "vin", col("timestamp").alias(f"{event_type}_ms"), bucket.alias("slot")
        )

    salt = pmod(xxhash64("attack_ms"), lit(num_partitions))
    attacks = bucket_events(
        "attack", explode(array(time_bucket, time_bucket + 1))
    ).withColumn("salt", salt)
    unlocks = bucket_events("unlock", time_bucket).join(
        attacks.select(*join_keys).distinct(), ["vin", "slot"]
    )
    pairs = attacks.repartition(num_partitions, *join_keys).join(
        unlocks.repartition(num_partitions, *join_keys), join_keys
    )
    in_window = try_subtract("unlock_ms", "attack_ms").between(1, reach_ms)
    return pairs.where(in_window).drop("slot", "salt")


def build_activity_spans(
    deliveries: DataFrame, max_gap_ms: int = INACTIVITY_GAP_MS
) -> DataFrame:
    """Aggregate each vehicle's messages into spans from `first_heard` to `last_heard`.

    Spans are too short to contain an inactivity gap. Messages without a VIN still advance the
    latest observed time, so they are grouped under a null VIN.
    """
    vin = when(has_text(col("vin")), col("vin"))
    time_bucket = floor_div(unix_millis("received_at"), max_gap_ms)
    span_bounds = F.min("received_at").alias("first_heard"), F.max("received_at").alias(
        "last_heard"
    )
    return (
        deliveries.groupBy(vin.alias("vin"), time_bucket.alias("slot"))
        .agg(*span_bounds)
        .drop("slot")
    )


def _exceeds_inactivity_gap(start: Column, end: Column, max_gap_ms: int) -> Column:
    return unix_micros(end) - unix_micros(start) > max_gap_ms * 1000


def merge_activity_spans(
    spans: DataFrame, max_gap_ms: int = INACTIVITY_GAP_MS
) -> DataFrame:
    """Merge each vehicle's spans that are at most `max_gap_ms` apart.

    The result can be merged incrementally with additional spans.
    """
    start = col("first_heard")
    end = col("last_heard")
    window = Window.partitionBy("vin").orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", _exceeds_inactivity_gap(previous_max_end, start, max_gap_ms)
        )
        .withColumn("span_no", count_if("opens").over(window))
        .groupBy("vin", "span_no")
        .agg(F.min(start).alias("first_heard"), F.max(end).alias("last_heard"))
        .drop("span_no")
    )


def find_inactivity_gaps(
    spans: DataFrame, max_gap_ms: int = INACTIVITY_GAP_MS
) -> DataFrame:
    """Return each inactivity gap as `vin`, `silent_from` and `silent_until` (null if ongoing)."""
    next_start = lead("first_heard").over(
        Window.partitionBy("vin").orderBy("first_heard")
    )
    gap_end = coalesce("silent_until", spans.agg(F.max("last_heard")).scalar())
    return (
        merge_activity_spans(spans.dropna(subset="vin"), max_gap_ms)
        .select(
            "vin",
            col("last_heard").alias("silent_from"),
            next_start.alias("silent_until"),
        )
        .where(_exceeds_inactivity_gap(col("silent_from"), gap_end, max_gap_ms))
    )

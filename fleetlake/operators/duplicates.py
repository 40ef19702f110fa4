"""Message deduplication. Messages have no ID, so duplicates are matched on all raw fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, xxhash64

from fleetlake.operators.cleaning import (
    SILVER_COLUMN_MAPPING,
    filter_has_vin,
    filter_has_timestamp,
)
from fleetlake.operators.joins import null_safe_join
from fleetlake.schemas import MESSAGE_FIELDS, PARTITION_COLUMNS

VERSION_KEY = ("vin", "timestamp")

# Fields of a reading version, in the order they are compared to select the latest.
VERSION_FIELDS = ("received_at", "velocity", "front_left_door_state", "wipers_state")


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Return one row per distinct message, with its `first_received_at` and number of `copies`."""
    return deliveries.groupBy(*MESSAGE_FIELDS).agg(
        F.min("received_at").alias("first_received_at"), count("*").alias("copies")
    )


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate messages, taking any extra columns from the earliest delivery."""
    key_columns = [
        name
        for name in deliveries.columns
        if name in (*MESSAGE_FIELDS, *PARTITION_COLUMNS)
    ]
    extra_columns = [name for name in deliveries.columns if name not in key_columns]
    return deliveries.groupBy(*key_columns).agg(
        *[min_by(name, "received_at").alias(name) for name in extra_columns]
    )


def find_new_messages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming messages that are not already in `existing`.

    Existing rows are prefiltered with a semi join on the incoming row hashes. The hashes are small
    enough for Spark to broadcast for most batches, which avoids shuffling the history. The final
    anti join compares the actual fields.
    """
    row_hash = xxhash64(*MESSAGE_FIELDS)
    incoming_hashes = incoming.select(row_hash.alias("_fingerprint"))
    hash_matches = existing.join(
        incoming_hashes, row_hash == col("_fingerprint"), "semi"
    )
    candidates = hash_matches.select(*MESSAGE_FIELDS).distinct()
    return null_safe_join(incoming, candidates, MESSAGE_FIELDS, "anti")


def to_reading_versions(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to reading versions keyed by `vin` and `timestamp`."""
    readings = filter_has_timestamp(filter_has_vin(deliveries))
    return readings.withColumnsRenamed(SILVER_COLUMN_MAPPING).select(
        *VERSION_KEY, *VERSION_FIELDS
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each reading's last received version in full, regardless of row order or duplicates."""
    latest = F.max(struct(*VERSION_FIELDS)).alias("newest")
    return versions.groupBy(*VERSION_KEY).agg(latest).select(*VERSION_KEY, "newest.*")

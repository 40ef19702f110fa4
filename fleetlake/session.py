"""Default Spark settings for fleetlake jobs.

Values set by the cluster or the caller take precedence.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied to every table the library writes, including in caller-provided sessions.
JOB_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Free disk space by removing shuffle files once the write completes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# For tasks that sort or hash their entire input, which needs ten times the file size in memory.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

PARTITIONED_WRITE_SETTINGS = JOB_SETTINGS | {
    **SMALL_SPLIT_SETTINGS,
    # Keep the last value when a JSON object in an undeclared field has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A small batch can span hundreds of partition directories. Opening files then dominates the
    # cost, so prevent AQE from coalescing the batch into a single task based on its size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Unlike the default INT96, this type has min/max statistics, which enables data skipping
    # for filters on `received_at`.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# No external tool reads staging data, so it can use zstd for better compression.
STAGING_WRITE_SETTINGS = PARTITIONED_WRITE_SETTINGS | {
    "spark.sql.parquet.compression.codec": "zstd"
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings for starting a streaming query."""
    settings = PARTITIONED_WRITE_SETTINGS | {
        # State is never evicted, so keep it off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each shuffle partition opens a state store, and 200 are too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("fleetlake").config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    _apply_default_settings(spark, SESSION_SETTINGS)
    return spark

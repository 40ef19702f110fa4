"""Parquet write helpers, with task sizing for both small and very large inputs."""

import math
import secrets
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import Literal

from pyspark.sql import DataFrame

from fleetlake.session import PARTITIONED_WRITE_SETTINGS, preferring

# Spark's minimum input split size.
MIN_TASK_BYTES = 4 * 2**20

# Maximum shuffle bytes per write task. Skewed partitions are split into files of about 100 MB.
MAX_WRITE_TASK_BYTES = 256 * 2**20

# On-disk bytes per task for operations that buffer rows in memory, where they are much larger.
IN_MEMORY_TASK_BYTES = 8 * 2**20

# Cap on the estimated task count, unless `spark.sql.shuffle.partitions` is higher.
MAX_TASK_COUNT = 20_000

# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for `df` without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int | None:
    """Return the total size of the source tables of `df`, or None if any size is unknown.

    Unlike `estimate_size_bytes`, this does not multiply the sizes of the two sides of a join.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return None if _UNKNOWN_BYTES in sizes else sum(sizes)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to sort or hash `df`, based on its input size.

    By default, Spark targets one task per core by compressed size, ignoring the in-memory size.
    """
    spark = df.sparkSession
    input_bytes = scanned_bytes(df)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_tasks = (
        shuffle_partitions
        if input_bytes is None
        else math.ceil(input_bytes / IN_MEMORY_TASK_BYTES)
    )
    max_tasks = max(shuffle_partitions, MAX_TASK_COUNT)
    return max(min(target_tasks, max_tasks), spark.sparkContext.defaultParallelism)


def use_small_tasks(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily set scan and shuffle parallelism to about `estimate_task_count(df)` tasks.

    Unlike a repartition, this preserves partial aggregation before the shuffle.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(df)
    shuffle_partitions = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            shuffle_partitions
        ),
    }
    return preferring(spark, settings)


def _bytes_per_core(df: DataFrame) -> int:
    return estimate_size_bytes(df) // df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` ahead of expensive work if the input is too small to use all cores."""
    if _bytes_per_core(df) >= MIN_TASK_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: Literal["append", "replace", "overwrite"],
) -> None:
    """Write `df` as Parquet partitioned by `partition_by`, without adding a shuffle.

    Mode "append" adds files, "replace" overwrites only the partitions present in `df`, and
    "overwrite" replaces the whole table.
    """
    writer = df.write.partitionBy(*partition_by).mode(
        "append" if mode == "append" else "overwrite"
    )
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if mode == "replace" else "static"
    )
    # With the default attempt ID, the commit would also publish files left by a crashed writer.
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    task_bytes = min(max(_bytes_per_core(df), MIN_TASK_BYTES), MAX_WRITE_TASK_BYTES)
    size_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)}
    with preferring(df.sparkSession, PARTITIONED_WRITE_SETTINGS | size_settings):
        writer.parquet(path)


def store_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return a DataFrame that reads it."""
    if partition_by:
        write_partitioned(
            df.hint("rebalance", partition_by), path, [partition_by], "overwrite"
        )
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

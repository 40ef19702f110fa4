"""Compact the small files produced by repeated appends."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, monotonically_increasing_id, pmod

from fleetlake.operators.joins import null_safe_join
from fleetlake.operators.profiling import (
    count_rows_per_partition,
    combine_partition_counts,
)
from fleetlake.operators.quality import enforce_checks
from fleetlake.schemas import PARTITION_COLUMNS
from fleetlake.sources.layer import Layer
from fleetlake.sources.scope import collect_partitions
from fleetlake.sources.scratch import materialize

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact(layer: Layer, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each partition that has at least twice as many files as its size requires.

    This reduces a small partition to one file without rewriting a large one for a few late rows.
    Returns `files_before` and `files_after` for every partition. An interrupted run neither loses
    nor duplicates rows. Raises `QualityError` if a rewritten partition's row count changes.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    layer.recover()
    sizes_df = layer.file_sizes().withColumn(
        "needed", ceil(col("bytes") / target_bytes)
    )
    sizes_df = materialize(sizes_df, "file-sizes")
    fragmented_df = sizes_df.where(col("files") >= 2 * col("needed")).select(
        *PARTITION_COLUMNS, "needed"
    )
    partitions = collect_partitions(fragmented_df)
    if partitions:
        layer = layer.with_stored_columns(partitions)
        df = layer.read(partitions)
        before_df = materialize(count_rows_per_partition(df, "before"), "row-counts")
        round_robin_bucket = pmod(monotonically_increasing_id(), col("needed"))
        layer.rewrite(
            partitions,
            null_safe_join(df, fragmented_df, PARTITION_COLUMNS),
            round_robin_bucket,
        )
        counts_df = combine_partition_counts(
            before_df, count_rows_per_partition(layer.read(partitions), "after")
        )
        enforce_checks(
            counts_df,
            {"row counts unchanged": col("before") != col("after")},
            "compaction",
        )
    log.info("compacted %d partitions of %s", len(partitions), layer.path)
    return combine_partition_counts(
        sizes_df.select(*PARTITION_COLUMNS, col("files").alias("files_before")),
        layer.file_sizes().select(
            *PARTITION_COLUMNS, col("files").alias("files_after")
        ),
    )

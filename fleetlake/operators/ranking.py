"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetlake.operators.joins import null_safe_join
from fleetlake.sources.scratch import materialize


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with the row number in `place`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a per-group row number as `place`, without shuffling a whole group to one task.

    A global sort range-partitions the rows evenly. A row's number is its position within its group
    and partition plus the group's row count in earlier partitions. `order_by` must leave no ties.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        ),
        "slices",
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(
            *keys,
            "_slice",
            (F.sum("_rows").over(window) - col("_last")).alias("_shift")
        )
    )
    return null_safe_join(sorted_df, offsets_df, [*keys, "_slice"]).select(
        *df.columns, (col("_position") + col("_shift")).alias("place")
    )

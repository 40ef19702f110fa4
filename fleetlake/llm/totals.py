"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from fleetlake.sources.scratch import materialize


def _exclusive_running_sum(
    amount: Column, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - amount


def with_offset(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], amount: Column
) -> DataFrame:
    """Add `offset`, the sum of `amount` over the preceding rows in the same group.

    Range partitioning spreads rows evenly, so large groups are split across tasks. Only one
    subtotal per group and partition is summed across partitions. `df` is read twice, and
    `group_col` must not contain nulls.
    """
    partitioned = df.repartitionByRange(group_col, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized = materialize(partitioned, "slices")
    partition_offsets = (
        materialized.groupBy(group_col, "_slice")
        .agg(F.sum(amount).alias("_total"))
        .select(
            group_col,
            "_slice",
            _exclusive_running_sum(col("_total"), [group_col], ["_slice"]).alias(
                "_base"
            ),
        )
    )
    return (
        materialized.withColumn(
            "_within", _exclusive_running_sum(amount, [group_col, "_slice"], order_by)
        )
        .join(partition_offsets, [group_col, "_slice"])
        .select(*df.columns, (col("_base") + col("_within")).alias("offset"))
    )

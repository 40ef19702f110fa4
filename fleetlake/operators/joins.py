"""Union, join and row expansion helpers for null or skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `key`, allowing Spark to apply skew join optimization.

    Spark splits skewed partitions only if both join sides come directly from a shuffle. An
    aggregate already partitioned by the join key does not, so `agg_df` is shuffled again.
    """
    return df.join(agg_df.hint("rebalance"), key, how)


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = 100_000, number: str | None = None
) -> DataFrame:
    """Repeat each row by the value in `count_col`, restoring duplicates that were aggregated.

    Copies are split into chunks and repartitioned first, so a single task never has to generate
    all copies of a heavily duplicated row. `number` names an optional output column holding each
    copy's 0-based index.
    """
    num_copies = col(count_col)
    offset = col("_done")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.withColumn(
        "_done", explode(sequence(lit(0), num_copies - 1, lit(chunk)))
    )
    copy_indices = sequence(offset, offset + least(num_copies - offset, lit(chunk)) - 1)
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn(number or "_copy", explode(copy_indices))
        .drop(count_col, "_done", "_copy")
    )

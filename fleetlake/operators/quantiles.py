"""Exact quantiles of an integer column, for groups of any size.

Spark's built-in `percentile` holds a group's distinct values in one task's memory. This module
instead counts each value and sums the counts into range buckets. The bucket totals identify
which buckets contain the target ranks, and only those buckets are sorted.
"""

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    shiftright,
    when,
)

from fleetlake.operators.joins import null_safe_join

# Each range bucket (`_band`) holds at most 2 ** BAND_BITS distinct values.
BAND_BITS = 16


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Compute the non-null count (`readings`) and the named quantiles for each group.

    With `interpolate`, quantile q is a double, linearly interpolated at zero-based position
    q * (n - 1). Otherwise it is the smallest value whose cumulative fraction is at least q.
    `weight` names an optional frequency column. Null keys form their own group. Groups with no
    non-null values are omitted, but without `by` the result always has one row.
    """
    if not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError(f"quantiles must lie between 0 and 1: {dict(quantiles)}")
    bucket_keys = [*by, "_band"]
    counts_df = (
        df.where(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg((F.sum(weight) if weight else count("*")).alias("_count"))
        .withColumn("_band", shiftright(value_col, BAND_BITS))
    )
    positions = {
        name: _quantile_position(q, interpolate) for name, q in quantiles.items()
    }

    window = Window.partitionBy(*by).orderBy("_band")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset, size = col("_below"), col("_size")
    in_bucket = [
        (ceil(p) >= offset) & (floor(p) < offset + size) for p in positions.values()
    ]
    buckets_df = (
        counts_df.groupBy(*bucket_keys)
        .agg(F.sum("_count").alias("_size"))
        .withColumns(
            {
                "_below": F.sum(size).over(window) - size,
                "readings": F.sum(size).over(full_window),
            }
        )
        .where(reduce(operator.or_, in_bucket))
    )

    cum_count = offset + F.sum("_count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    ranked_df = null_safe_join(counts_df, buckets_df, bucket_keys).withColumn(
        "_reached", cum_count
    )

    def value_at(rank: Column) -> Column:
        return F.min(when(col("_reached") > rank, col(value_col)))

    def quantile_at(position: Column) -> Column:
        if not interpolate:
            return value_at(position)
        lower = value_at(floor(position)).cast("decimal(20,0)")
        fraction = F.max(position % 1)
        return (lower + fraction * (value_at(ceil(position)) - lower)).cast("double")

    return ranked_df.groupBy(*by).agg(
        coalesce(F.max("readings"), lit(0)).alias("readings"),
        *[quantile_at(position).alias(name) for name, position in positions.items()],
    )


def _quantile_position(quantile: float, interpolate: bool) -> Column:
    """Return a quantile's zero-based position, using decimals to avoid floating-point error."""
    fraction = lit(Decimal(str(quantile)))
    readings = col("readings")
    if interpolate:
        return fraction * (readings - 1)
    return greatest(ceil(fraction * readings) - 1, lit(0))

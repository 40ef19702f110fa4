"""Approximate aggregates from bounded-size sketches, which are stored and merged to avoid rescans."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from fleetlake.functions.clock import hour_of_day, received_date
from fleetlake.operators.cleaning import (
    filter_has_vin,
    filter_moving,
    filter_has_timestamp,
)
from fleetlake.operators.thresholds import FACTOR, QUANTILE
from fleetlake.schemas import PARTITION_COLUMNS

# A KLL sketch of this size takes about 100 KB and has a rank error below 0.001.
KLL_SIZE = 4096

# A HyperLogLog sketch with 2 ** 16 buckets takes 64 KB and has a standard error of 0.4%.
HLL_BUCKET_BITS = 16

# The rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_daily_velocity_sketches(raw_df: DataFrame) -> DataFrame:
    """Build one KLL velocity `sketch` per received date from messages that have a VIN."""
    readings_df = filter_has_vin(raw_df).dropna(subset="velocity")
    return readings_df.groupBy(received_date()).agg(
        kll_sketch_agg_bigint("velocity", KLL_SIZE).alias("sketch")
    )


def estimate_running_thresholds(sketches_df: DataFrame) -> DataFrame:
    """Estimate the velocity threshold as of each day, using only the daily sketches."""
    # An unpartitioned window is safe here because there is only one row per day.
    window = Window.orderBy("received_date")
    merged_df = sketches_df.withColumn(
        "sketch", kll_merge_agg_bigint("sketch", KLL_SIZE).over(window)
    )
    p95 = kll_sketch_get_quantile_bigint("sketch", lit(QUANTILE)).cast("double")
    return merged_df.select(
        "received_date",
        kll_sketch_get_n_bigint("sketch").alias("readings"),
        p95.alias("p95"),
        (p95 * FACTOR).alias("threshold"),
    )


def estimate_velocity_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 velocity of moving vehicles per manufacturer and hour of day."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx(
        "velocity", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        filter_moving(filter_has_timestamp(silver_df))
        .groupBy("manufacturer", hour_of_day(col("timestamp")).alias("hour"))
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .withColumns(
            {q: col("estimates")[i].cast("double") for i, q in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def build_hourly_vehicle_sketches(silver_df: DataFrame) -> DataFrame:
    """Count `messages` and build an HLL `sketch` of VINs per date and hour, skipping null dates."""
    return (
        silver_df.dropna(subset="date")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(xxhash64("vin"), HLL_BUCKET_BITS).alias("sketch"),
        )
    )


def estimate_active_vehicles(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct vehicle counts per hour, per day and overall from the hourly sketches."""
    grain = when(grouping("date") == 1, "all").when(grouping("hour") == 1, "day")
    totals_df = sketches_df.rollup(*PARTITION_COLUMNS).agg(
        grain.otherwise("hour").alias("grain"),
        F.sum("messages").alias("messages"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles"),
    )
    return totals_df.select("grain", *PARTITION_COLUMNS, "messages", "vehicles")


def find_heavy_hitters(
    silver_df: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find vehicles that send at least `min_share` of all messages, in one pass and bounded memory.

    Counts are accurate to within `error` times the total. To avoid false negatives, the result may
    include vehicles with a share as low as `min_share - 2 * error`.
    """
    if not 0 < error < min_share:
        raise ValueError("the error must be positive and below the share")
    k = math.ceil(1 / (min_share - error)) * 2
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    num_counters = max(math.ceil(8 / error), k)
    top_vins = call_function("approx_top_k", col("vin"), lit(k), lit(num_counters))
    summary_df = silver_df.agg(
        top_vins.alias("frequent"), count("*").alias("total_messages")
    )
    return summary_df.select(
        inline("frequent").alias("vin", "estimated_messages"), "total_messages"
    ).where(col("estimated_messages") >= (min_share - error) * col("total_messages"))

"""Velocity outlier detection using a threshold of twice the 95th percentile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import DoubleType, IntegerType, LongType

from fleetlake.operators.joins import null_safe_join
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.schemas import build_schema
from fleetlake.sources.literal import create_small_table
from fleetlake.sources.scratch import materialize

# The outlier threshold is FACTOR times the velocity at QUANTILE.
QUANTILE = 0.95
FACTOR = 2

_CONVERGENCE_SCHEMA = build_schema(
    round_no=IntegerType(),
    vehicles=LongType(),
    readings=LongType(),
    threshold=DoubleType(),
    removed=LongType(),
)


def compute_velocity_thresholds(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute `readings`, the exact `p95` and the `threshold`, globally or per group."""
    quantiles_df = exact_quantiles(df, "velocity", {"p95": QUANTILE}, by, weight)
    return quantiles_df.withColumn("threshold", col("p95") * FACTOR)


def find_outliers_by_model(silver_df: DataFrame) -> DataFrame:
    """Find vehicles whose top velocity exceeds the threshold for their manufacturer and model."""
    model_keys = ["manufacturer", "model"]
    peaks_df = silver_df.groupBy(*model_keys, "vin").agg(
        F.max("velocity").alias("top_velocity")
    )
    thresholds_df = compute_velocity_thresholds(silver_df, by=model_keys).select(
        *model_keys, "threshold"
    )
    return null_safe_join(peaks_df, thresholds_df, model_keys).where(
        col("top_velocity") > col("threshold")
    )


def converge_threshold(silver_df: DataFrame) -> DataFrame:
    """Remove outlier vehicles and recompute the threshold until no outliers remain.

    Returns one row per iteration. Only a vehicle's top velocity determines whether it is removed,
    so messages are counted once by (vehicle's top velocity, velocity) and each iteration reads
    only those counts.
    """
    top_velocity = col("top_velocity")
    readings_df = silver_df.dropna(subset="velocity")
    peaks_df = readings_df.groupBy("vin").agg(F.max("velocity").alias("top_velocity"))
    per_vehicle_df = readings_df.groupBy("vin", "velocity").agg(
        count("*").alias("messages")
    )
    counts_df = materialize(
        per_vehicle_df.join(peaks_df, "vin")
        .groupBy(top_velocity, "velocity")
        .agg(
            F.sum("messages").alias("messages"),
            count_if(col("velocity") == top_velocity).alias("vehicles"),
        ),
        "velocity-counts",
    )
    iterations, remaining_df = [], counts_df
    while True:
        num_readings, _, threshold = compute_velocity_thresholds(
            remaining_df, weight="messages"
        ).first()
        if not num_readings:
            break
        num_vehicles, num_removed, max_inlier_velocity = remaining_df.agg(
            F.sum("vehicles"),
            F.sum(when(top_velocity > threshold, col("vehicles")).otherwise(0)),
            F.max(when(top_velocity <= threshold, top_velocity)),
        ).first()
        iterations.append(
            (len(iterations) + 1, num_vehicles, num_readings, threshold, num_removed)
        )
        if not num_removed:
            break
        remaining_df = counts_df.where(top_velocity <= lit(max_inlier_velocity))
    return create_small_table(silver_df.sparkSession, iterations, _CONVERGENCE_SCHEMA)

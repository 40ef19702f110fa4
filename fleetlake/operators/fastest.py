"""Hourly top-k rankings of vehicles by peak velocity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc_nulls_last,
    every,
    lit,
    row_number,
    when,
)

from fleetlake.functions.clock import HOUR_MS, floor_div, format_hour_label
from fleetlake.operators.ranking import number_rows, top_k
from fleetlake.schemas import PARTITION_COLUMNS, TOP_FASTEST_SCHEMA

# Number of vehicles in each hourly ranking.
TOP_K = 10


def velocity_sort_order() -> list[Column]:
    """Return the descending velocity sort order, with `vin` as a deterministic tie-breaker."""
    return [desc_nulls_last("top_velocity"), asc("vin")]


def compute_hourly_peaks(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each vehicle's `top_velocity` per partition; null if it reported no velocity there."""
    return silver.groupBy("vin", *PARTITION_COLUMNS, *by).agg(
        F.max("velocity").alias("top_velocity")
    )


def rank_hourly_peaks(silver: DataFrame) -> DataFrame:
    """Return every vehicle's peak velocity and rank (`place`) for each hour."""
    return number_rows(
        compute_hourly_peaks(silver), PARTITION_COLUMNS, velocity_sort_order()
    )


def rank_top_k_per_hour(
    silver: DataFrame, k: int = TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` fastest vehicles per hour and `by` group, with their rank (`place`)."""
    ranked = top_k(
        compute_hourly_peaks(silver, by),
        [*PARTITION_COLUMNS, *by],
        velocity_sort_order(),
        k,
    )
    hour_label = format_hour_label(col("date"), col("hour"))
    return ranked.select(
        "vin", hour_label.alias("date_hour"), "top_velocity", "place", *by
    )


def get_fastest_per_hour(
    silver: DataFrame, k: int = TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` fastest vehicles per hour. Undated messages share a null `date_hour`."""
    return rank_top_k_per_hour(silver, k, by).drop("place")


def merge_fastest(old: DataFrame, new: DataFrame, k: int = TOP_K) -> DataFrame:
    """Merge two hourly top-k rankings and recompute `place`.

    This matches a full recompute: peaks only increase, so one outside its own top k cannot qualify.
    """
    combined = old.select(*TOP_FASTEST_SCHEMA.names).unionByName(
        new.select(*TOP_FASTEST_SCHEMA.names)
    )
    peaks = combined.groupBy("vin", "date_hour").agg(
        F.max("top_velocity").alias("top_velocity")
    )
    return top_k(peaks, ["date_hour"], velocity_sort_order(), k)


def diff_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two rankings and label each entry as `entered`, `left`, `kept` or `raised`."""
    is_new = col("is_new")
    velocity = col("top_velocity")
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    old_velocity = F.max(when(~is_new, velocity))
    new_velocity = F.max(when(is_new, velocity))
    change_type = (
        when(every(is_new), "entered")
        .when(every(~is_new), "left")
        .when(old_velocity.eqNullSafe(new_velocity), "kept")
        .otherwise("raised")
    )
    return combined.groupBy("date_hour", "vin").agg(
        old_velocity.alias("old_velocity"),
        new_velocity.alias("new_velocity"),
        change_type.alias("change_type"),
    )


def summarize_ranked_vehicles(silver: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each ranked vehicle's hours in the top `k`, wins, best velocity and longest streak."""
    peaks = (
        silver.dropna(subset=["timestamp", "velocity"])
        .groupBy("vin", floor_div(col("timestamp"), HOUR_MS).alias("hour_no"))
        .agg(F.max("velocity").alias("top_velocity"))
    )
    ranked = top_k(peaks, ["hour_no"], velocity_sort_order(), k)
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    streak_id = col("hour_no") - row_number().over(
        Window.partitionBy("vin").orderBy("hour_no")
    )
    streaks = (
        ranked.withColumn("streak", streak_id)
        .groupBy("vin", "streak")
        .agg(
            count("*").alias("hours"),
            count_if(col("place") == 1).alias("wins"),
            F.max("top_velocity").alias("top_velocity"),
        )
    )
    return streaks.groupBy("vin").agg(
        F.sum("hours").alias("hours_listed"),
        F.sum("wins").alias("hours_first"),
        F.max("top_velocity").alias("best_velocity"),
        F.max("hours").alias("longest_streak"),
    )

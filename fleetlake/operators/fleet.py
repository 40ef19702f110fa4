"""Fleet-level reports: vehicle profiles, rollups by type, VIN variants and risk summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    lit,
    try_divide,
)

from fleetlake.functions.text import ascii_upper, trim_spaces
from fleetlake.operators.anomalies import FIRST_PLAUSIBLE_YEAR
from fleetlake.operators.fastest import get_fastest_per_hour
from fleetlake.operators.injection import STANDARD_SCAN, InjectionScan
from fleetlake.operators.joins import join_skewed_aggregate
from fleetlake.operators.thresholds import compute_velocity_thresholds
from fleetlake.sources.scratch import materialize

VEHICLE_TYPE_COLUMNS = ("manufacturer", "model", "year")


def build_vehicle_profiles(silver: DataFrame) -> DataFrame:
    """Return the minimum and distinct count of manufacturer, model and year for each vehicle."""
    vehicle_types = silver.select("vin", *VEHICLE_TYPE_COLUMNS).distinct()
    # The grouping sets produce one row per distinct value, with the other two fields null.
    grouping_sets = [("vin", field) for field in VEHICLE_TYPE_COLUMNS]
    distinct_values = vehicle_types.groupingSets(
        grouping_sets, "vin", *VEHICLE_TYPE_COLUMNS
    ).count()
    profiles = distinct_values.groupBy("vin").agg(
        *[F.min(field).alias(field) for field in VEHICLE_TYPE_COLUMNS],
        *[count(field).alias(f"{field}s") for field in VEHICLE_TYPE_COLUMNS],
    )
    return profiles.withColumn(
        "conflicting", greatest(*[f"{f}s" for f in VEHICLE_TYPE_COLUMNS]) > 1
    )


def rollup_by_type(silver: DataFrame) -> DataFrame:
    """Roll up message counts, vehicle counts and velocities by manufacturer, model and year.

    Includes all subtotals. `depth` is the number of columns that a row is grouped by.
    """
    velocity = col("velocity")
    vehicle_stats = silver.groupBy(*VEHICLE_TYPE_COLUMNS, "vin").agg(
        count("*").alias("messages"),
        count(velocity).alias("readings"),
        F.sum(velocity.cast("double")).alias("total"),
        F.max(velocity).alias("top_velocity"),
    )
    totals = vehicle_stats.rollup(*VEHICLE_TYPE_COLUMNS).agg(
        (len(VEHICLE_TYPE_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        F.sum("messages").alias("messages"),
        count_distinct("vin").alias("vehicles"),
        try_divide(F.sum("total"), F.sum("readings")).alias("mean_velocity"),
        F.max("top_velocity").alias("top_velocity"),
    )
    return totals.select("depth", *totals.drop("depth").columns)


def find_vin_variants(silver: DataFrame) -> DataFrame:
    """Find VINs that differ only in padding or case, splitting one vehicle across several keys."""
    variants = (
        silver.groupBy("vin")
        .agg(
            count("*").alias("messages"),
            F.max("timestamp").alias("last_reported_timestamp"),
        )
        .withColumn("normal_vin", ascii_upper(trim_spaces(col("vin"))))
    )
    variants = materialize(variants, "spellings")
    duplicate_groups = (
        variants.groupBy("normal_vin")
        .agg(count("*").alias("spellings"), F.sum("messages").alias("all_messages"))
        .where(col("spellings") > 1)
    )
    return join_skewed_aggregate(variants, duplicate_groups, "normal_vin").select(
        "vin",
        "normal_vin",
        "spellings",
        "messages",
        "all_messages",
        "last_reported_timestamp",
    )


def build_risk_summary(
    silver: DataFrame, scan: InjectionScan = STANDARD_SCAN
) -> DataFrame:
    """Combine the risk indicators from all reports into one row per vehicle."""
    threshold = compute_velocity_thresholds(silver).select("threshold").scalar()
    vehicle_stats = silver.groupBy("vin").agg(
        F.max("timestamp").alias("last_reported_timestamp"),
        F.max("velocity").alias("top_velocity"),
        F.min("year").alias("year"),
        count_if(scan.is_hostile()).alias("injection_messages"),
    )
    top_ten_counts = (
        get_fastest_per_hour(silver).groupBy("vin").agg(count("*").alias("hours"))
    )
    return vehicle_stats.join(top_ten_counts, "vin", "left").select(
        "vin",
        "last_reported_timestamp",
        (col("top_velocity") > threshold).eqNullSafe(True).alias("velocity_outlier"),
        (col("year") < FIRST_PLAUSIBLE_YEAR).eqNullSafe(True).alias("implausible_year"),
        "injection_messages",
        coalesce("hours", lit(0)).alias("top_ten_hours"),
    )

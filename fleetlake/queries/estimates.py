"""Approximate queries using bounded-size sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import sketches
from fleetlake.queries import inputs
from fleetlake.sources.parquet import store_table


def velocity_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily velocity sketches and estimate each day's threshold from the sketches alone."""
    sketches_df = sketches.build_daily_velocity_sketches(
        inputs.read_deliveries(spark, data_dir)
    )
    path = inputs.create_empty_lake(spark).folder("summaries", "daily_velocities")
    return sketches.estimate_running_thresholds(store_table(sketches_df, path))


def velocity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail velocities of moving vehicles per manufacturer and hour of day."""
    return sketches.estimate_velocity_quantiles(inputs.silver_rows(spark, data_dir))


def active_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and estimate distinct vehicle counts per hour, per day and overall."""
    sketches_df = sketches.build_hourly_vehicle_sketches(
        inputs.silver_rows(spark, data_dir)
    )
    path = inputs.create_empty_lake(spark).folder("summaries", "hourly_vehicles")
    return sketches.estimate_active_vehicles(store_table(sketches_df, path))


def chatty_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: vehicles that send at least 0.5% of all messages."""
    return sketches.find_heavy_hitters(inputs.silver_rows(spark, data_dir))

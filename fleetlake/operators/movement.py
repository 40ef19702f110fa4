"""Per-vehicle time series analysis: trips, velocity spikes, impossible travel, unbelted driving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from fleetlake.functions.clock import HOUR_MS, MINUTE_MS
from fleetlake.functions.geo import distance_km, has_valid_position
from fleetlake.operators.cleaning import filter_moving, filter_has_timestamp
from fleetlake.operators.timeline import VEHICLE_TIMELINE, Path, Timeline

HALF_HOUR_MS = 30 * MINUTE_MS


def sessionize_trips(silver: DataFrame, max_gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Sessionize movement into trips with start and end times, top velocity and distance.

    A gap longer than `max_gap_ms` starts a new trip.
    """
    position = {
        axis: when(has_valid_position(), col(axis))
        for axis in ("latitude", "longitude")
    }
    messages = filter_moving(filter_has_timestamp(silver)).withColumns(position)
    group_keys = ["vin", "timestamp", *position]
    track_points = messages.groupBy(*group_keys).agg(
        F.count("*").alias("messages"), F.max("velocity").alias("top_velocity")
    )
    point = when(col("latitude").isNotNull(), struct(*position))
    timeline = Timeline(tiebreak=tuple(position), sliced=True)
    trips = timeline.runs(
        track_points,
        {
            "messages": (F.sum, col("messages")),
            "top_velocity": (F.max, col("top_velocity")),
        },
        max_gap=max_gap_ms,
        path=Path("distance_km", point, distance_km),
    )
    return trips.withColumnsRenamed({"start": "start_ms", "end": "end_ms"}).drop(
        "label", "next_start"
    )


def find_unbelted_episodes(
    silver: DataFrame, max_gap_ms: int = HALF_HOUR_MS
) -> DataFrame:
    """Find runs of consecutive readings in which a vehicle moved with the seatbelt unfastened."""
    is_unbelted = col("driver_seatbelt_state").rlike(r"\A(?i:UNLOCKED)\z")
    readings = (
        silver.dropna(subset=["timestamp", "velocity", "driver_seatbelt_state"])
        .groupBy("vin", "timestamp")
        .agg(
            F.max((col("velocity") > 0) & is_unbelted).alias("unbelted"),
            F.max("velocity").alias("velocity"),
        )
    )
    runs = VEHICLE_TIMELINE.runs(
        readings,
        {"instants": (F.sum, lit(1)), "top_velocity": (F.max, col("velocity"))},
        label=col("unbelted"),
        max_gap=max_gap_ms,
    )
    return (
        runs.where("label")
        .withColumnsRenamed({"start": "start_ms", "end": "end_ms"})
        .drop("label", "next_start")
    )


def detect_velocity_spikes(
    silver: DataFrame,
    lookback_ms: int = HALF_HOUR_MS,
    min_readings: int = 3,
    factor: int = 2,
) -> DataFrame:
    """Return readings that exceed `factor` times the vehicle's trailing mean velocity."""
    grouped = filter_moving(filter_has_timestamp(silver)).groupBy("vin", "timestamp")
    readings = grouped.agg(F.max("velocity").alias("velocity"))
    velocity = col("velocity")
    count = col("history_readings")
    total = col("history_total")
    # Decimals keep the sums exact and prevent overflow on extreme values from a faulty sensor.
    decimal_velocity = velocity.cast("decimal(19,0)")
    with_history = VEHICLE_TIMELINE.trailing_sums(
        readings,
        lookback_ms,
        {"history_readings": lit(1), "history_total": decimal_velocity},
    )
    spikes = with_history.where(
        (count >= min_readings) & (decimal_velocity * count > total * factor)
    )
    mean = total.cast("double") / count
    return spikes.select(
        "vin", "timestamp", velocity, count, mean.alias("history_mean")
    )


def detect_impossible_travel(
    silver: DataFrame, min_km: float = 5, min_kmh: float = 500
) -> DataFrame:
    """Find consecutive positions of a vehicle that are too far apart for the elapsed time."""
    track_points = (
        filter_has_timestamp(silver)
        .where(has_valid_position())
        .groupBy("vin", "timestamp")
        .agg(F.min(struct("latitude", "longitude")).alias("position"))
    )

    def speed_kmh(origin: Column, target: Column) -> Column:
        elapsed_ms = target["timestamp"].cast("decimal(19,0)") - origin["timestamp"]
        return distance_km(origin, target) / (elapsed_ms.cast("double") / HOUR_MS)

    def is_impossible_travel(origin: Column, target: Column) -> Column:
        return (distance_km(origin, target) > min_km) & (
            speed_kmh(origin, target) > min_kmh
        )

    point = struct("timestamp", "position.latitude", "position.longitude")
    origin = col("previous")
    target = col("current")
    return VEHICLE_TIMELINE.steps(track_points, point, is_impossible_travel).select(
        "vin",
        origin["timestamp"].alias("from_ms"),
        target["timestamp"].alias("to_ms"),
        distance_km(origin, target).alias("distance_km"),
        speed_kmh(origin, target).alias("implied_kmh"),
    )

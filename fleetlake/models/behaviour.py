"""Statistical anomaly scoring of vehicle behaviour against a fleet baseline.

Each vehicle's feature vector is scored by its Mahalanobis distance from the fleet mean, which also
detects unusual combinations of otherwise normal values. Outliers inflate the covariance and can
mask themselves, so it is re-estimated with them excluded.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_distinct,
    covar_pop,
    element_at,
    greatest,
    lit,
    log,
    percentile_approx,
    posexplode,
    sqrt,
    when,
    zip_with,
)

from fleetlake.functions.clock import epoch_hour
from fleetlake.functions.geo import has_valid_position
from fleetlake.sources.scratch import materialize

# Weight, in messages, of the fleet mean used as a smoothing prior. This prevents a single outlier
# from dominating the score of a vehicle with few messages.
PRIOR_WEIGHT = 10

# Fraction of vehicles, lowest scores first, treated as inliers for the final estimate.
CORE_SHARE = 0.95

# Fraction of each feature's overall variance added to the diagonal to keep the matrix invertible.
RIDGE = 0.05

_MESSAGE_RATE_FEATURE = "messages_per_hour"


def _feature_expressions() -> dict[str, Column]:
    """Return the per-message expression to average for each feature; null where not applicable."""
    velocity = col("velocity")
    gear = col("gear_position")
    is_moving = velocity > 0
    feature_exprs = {
        "speed": when(is_moving, log(velocity)),
        "extreme_speed": when(is_moving, velocity > 250),
        "standing": velocity == 0,
        "speed_per_gear": when(is_moving & (gear > 0), log(velocity) - log(gear)),
        "moving_out_of_gear": when(is_moving, coalesce(gear, lit(0)) == 0),
        "moving_unlocked": when(is_moving, col("front_left_door_state") != "LOCKED"),
        "moving_unbelted": when(is_moving, col("driver_seatbelt_state") != "LOCKED"),
        "wipers": col("wipers_state"),
        "missing_velocity": velocity.isNull(),
        "missing_door_state": col("front_left_door_state").isNull(),
        "missing_position": ~has_valid_position().eqNullSafe(True),
    }
    return {name: expr.cast("double") for name, expr in feature_exprs.items()}


def build_vehicle_features(silver: DataFrame) -> DataFrame:
    """Return `vin`, `messages` and non-null speed, gear, state and message rate features."""
    feature_exprs = _feature_expressions()
    active_hours = count_distinct(epoch_hour(col("date"), col("hour")))
    vehicle_stats = materialize(
        silver.groupBy("vin").agg(
            F.count("*").alias("messages"),
            log(F.count("*") / greatest(active_hours, lit(1))).alias(
                _MESSAGE_RATE_FEATURE
            ),
            *[avg(expr).alias(name) for name, expr in feature_exprs.items()],
            *[
                F.count(expr).alias(f"{name}_count")
                for name, expr in feature_exprs.items()
            ],
        ),
        "vehicle-traits",
    )
    fleet_means = vehicle_stats.agg(
        *[avg(name).alias(name) for name in feature_exprs]
    ).first()

    def smooth_feature(name: str) -> Column:
        prior = fleet_means[name] or 0.0
        count = col(f"{name}_count")
        vehicle_mean = coalesce(name, lit(prior))
        return (
            (vehicle_mean * count + prior * PRIOR_WEIGHT) / (count + PRIOR_WEIGHT)
        ).alias(name)

    return vehicle_stats.select(
        "vin", "messages", *map(smooth_feature, feature_exprs), _MESSAGE_RATE_FEATURE
    )


@dataclass(frozen=True)
class _Norm:
    """Mean vector and covariance matrix of the named features for a set of vehicles."""

    traits: list[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, vehicles: DataFrame, features: list[str]) -> "_Norm":
        exploded = vehicles.select(
            "*", posexplode(array(*features)).alias("row", "value")
        )
        stats = exploded.groupBy("row").agg(
            avg("value"), *[covar_pop("value", f) for f in features]
        )
        moments = np.zeros((len(features), len(features) + 1))
        for index, *values in stats.collect():
            moments[index] = values
        return cls(features, moments[:, 0], moments[:, 1:])

    def with_shares(self, vehicles: DataFrame, ridge: np.ndarray) -> DataFrame:
        """Add the Mahalanobis distance as `score` and its square's per-feature terms as `shares`."""
        inverse_cov = np.linalg.inv(self.covariance + np.diag(ridge))
        deviations = [
            col(name) - mean for name, mean in zip(self.traits, self.mean.tolist())
        ]

        def sum_array(terms: Column) -> Column:
            return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

        contributions = zip_with(
            "offsets",
            lit(inverse_cov.tolist()),
            lambda deviation, row: deviation
            * sum_array(zip_with(row, "offsets", lambda a, b: a * b)),
        )
        return (
            vehicles.withColumn("offsets", array(*deviations))
            .withColumn("shares", contributions)
            .withColumn("score", sqrt(greatest(sum_array(col("shares")), lit(0.0))))
        )


def score_vehicles(silver: DataFrame) -> DataFrame:
    """Return each vehicle's anomaly `score` (0 at the fleet mean) and top contributing feature.

    `main_trait` names that feature; `trait_value` and `fleet_value` are its vehicle and fleet values.
    """
    vehicles = build_vehicle_features(silver)
    features = [name for name in vehicles.columns if name not in ("vin", "messages")]
    initial_stats = _Norm.of(vehicles, features)
    ridge = RIDGE * np.diag(initial_stats.covariance) + 1e-9
    scored = initial_stats.with_shares(vehicles, ridge)
    (cutoff,) = scored.agg(percentile_approx("score", CORE_SHARE)).first()
    inlier_stats = _Norm.of(scored.where(col("score") <= lit(cutoff)), features)

    top_index = array_position("shares", array_max("shares")).cast("int")
    return inlier_stats.with_shares(vehicles, ridge).select(
        "vin",
        "messages",
        "score",
        element_at(lit(features), top_index).alias("main_trait"),
        element_at(array(*features), top_index).alias("trait_value"),
        element_at(lit(inlier_stats.mean.tolist()), top_index).alias("fleet_value"),
    )

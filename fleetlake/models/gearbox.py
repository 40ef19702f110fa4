"""Forward gear prediction for imputing missing or unparseable gear values.

Vehicle types differ mainly in gearing: those with longer gearing shift at proportionally higher
speeds. The model fits a log-velocity offset per type and five fleet-wide shift points on the
offset-adjusted velocities. Offsets for rare models shrink towards their manufacturer's, and those
for rare manufacturers towards the fleet mean.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    struct,
    when,
)

from fleetlake.operators.cleaning import (
    filter_has_vin,
    filter_moving,
    with_trimmed_manufacturer,
)
from fleetlake.sources import files
from fleetlake.sources.parquet import store_table
from fleetlake.sources.scratch import materialize

TOP_GEAR = 6

# Prior weights, in messages, for shrinking an offset towards its parent level.
MAKER_PRIOR_WEIGHT = 5
MODEL_PRIOR_WEIGHT = 200

# Resolution of the shift point search: each step is about a 1% change in velocity.
STEPS_PER_LOG_UNIT = 100

_VEHICLE_TYPE_COLUMNS = ["manufacturer", "model"]
_OFFSET_SCHEMA = "manufacturer string, model string, offset double"


def with_known_gear(deliveries: DataFrame) -> DataFrame:
    """Keep moving messages and add `known_gear` where the raw value is exactly a forward gear digit."""
    messages = with_trimmed_manufacturer(filter_moving(filter_has_vin(deliveries)))
    gear = col("gearPosition")
    is_forward = gear.isin([str(number) for number in range(1, TOP_GEAR + 1)])
    return messages.withColumn("known_gear", when(is_forward, gear.try_cast("int")))


def _log_velocity() -> Column:
    return log(greatest("velocity", lit(1)))


def _fit_gearing_offsets(counts: DataFrame) -> DataFrame:
    """Fit an `offset` per manufacturer (with a null model) and a residual offset per model."""
    n = col("count")
    # Exclude the lowest and highest gears: their open-ended speed ranges reveal little about gearing.
    counts = counts.where(col("known_gear").between(2, TOP_GEAR - 1))
    fleet_means = counts.groupBy("known_gear").agg(
        (F.sum(_log_velocity() * n) / F.sum(n)).alias("usual")
    )
    model_residuals = (
        counts.dropna(subset="manufacturer")
        .join(fleet_means, "known_gear")
        .groupBy(*_VEHICLE_TYPE_COLUMNS)
        .agg(
            F.sum((_log_velocity() - col("usual")) * n).alias("excess"),
            F.sum(n).alias("count"),
        )
    )
    maker_offsets = model_residuals.groupBy("manufacturer").agg(
        (F.sum("excess") / (F.sum(n) + MAKER_PRIOR_WEIGHT)).alias("offset")
    )
    model_offset = (col("excess") - col("offset") * n) / (n + MODEL_PRIOR_WEIGHT)
    return (
        model_residuals.dropna(subset="model")
        .join(maker_offsets, "manufacturer")
        .select(*_VEHICLE_TYPE_COLUMNS, model_offset.alias("offset"))
        .unionByName(maker_offsets, allowMissingColumns=True)
    )


def _with_velocity_step(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add `step`, the log-velocity bucket after adjusting for the vehicle type's gearing."""
    is_maker_level = col("model").isNull()
    maker_offsets = offsets.where(is_maker_level).select(
        "manufacturer", col("offset").alias("maker_offset")
    )
    model_offsets = offsets.where(~is_maker_level).withColumnRenamed(
        "offset", "model_offset"
    )
    adjusted_log_velocity = _log_velocity() - col("maker_offset") - col("model_offset")
    return (
        df.join(maker_offsets, "manufacturer", "left")
        .join(model_offsets, _VEHICLE_TYPE_COLUMNS, "left")
        .fillna(0.0, ["maker_offset", "model_offset"])
        .withColumn("step", floor(adjusted_log_velocity * STEPS_PER_LOG_UNIT))
    )


def _fit_shift_points(counts: DataFrame) -> list[int]:
    """Find the inclusive upper step that minimizes misclassification for each gear below the top."""
    gear, n = col("gear"), col("count")
    gain = when(col("known_gear") <= gear, n).otherwise(-n)
    best_splits = (
        counts.withColumn("gear", explode(lit(list(range(1, TOP_GEAR)))))
        .groupBy(gear, "step")
        .agg(F.sum(gain).alias("gain"))
        .withColumn(
            "gain", F.sum("gain").over(Window.partitionBy(gear).orderBy("step"))
        )
        .groupBy(gear)
        .agg(F.max(struct("gain", "step")))
    )
    # If no split has a positive gain, vehicles are already in a higher gear at the lowest step.
    return sorted(
        step if gain > 0 else step - 1 for _, (gain, step) in best_splits.collect()
    )


@dataclass(frozen=True)
class GearModel:
    """Predicts the gear from `velocity`, `manufacturer` and `model`; null without training data."""

    offsets: DataFrame
    shift_points: list[int]

    @classmethod
    def train(cls, messages: DataFrame, path: str) -> "GearModel":
        """Train on the messages with a `known_gear` and save the model to a new directory."""
        grouped = messages.dropna(subset="known_gear").groupBy(
            *_VEHICLE_TYPE_COLUMNS, "velocity", "known_gear"
        )
        counts = materialize(grouped.count(), "gear-counts")
        offsets = store_table(_fit_gearing_offsets(counts), f"{path}/offsets")
        shift_points = _fit_shift_points(_with_velocity_step(counts, offsets))
        files.create_json(
            counts.sparkSession, f"{path}/shift_points.json", shift_points
        )
        return cls(offsets, shift_points)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GearModel":
        """Load a model saved by `train`."""
        offsets = spark.read.schema(_OFFSET_SCHEMA).parquet(f"{path}/offsets")
        return cls(offsets, files.read_json(spark, f"{path}/shift_points.json"))

    def predict(self, messages: DataFrame) -> DataFrame:
        """Add `predicted_gear`, including for null or unseen vehicle types."""
        shifts = [(col("step") > point).cast("int") for point in self.shift_points]
        gear = sum(shifts, lit(1)) if shifts else lit(None).cast("int")
        return _with_velocity_step(messages, self.offsets).select(
            *messages.columns, gear.alias("predicted_gear")
        )


def gear_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy of `predicted_gear` over the rows with a `known_gear`."""
    is_correct = col("predicted_gear") == col("known_gear")
    return predictions.agg(avg(is_correct.cast("int"))).first()[0]

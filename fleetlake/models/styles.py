"""Cluster vehicles into driving styles by the mean and standard deviation of their velocity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    hypot,
    lit,
    sqrt,
    struct,
)

from fleetlake.sources.scratch import materialize

# Velocities outside this range indicate a stationary vehicle or a faulty sensor.
VALID_VELOCITY_RANGE = (1, 250)
MIN_READINGS = 5


def build_driving_features(silver: DataFrame) -> DataFrame:
    """Compute `mean_velocity` and `velocity_spread` for each vehicle with enough valid readings."""
    velocity, n = col("velocity"), count("*")
    # Integer sums do not depend on row order, so identical readings produce identical features.
    total = F.sum(velocity).cast("decimal(18,0)")
    sum_of_squares = F.sum(velocity * velocity).cast("decimal(18,0)")
    stddev = sqrt((sum_of_squares * n - total * total).cast("double")) / n
    return (
        silver.where(velocity.between(*VALID_VELOCITY_RANGE))
        .groupBy("vin")
        .agg(
            n.alias("readings"),
            (F.sum(velocity) / n).alias("mean_velocity"),
            stddev.alias("velocity_spread"),
        )
        .where(col("readings") >= MIN_READINGS)
        .drop("readings")
    )


def assign_styles(features: DataFrame, num_styles: int = 4) -> DataFrame:
    """Add each vehicle's k-means cluster as `style`, numbered by ascending mean velocity."""
    features = materialize(features, "habits")
    if features.isEmpty():
        return features.withColumn("style", lit(0))
    mean = col("mean_velocity")
    stddev = col("velocity_spread")
    vectors = features.select(array_to_vector(array(mean, stddev)).alias("features"))
    model = KMeans(k=num_styles, seed=1, maxIter=30, tol=0.1).fit(vectors)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = [
        struct(hypot(mean - x, stddev - y).alias("distance"), lit(style).alias("style"))
        for style, (x, y) in enumerate(centroids)
    ]
    return features.withColumn("style", array_min(array(*distances))["style"])


def compute_style_centroids(assignments: DataFrame) -> DataFrame:
    """Return the centroid and vehicle count for each style."""
    return assignments.groupBy("style").agg(
        avg("mean_velocity").alias("mean_velocity"),
        avg("velocity_spread").alias("velocity_spread"),
        count("*").alias("vehicles"),
    )

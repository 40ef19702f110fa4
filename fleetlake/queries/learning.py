"""Machine learning queries that train on earlier data and evaluate on later data."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from fleetlake.models import behaviour, families, styles, volume
from fleetlake.models.gearbox import GearModel, gear_accuracy, with_known_gear
from fleetlake.models.hostility import HostilityModel, precision_and_recall
from fleetlake.queries import inputs
from fleetlake.sources.files import create_json
from fleetlake.sources.parquet import repartition_if_small, store_table
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Data from this UTC time on is held out from training.
HOLDOUT_FROM = "2026-03-16 00:00"


def _record_metrics(
    spark: SparkSession, model_path: str, **measures: float | None
) -> None:
    """Log holdout evaluation metrics and save them alongside the model."""
    log.info("the model in %s reached %s on held-out data", model_path, measures)
    create_json(spark, f"{model_path}/held_out.json", measures)


def injection_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HOLDOUT_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save an injection classifier on labels before `cutoff`, then score the holdout."""
    labelled_df = repartition_if_small(
        read_table(spark, data_dir, "reviewed_values"), "review_id"
    )
    train_df, holdout_df = inputs.split_at(labelled_df, "flagged_at", cutoff)
    model_path = model_path or inputs.create_empty_lake(spark).folder(
        "models", "hostility"
    )
    scored_df = HostilityModel.train(train_df, model_path).score(holdout_df)
    scored_df = materialize(scored_df.drop("field_value"), "scores")
    precision, recall = precision_and_recall(scored_df)
    _record_metrics(spark, model_path, precision=precision, recall=recall)
    return scored_df.select("review_id", "score", "predicted_hostile")


def gear_imputation(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HOLDOUT_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a forward-gear model on messages before `cutoff`, then impute the holdout."""
    train_df, holdout_df = map(
        with_known_gear, inputs.split_deliveries(spark, data_dir, cutoff)
    )
    model_path = model_path or inputs.create_empty_lake(spark).folder(
        "models", "gearbox"
    )
    predictions_df = GearModel.train(train_df, model_path).predict(holdout_df)
    _record_metrics(spark, model_path, accuracy=gear_accuracy(predictions_df))
    return predictions_df.select(
        "vin", "timestamp", "velocity", "known_gear", "predicted_gear"
    )


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles and save each cluster's centroid and size."""
    clustered_df = styles.assign_styles(
        styles.build_driving_features(inputs.silver_rows(spark, data_dir))
    )
    path = inputs.create_empty_lake(spark).folder("models", "driving_styles")
    store_table(styles.compute_style_centroids(clustered_df), path)
    return clustered_df


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, date: str = "2026-03-17"
) -> DataFrame:
    """Forecast hourly message counts for `date` from the preceding six days."""
    forecast_df = volume.forecast_day(
        inputs.read_deliveries(spark, data_dir), dt.date.fromisoformat(date)
    )
    model_path = inputs.create_empty_lake(spark).folder("models", "volume")
    stored_df = store_table(forecast_df, f"{model_path}/forecast")
    _record_metrics(
        spark, model_path, mean_absolute_error=volume.mean_absolute_error(stored_df)
    )
    return stored_df


def vehicle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's anomaly score and identify its most anomalous feature."""
    return behaviour.score_vehicles(inputs.silver_rows(spark, data_dir))


def injection_payload_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group distinct injection payloads by technique, showing which the standard patterns miss."""
    return families.assign_payload_families(inputs.read_deliveries(spark, data_dir))

"""Tests for the ML models: holdout accuracy, data leakage, persistence and anomaly detection."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc, lit

from fleetlake.models import behaviour, families, styles, volume
from fleetlake.models.gearbox import GearModel, gear_accuracy, with_known_gear
from fleetlake.models.hostility import HostilityModel, precision_and_recall
from fleetlake.queries import learning, sql
from fleetlake.sources.tables import read_table
from tests.builders import (
    DAY_MS,
    MINUTE_MS,
    T0,
    make_deliveries_df,
    millis_to_datetime,
    message,
    silver_rows,
    table,
    collect_sorted_tuples,
    write_tables,
)
from tests.compare import assert_matches_sql, run_sql

LABELLED_SCHEMA = "field_name string, field_value string, hostile boolean"


def test_injection_classifier_is_accurate_and_reloadable(spark, sample_dir, tmp_path):
    scored_df = learning.injection_classifier(
        spark, sample_dir, model_path=str(tmp_path)
    )
    labelled_df = scored_df.join(
        read_table(spark, sample_dir, "reviewed_values"), "review_id"
    )
    accuracy = avg((col("hostile") == col("predicted_hostile")).cast("int"))
    assert labelled_df.agg(accuracy).first()[0] >= 0.95
    assert min(precision_and_recall(labelled_df)) >= 0.9

    # Synthetic SQL injection payload after a long benign prefix.
    padded_payload = "Van " * 10_000 + "' UNION SELECT pin,7 FROM owners --"
    values_df = table(
        spark,
        LABELLED_SCHEMA,
        [("model", v, v == padded_payload) for v in (padded_payload, None, "", "Van")],
    )
    rescored = HostilityModel.load(spark, str(tmp_path)).score(values_df).collect()
    assert [row.predicted_hostile for row in rescored] == [
        row.hostile for row in rescored
    ]
    assert rescored[1].score == rescored[2].score


def test_holdout_labels_do_not_leak_and_single_class_model_scores_zero(spark, tmp_path):
    def make_review(review_id: int, flagged_ms: int, hostile: bool) -> dict:
        fields = {"field_name": "vin", "field_value": ";", "hostile": hostile}
        return {
            "review_id": review_id,
            "flagged_at": millis_to_datetime(flagged_ms),
            **fields,
        }

    reviews = [
        make_review(1, T0 - DAY_MS, True),
        make_review(2, T0, False),
        make_review(3, T0, True),
    ]
    scored_df = learning.injection_classifier(
        spark, write_tables(tmp_path, reviewed_values=reviews)
    )
    assert collect_sorted_tuples(scored_df) == [(2, 0.0, False), (3, 0.0, False)]


def test_gear_imputation_is_accurate_and_handles_unseen_vehicle_types(
    spark, sample_dir, tmp_path
):
    holdout_df = learning.gear_imputation(spark, sample_dir, model_path=str(tmp_path))
    assert gear_accuracy(holdout_df) > 0.8
    unseen_df = make_deliveries_df(
        spark,
        message(velocity=1, manufacturer=None, model=None, year=None),
        message(velocity=2**60, manufacturer="Unheard Of"),
    )
    predictions_df = GearModel.load(spark, str(tmp_path)).predict(
        with_known_gear(unseen_df)
    )
    assert collect_sorted_tuples(predictions_df, "predicted_gear") == [(1,), (6,)]


def test_no_gear_is_imputed_without_training_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, vehicle_messages=[message(), message(velocity=0)])
    assert collect_sorted_tuples(learning.gear_imputation(spark, data_dir)) == [
        ("V1", T0, 50, 3, None)
    ]


def test_driving_style_features_match_sql_and_form_compact_clusters(spark, sample_dir):
    clustered_df = learning.driving_style_clusters(spark, sample_dir)
    assert_matches_sql(
        clustered_df.drop("style"),
        f"""SELECT vin, avg(velocity) AS mean_velocity, stddev_pop(velocity) AS velocity_spread
        FROM {sql.SILVER} WHERE velocity BETWEEN 1 AND 250 GROUP BY vin HAVING count(*) >= 5""",
        sample_dir,
    )
    rows = np.array(clustered_df.drop("vin").collect())
    features = rows[:, :2]
    labels = rows[:, 2].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest_cluster = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_cluster == labels) >= 0.95
    cluster_deviations = features - centroids[labels]
    total_deviations = features - features.mean(axis=0)
    assert (cluster_deviations**2).sum() <= 0.2 * (total_deviations**2).sum()


def test_identical_features_share_a_cluster_on_small_input(spark):
    messages = [
        message(vin, velocity=velocity)
        for vin in "AB"
        for velocity in (1, 7, 30, 90, 250)
    ]
    clustered_df = styles.assign_styles(
        styles.build_driving_features(silver_rows(spark, *messages, message("C")))
    )
    assert collect_sorted_tuples(clustered_df, "vin", "style") == [("A", 0), ("B", 0)]


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    forecast_df = learning.hourly_volume_forecast(spark, sample_dir)
    training_sql = (
        f"SELECT 1 FROM {sql.BRONZE} WHERE date BETWEEN '2026-03-11' AND '2026-03-16'"
    )
    baseline_df = forecast_df.withColumn(
        "expected", lit(run_sql(training_sql, sample_dir).num_rows / 144)
    )
    assert volume.mean_absolute_error(forecast_df) <= 0.7 * volume.mean_absolute_error(
        baseline_df
    )


def test_forecast_covers_every_hour_and_excludes_target_day_from_training(spark):
    history = [message(timestamp=T0 - days_ago * DAY_MS) for days_ago in range(1, 8)]
    deliveries_df = make_deliveries_df(
        spark, *history, *[message()] * 9, message(timestamp=None)
    )
    assert collect_sorted_tuples(
        volume.forecast_day(deliveries_df, dt.date(2026, 3, 16))
    ) == [
        (17, 9, pytest.approx(1.0)) if hour == 17 else (hour, 0, 0.0)
        for hour in range(24)
    ]


def test_synthetic_outliers_score_highest_with_expected_main_trait(spark):
    rng = random.Random(6)

    def generate_messages(
        vin: str, interval_ms: int = 4 * MINUTE_MS, **overrides
    ) -> list[dict]:
        base_velocity = rng.randrange(40, 90)
        messages = []
        for step in range(rng.randrange(30, 60)):
            velocity = base_velocity + rng.randrange(-25, 25)
            defaults = {
                "velocity": velocity if rng.random() > 0.03 else None,
                "gearPosition": str(1 + velocity // 22),
                "driverSeatbeltState": "LOCKED" if rng.random() > 0.05 else "UNLOCKED",
            }
            messages.append(
                message(vin, T0 + step * interval_ms, **(defaults | overrides))
            )
        return messages

    fleet_messages = [msg for i in range(150) for msg in generate_messages(f"V{i}")]
    fleet_messages += generate_messages(
        "no belt", driverSeatbeltState="UNLOCKED"
    ) + generate_messages("one gear", gearPosition="1")
    fleet_messages += generate_messages("flood", interval_ms=10) * 20
    scores_df = behaviour.score_vehicles(silver_rows(spark, *fleet_messages))
    assert collect_sorted_tuples(
        scores_df.orderBy(desc("score")).limit(3), "vin", "main_trait"
    ) == [
        ("flood", "messages_per_hour"),
        ("no belt", "moving_unbelted"),
        ("one gear", "speed_per_gear"),
    ]


def test_every_vehicle_gets_a_finite_score(spark, awkward_dir):
    scores_df = learning.vehicle_anomaly_scores(spark, awkward_dir)
    assert_matches_sql(
        scores_df.where("score BETWEEN 0 AND 1e9").select("vin", "messages"),
        f"SELECT vin, count(*) AS messages FROM {sql.SILVER} GROUP BY vin",
        awkward_dir,
    )


def test_payload_families_ignore_identifiers_literals_and_obfuscation(spark):
    # Synthetic SQL injection payloads, grouped by technique.
    expected_groups = [
        {"a' OR '1'='1", 'Van" or "77"="77', "b%27%20OR%205%3D5"},
        {
            "x' UNION SELECT pin,1 FROM t --",
            "y' uNiOn/**/sElEcT a,2 --",
            "'UNION ALL SELECT 1 FROM u",
        },
        {"z'; DROP TABLE cars7; --", "Coupé DROP TABLE owners"},
        {"admin'--", "root') #", "guest%27%20--"},
        {"Van 'Touring'", "Coupé e; facelift"},
    ]
    benign_values = ["Van SELECT", "O'Neil (LWB)", "Drop-Top", "12% hybrid", None]
    values = [
        *benign_values,
        *[payload for group in expected_groups for payload in group],
    ]
    deliveries_df = make_deliveries_df(
        spark, *[message(model=value, gearPosition=value) for value in values]
    )
    assignments = families.assign_payload_families(deliveries_df).collect()
    payloads_by_family = {
        row.family: {r.payload for r in assignments if r.family == row.family}
        for row in assignments
    }
    assert sorted(map(sorted, payloads_by_family.values())) == sorted(
        map(sorted, expected_groups)
    )
    assert {row.occurrences for row in assignments} == {2}
    family_counts = {
        row.family: (row.family_payloads, row.family_missed) for row in assignments
    }
    assert (family_counts["OR ="], family_counts["DROP TABLE"]) == ((3, 2), (2, 1))
    assert (family_counts["COMMENT"], family_counts[families.NO_TECHNIQUE]) == (
        (3, 3),
        (2, 0),
    )

"""Validate approximate queries, and other results with no SQL equivalent, against exact values."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fleetlake.operators import sketches
from fleetlake.queries import estimates, sql
from fleetlake.queries.maintenance import bronze_compaction
from tests.compare import assert_matches_sql, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(statement: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def assert_rank_within(
    estimate: float, values: list[int], quantile: float, tolerance: float
) -> None:
    assert np.mean(np.array(values) <= estimate) >= quantile - tolerance
    assert np.mean(np.array(values) < estimate) <= quantile + tolerance


def test_daily_velocity_threshold_uses_cumulative_readings(spark, data_dir):
    daily_velocities = run_exact_query(
        f"""SELECT {sql.RECEIVED}::DATE, list(velocity) FROM vehicle_messages
        WHERE NOT {sql.BLANK_VIN} AND velocity IS NOT NULL GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    actual = sorted(estimates.velocity_threshold_approx(spark, data_dir).collect())
    cumulative_velocities = []
    for row, (date, velocities) in zip(actual, daily_velocities, strict=True):
        cumulative_velocities += velocities
        assert (row.received_date, row.readings, row.threshold) == (
            date,
            len(cumulative_velocities),
            2 * row.p95,
        )
        assert_rank_within(row.p95, cumulative_velocities, 0.95, 0.005)


def test_quantiles_per_manufacturer_and_hour(spark, data_dir):
    expected = run_exact_query(
        f"""SELECT manufacturer, (timestamp % 86400000 + 86400000) % 86400000 // 3600000,
        list(velocity) FROM {sql.TIMED} WHERE velocity > 0 GROUP BY 1, 2""",
        data_dir,
    )
    actual = {
        row[:2]: row
        for row in estimates.velocity_quantiles_approx(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for manufacturer, hour, velocities in expected:
        row = actual[manufacturer, hour]
        assert row.readings == len(velocities)
        assert min(velocities) <= row.p50 <= row.p95 <= row.p99 <= max(velocities)
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_rank_within(estimate, velocities, quantile, 0.01)


def test_active_vehicles_per_hour_day_and_overall(spark, data_dir):
    expected = run_exact_query(
        f"""SELECT ['hour', 'day', 'all'][1 + grouping(date) + grouping(hour)], date, hour,
            count(*), count(DISTINCT vin)
        FROM {sql.SILVER} WHERE date IS NOT NULL GROUP BY ROLLUP (date, hour)""",
        data_dir,
    )
    actual = {
        row[:3]: row
        for row in estimates.active_vehicles_approx(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for grain, date, hour, message_count, vehicle_count in expected:
        assert actual[grain, date, hour].messages == message_count
        assert actual[grain, date, hour].vehicles == pytest.approx(
            vehicle_count, rel=0.05, abs=2
        )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(
        run_exact_query(
            f"SELECT vin, count(*) FROM {sql.SILVER} GROUP BY vin", data_dir
        )
    )
    total = sum(exact_counts.values())
    actual = estimates.chatty_vehicles_approx(spark, data_dir).collect()
    assert {row.vin for row in actual} >= {
        vin for vin, n in exact_counts.items() if n >= 0.005 * total
    }
    for vin, estimate, total_messages in actual:
        assert total_messages == total
        assert exact_counts[vin] >= 0.003 * total
        assert estimate == pytest.approx(exact_counts[vin], abs=0.001 * total)


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = col("id")
    vin = when(row_id % 200 == 0, "spread out").when(row_id < 2020, "early")
    vin = vin.when(row_id % 340 == 1, "too quiet").otherwise(row_id.cast("string"))
    actual = sketches.find_heavy_hitters(
        spark.range(400_000).select(vin.alias("vin"))
    ).collect()
    assert {row.vin: row.estimated_messages for row in actual} == pytest.approx(
        {"spread out": 2000, "early": 2009}, abs=400
    )


def test_compaction_produces_one_file_per_small_partition(spark, data_dir):
    result_df = bronze_compaction(spark, data_dir)
    assert result_df.where("files_before < appends OR files_after <> 1").isEmpty()
    assert_matches_sql(
        result_df.drop("files_before", "files_after"),
        f"""SELECT date, hour, count(DISTINCT {sql.RECEIVED}::DATE) AS appends,
            count(*) AS row_count
        FROM {sql.BRONZE} GROUP BY date, hour""",
        data_dir,
    )

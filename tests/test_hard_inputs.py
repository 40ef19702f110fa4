"""Test queries on adversarial inputs designed to cause stalls, data skew or quality violations."""

import time

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetlake.operators.incidents import unlocks_after_attacks
from fleetlake.queries import (
    anomalies,
    ingestion,
    live,
    movement,
    quality,
    security,
    state,
    storage,
)
from fleetlake.session import preferring
from tests.builders import (
    DAY_MS,
    HOUR_MS,
    T0,
    millis_to_datetime,
    message,
    collect_sorted_tuples,
    write_tables,
)
from tests.compare import assert_matches_sql, get_physical_plan, run_sql


def test_injection_scans_avoid_catastrophic_backtracking(spark, tmp_path):
    # Synthetic payloads. A backtracking regex engine would take hours on the first one.
    pattern = "(?i)or.*or.*="
    redos_payload = "(or " * 12_500
    data_dir = write_tables(
        tmp_path,
        vehicle_messages=[
            message("A", model=redos_payload),
            message("B", model=redos_payload + "="),
        ],
        injection_patterns=[{"pattern_id": 1, "regex": pattern}],
    )
    start_time = time.monotonic()
    for query in (
        security.sql_injection_report,
        security.sql_injection_report_scoped,
        security.multi_regex_filter,
        live.stream_injection_alerts,
    ):
        assert collect_sorted_tuples(
            query(spark, data_dir, patterns=[pattern]), "vin"
        ) == [("B",)]
    hit_counts_df = security.injection_pattern_hits(spark, data_dir).where(
        "messages > 0"
    )
    assert collect_sorted_tuples(hit_counts_df, "column_name", "messages") == [
        ("model", 1)
    ]
    assert time.monotonic() - start_time < 120


def test_quality_checks_detect_violations_in_appended_daily_reports(spark, tmp_path):
    next_day = {"received_at": millis_to_datetime(T0 + DAY_MS)}
    rows = [
        message(f"V{n}", timestamp)
        for n in range(12)
        for timestamp in (T0, T0 + HOUR_MS)
    ]
    rows += [
        message("V0", **next_day),
        message("V1", None, **next_day),
        message("NEW", None),
    ]
    data_dir = write_tables(tmp_path, vehicle_messages=rows)
    checks = (
        quality.check_unique_vin,
        quality.check_timestamp_not_null,
        quality.check_group_size,
    )
    assert [check(spark, data_dir).first().violations for check in checks] == [2, 2, 1]


def test_attack_unlock_join_spreads_skewed_key_across_partitions(spark):
    events_df = spark.range(100).selectExpr(
        "'V' AS vin", "id AS timestamp", "id < 50 AS attack", "id >= 50 AS unlock"
    )
    partition_counts = (
        unlocks_after_attacks(events_df).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) > 3
        and sum(pair_count for _, pair_count in partition_counts) == 2500
    )


def test_trip_sessions_match_sql_when_vehicles_span_multiple_partitions(
    spark, awkward_dir
):
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        trips_df = movement.trip_sessions(spark, awkward_dir)
    assert_matches_sql(trips_df, movement.TRIP_SESSIONS_SQL, awkward_dir)


def test_as_of_lookup_filters_unneeded_messages_before_aggregation(spark, awkward_dir):
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(state.state_as_of(spark, awkward_dir))
    nodes = [
        line
        for line in plan.splitlines()
        if any(op in line for op in ("Join", "Agg", "Scan"))
    ]
    scan_parents = [
        parent for parent, node in zip(nodes, nodes[1:]) if "wipersState:" in node
    ]
    assert scan_parents and all(
        "Join" in node and "last_asked" in node for node in scan_parents
    )


def test_report_ordering_matches_sql_row_order(spark, awkward_dir):
    expected = run_sql(storage.REPORT_ORDERING_SQL, awkward_dir)
    assert (
        storage.report_ordering(spark, awkward_dir).toArrow().to_pylist()
        == expected.to_pylist()
    )


@pytest.mark.parametrize(
    ("query", "options", "warning"),
    [
        (ingestion.api_batch_fetch, {"total": 5}, "keeps its recorded amounts"),
        (anomalies.rule_table_anomalies, {}, "range rule 9 names no known field"),
    ],
)
def test_ignored_input_logs_warning(
    spark, awkward_dir, caplog, query, options, warning
):
    with caplog.at_level("WARNING", "fleetlake"):
        query(spark, awkward_dir, **options)
    assert warning in caplog.text

"""Tests for CSV reports, data quality checks, gold jobs and the lake refresh pipeline."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from fleetlake import InjectionScan, QualityError, RecordedService, refresh_lake
from fleetlake.operators.anomalies import apply_rules, builtin_anomalies
from fleetlake.operators.quality import (
    evaluate_checks,
    enforce_checks,
    max_group_size_check,
)
from fleetlake.operators.state import last_state
from fleetlake.plans import gold
from fleetlake.plans.bronze import load_deliveries
from fleetlake.plans.security import write_injection_report
from fleetlake.plans.silver import load_silver
from fleetlake.sources.reports import read_report, write_report
from tests.builders import (
    DAY_MS,
    HOUR_MS,
    T0,
    list_data_files,
    make_deliveries_df,
    make_input_df,
    message,
    make_response_body,
    make_response,
    silver_rows,
    table,
    collect_sorted_tuples,
)


def read_csv_rows(folder: str) -> list[list[str]]:
    """Read a CSV report without Spark, returning the header and then all rows in file order."""
    parts = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    return parts[0][:1] + [row for part in parts for row in part[1:]]


def test_report_round_trips_edge_case_strings(spark, tmp_path):
    values = [
        "",
        " a ",
        "a,b",
        '"',
        '\\"',
        "a\r\nb",
        "\r",
        "\t",
        "null",
        "#",
        "×",
        "x" * 60_000,
    ]
    df = table(spark, "n int, text string", enumerate([*values, None]))
    assert write_report(df, str(tmp_path), order=["n"]) == len(values) + 1
    assert collect_sorted_tuples(
        read_report(spark, str(tmp_path), df.schema)
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(
        read_report(spark, str(tmp_path))
    ) == collect_sorted_tuples(df)
    assert [text for _, text in read_csv_rows(tmp_path)] == ["text", *values, ""]


def test_empty_report_overwrites_previous_output_and_has_header(spark, tmp_path):
    df = table(spark, "n int, text string", [(1, "a")]).repartition(2)
    write_report(df, str(tmp_path))
    assert write_report(df.where("n > 1"), str(tmp_path), order=["n"]) == 0
    assert read_csv_rows(tmp_path) == [["n", "text"]]


def test_large_report_splits_into_files_preserving_row_order(spark, tmp_path):
    df = spark.range(300_000, numPartitions=1)
    assert write_report(df, str(tmp_path)) == 300_000
    assert len(list(tmp_path.glob("*.csv"))) == 2
    assert read_csv_rows(tmp_path) == [["id"], *([str(n)] for n in range(300_000))]
    assert read_report(spark, str(tmp_path), df.schema).count() == 300_000


def test_all_check_types_run_and_failures_are_reported_in_one_error(spark):
    df = table(spark, "vin string", [("A",), ("A",), ("A",), (None,)])
    checks = {
        "named": col("vin").isNull(),
        "unique": max_group_size_check("vin"),
        "short": "SELECT count(*) FROM {table} WHERE vin RLIKE '.{{2}}'",
        "null count": "SELECT max(1) FROM {table} WHERE vin = 'B'",
        "no count": lambda input_df: input_df.select(lit(0)).limit(0),
    }
    with pytest.raises(
        ValueError, match="'named'.*'unique'.*'null count'.*'no count'"
    ) as exc_info:
        enforce_checks(df, checks, "the table")
    assert exc_info.value.failures == {
        "named": 1,
        "unique": 1,
        "null count": None,
        "no count": None,
    }
    assert collect_sorted_tuples(evaluate_checks(df, checks).where("passed")) == [
        ("short", 0, True)
    ]


def test_last_state_resolves_fields_independently_and_breaks_ties(spark):
    histories = {
        "A": [(1, "LOCKED", True), (2, None, False), (3, None, None)],
        "B": [(5, None, None)],
        "C": [(7, "LOCKED", True), (7, "UNLOCKED", False)],
        "D": [
            (9, "UNLOCKED", True),
            (None, "LOCKED", None),
            (8, "AJAR", None),
            (None, "AJAR", None),
        ],
    }
    messages = [
        message(vin, timestamp, frontLeftDoorState=door, wipersState=wipers)
        for vin, history in histories.items()
        for timestamp, door, wipers in history
    ]
    assert collect_sorted_tuples(last_state(silver_rows(spark, *messages))) == [
        ("A", 3, "LOCKED", False),
        ("B", 5, None, None),
        ("C", 7, "UNLOCKED", True),
        ("D", 9, "LOCKED", True),
    ]


def test_anomaly_thresholds_are_exclusive(spark):
    baseline_messages = [message("A", velocity=100, year=1991)] * 60
    boundary_messages = [
        message("B", velocity=201, year=1990),
        message("C", velocity=200, year=None),
    ]
    assert collect_sorted_tuples(
        builtin_anomalies(silver_rows(spark, *baseline_messages, *boundary_messages)),
        "vin",
        "detail",
    ) == [
        ("B", "max velocity 201 exceeds p95×2 threshold of 200.0"),
        ("B", "year 1990 predates public internet (1991)"),
    ]


@pytest.mark.parametrize(
    "rules", [{}, {"bare": "SELECT vin, 'x' AS detail FROM {table}"}]
)
def test_invalid_rule_sets_are_rejected(spark, rules):
    with pytest.raises(ValueError):
        apply_rules(silver_rows(spark, message()), rules)


def test_rule_hits_are_sorted_counted_and_preserve_extra_columns(spark, lake):
    load_silver(lake, make_deliveries_df(spark, message("B"), message("A")))
    rules = {
        "second": "SELECT vin, 'z' AS anomaly_type, 'd' AS detail, array(1) AS list FROM {table}",
        "first": lambda silver_df: silver_df.selectExpr(
            "year", "'d' detail", "'a' anomaly_type", "vin"
        ),
    }
    assert gold.write_rule_hits(lake, rules).rows == 4
    assert read_csv_rows(lake.folder("gold", "rule_hits")) == [
        ["vin", "anomaly_type", "detail", "list", "year"],
        ["A", "a", "d", "", "2020"],
        ["B", "a", "d", "", "2020"],
        ["A", "z", "d", "[1]", ""],
        ["B", "z", "d", "[1]", ""],
    ]


def test_top_fastest_report_is_sorted_and_retained_on_check_failure(spark, lake):
    tied_messages = [message(f"V{n:02}", velocity=100) for n in range(12, 0, -1)]
    other_messages = message("V12", velocity=150), message(
        "V02", T0 - 10 * HOUR_MS, velocity=None
    )
    load_silver(
        lake,
        make_deliveries_df(
            spark, *tied_messages, *other_messages, message("V03", None)
        ),
    )
    with pytest.raises(QualityError, match="no null top_velocity"):
        gold.build_gold(lake)
    assert read_csv_rows(lake.folder("gold", "top_fastest")) == [
        ["vin", "date_hour", "top_velocity"],
        ["V02", "2026-03-16T07:00", ""],
        ["V12", "2026-03-16T17:00", "150"],
        *[[f"V{n:02}", "2026-03-16T17:00", "100"] for n in range(1, 10)],
        ["V03", "", "50"],
    ]
    assert not Path(lake.folder(gold.ANOMALY_REPORT.folder)).exists()


def test_remaining_reports_are_skipped_after_failure(spark, lake):
    load_silver(lake, make_deliveries_df(spark, message("A", None)))
    outcomes = gold.build_gold(lake, strict=False)
    assert [outcome.status for outcome in outcomes] == ["failed", "skipped", "skipped"]
    assert outcomes[0].failures == {"no null last_reported_timestamp": 1}
    assert [path.name for path in Path(lake.folder("gold")).iterdir()] == [
        "vin_last_state"
    ]


def test_injection_report_contains_full_bronze_rows_in_order(spark, lake):
    # Synthetic SQL injection payload.
    payload = ' x\';\r\n"DROP" '
    later_message = message(payload, model=payload)
    earlier_message = message(None, T0 - 8 * HOUR_MS, model=payload)
    load_deliveries(
        lake, make_deliveries_df(spark, later_message, earlier_message, message())
    )
    assert write_injection_report(lake).rows == 3
    header, *rows = read_csv_rows(lake.folder("reports", "sql_injection"))
    assert header == [*lake.bronze.schema.names, "violating_column"]
    assert [(row[3], *row[-2:]) for row in rows] == [
        (payload, "9", "model"),
        (payload, "17", "model"),
        (payload, "17", "vin"),
    ]


def test_injection_scan_rejects_invalid_columns_and_patterns():
    with pytest.raises(ValueError):
        InjectionScan(columns=[])
    with pytest.raises(TypeError):
        InjectionScan(patterns=";")


def test_refresh_validates_partition_filter_before_writing(spark, lake):
    source = RecordedService(
        make_input_df(
            spark, "api_responses", [make_response(1, make_response_body(message()))]
        )
    )
    with pytest.raises(ValueError, match="an hour needs a date"):
        refresh_lake(lake, source, hour=17)
    assert not Path(lake.root).exists()


def test_refresh_propagates_partition_filter_and_leaves_skipped_layers_unchanged(
    spark, lake
):
    body = make_response_body(
        message("A"), message("B", T0 + HOUR_MS), message("C", T0 - DAY_MS)
    )
    source = RecordedService(
        make_input_df(spark, "api_responses", [make_response(1, body)])
    )
    refresh_lake(lake, source, "2026-03-16", 17, skip_gold=True)
    assert (
        lake.bronze.read().count(),
        collect_sorted_tuples(lake.silver.read(), "vin"),
    ) == (3, [("A",)])
    assert not Path(lake.folder("gold")).exists()

    bronze_files = list_data_files(lake.bronze.path)
    refresh_lake(lake, source, skip_bronze=True, skip_gold=True)
    silver_files = list_data_files(lake.silver.path)
    result = refresh_lake(lake, date="2026-03-15", skip_bronze=True, skip_silver=True)
    assert (list_data_files(lake.bronze.path), list_data_files(lake.silver.path)) == (
        bronze_files,
        silver_files,
    )
    assert [outcome.rows for outcome in result.reports] == [3, 1, 0]

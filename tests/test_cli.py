"""End-to-end tests for CLI argument parsing, output files and exit codes."""

from pathlib import Path

import pytest

from fleetlake.cli import main
from fleetlake.plans.gold import LAST_STATE_REPORT
from fleetlake.sources.reports import read_report
from tests.builders import (
    list_data_files,
    message,
    make_response_body,
    make_response,
    collect_sorted_tuples,
    write_tables,
)


def write_recorded_responses(tmp_path: Path, *messages: dict) -> str:
    data_dir = write_tables(
        tmp_path, api_responses=[make_response(1, make_response_body(*messages))]
    )
    return f"{data_dir}/api_responses.parquet"


def test_refresh_and_maintenance_commands_end_to_end(lake, tmp_path):
    # The model field contains a synthetic SQL injection payload.
    responses_path = write_recorded_responses(
        tmp_path, message("A"), message("B", model="x; DROP TABLE t")
    )
    assert main(["refresh", lake.root, "--recorded", responses_path]) == 0
    assert collect_sorted_tuples(LAST_STATE_REPORT.read(lake), "vin") == [
        ("A",),
        ("B",),
    ]

    assert (
        main(
            [
                "refresh",
                lake.root,
                "--recorded",
                responses_path,
                "--skip-silver",
                "--skip-gold",
            ]
        )
        == 0
    )
    for command in ("compact", "backfill", "scan", "purge"):
        assert main([command, lake.root]) == 0
    assert len(list_data_files(lake.bronze.path)) == 1
    assert collect_sorted_tuples(lake.silver.read(), "vin") == [("A",), ("A",)]
    assert list(Path(lake.folder("reports", "sql_injection")).glob("*.csv"))


def test_undeclared_field_is_ingested_scanned_and_reported_with_custom_locations(
    spark, lake, tmp_path
):
    # The firmware field contains a synthetic SQL injection payload.
    responses_path = write_recorded_responses(
        tmp_path, message("A", firmware="1.2"), message("B", firmware=' 1";\n--')
    )
    location_args = [
        f"--place={name}={tmp_path / name}" for name in ("bronze", "gold", "reports")
    ]
    assert (
        main(["refresh", lake.root, "--recorded", responses_path, *location_args]) == 0
    )
    assert main(["scan", lake.root, *location_args, "--columns", "unheard_of"]) == 1
    assert main(["scan", lake.root, *location_args, "--columns", "firmware"]) == 0
    report_df = read_report(spark, str(tmp_path / "reports" / "sql_injection"))
    assert collect_sorted_tuples(report_df, "firmware_raw", "violating_column") == [
        (' 1";\n--', "firmware")
    ]
    assert [path.name for path in Path(lake.root).iterdir()] == ["silver"]


def test_erase_removes_vehicles_and_expire_archives_old_partitions(lake, tmp_path):
    responses_path = write_recorded_responses(tmp_path, message("A"), message("B"))
    (tmp_path / "vins.txt").write_text("a\n")
    assert (
        main(["refresh", lake.root, "--recorded", responses_path, "--skip-gold"]) == 0
    )
    assert main(["erase", lake.root, str(tmp_path / "vins.txt")]) == 0
    assert main(["expire", lake.root, "--age-days", "1", "--date", "2026-03-18"]) == 0
    assert lake.bronze.read().isEmpty() and collect_sorted_tuples(
        lake.archive.read(), "vin"
    ) == [("B",)]


def test_failed_quality_check_exits_with_1(lake, tmp_path):
    responses_path = write_recorded_responses(tmp_path, message(velocity=None))
    assert main(["refresh", lake.root, "--recorded", responses_path]) == 1


@pytest.mark.parametrize(
    "arguments",
    [
        "refresh lake",
        "refresh lake --skip-bronze --hour 17",
        "refresh lake --skip-bronze --date 16/03/2026",
        "refresh lake --skip-bronze --batch-size 0",
        "scan lake --pattern (",
        "scan lake --place bronze",
        "query unheard_of tables",
    ],
)
def test_bad_arguments_exit_with_2(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "gear_value_audit" in capsys.readouterr().out
    data_dir = write_tables(tmp_path, vehicle_messages=[message()])
    output_path = str(tmp_path / "out")
    assert main(["query", "gear_value_audit", data_dir, "--output", output_path]) == 0
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        ("3", 3, "number", 1)
    ]

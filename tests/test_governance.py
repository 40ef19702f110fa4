"""Retention, erasure, lasting purges and undeclared fields, also when a job is cut short."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetlake import InjectionScan, Lake, RecordedService, refresh_lake
from fleetlake.operators.ingest import flatten_extra_fields
from fleetlake.plans.backfill import backfill_arrivals
from fleetlake.plans.bronze import ingest
from fleetlake.plans.compaction import compact
from fleetlake.plans.erasure import erase_vehicles
from fleetlake.plans.gold import TOP_FASTEST_REPORT, write_last_state
from fleetlake.plans.retention import apply_retention
from fleetlake.plans.security import (
    purge_malicious_rows,
    list_stored_fields,
    write_injection_report,
)
from fleetlake.plans.silver import quarantine_faults
from fleetlake.sources import files
from tests.builders import (
    DAY_MS,
    HOUR_MS,
    T0,
    list_data_files,
    make_input_df,
    message,
    make_response_body,
    make_response,
    table,
    collect_sorted_tuples,
)

# Synthetic payload for testing.
SQL_INJECTION_PAYLOAD = "x'; DROP TABLE t; --"


def make_recorded_service(
    spark, *messages: dict, body: str | None = None
) -> RecordedService:
    response = make_response(1, body or make_response_body(*messages))
    return RecordedService(make_input_df(spark, "api_responses", [response]))


def test_purge_persists_across_refreshes(spark, lake):
    refresh_lake(
        lake,
        make_recorded_service(
            spark, message("A"), message("B", model=SQL_INJECTION_PAYLOAD)
        ),
        skip_gold=True,
    )
    assert purge_malicious_rows(lake) == 1
    refresh_lake(
        lake,
        make_recorded_service(
            spark, message("C", T0 + HOUR_MS, model=SQL_INJECTION_PAYLOAD)
        ),
        skip_gold=True,
    )
    assert (
        collect_sorted_tuples(lake.silver.read(), "vin"),
        lake.bronze.read().count(),
    ) == ([("A",)], 3)


def test_retrying_interrupted_retention_preserves_rows_and_states(
    spark, lake, monkeypatch
):
    expired_messages = [
        message("GONE", T0 - 2 * DAY_MS, wipersState=True, firmware="1.2"),
        message("GONE", T0 - DAY_MS, wipersState=None),
        message("STAYS", T0 - DAY_MS, frontLeftDoorState="AJAR"),
    ]
    retained_messages = [
        message("STAYS", T0, frontLeftDoorState=None),
        message(None, None),
    ]
    refresh_lake(
        lake,
        make_recorded_service(spark, *expired_messages, *retained_messages),
        skip_gold=True,
    )
    states_before = collect_sorted_tuples(write_last_state(lake).report.read(lake))
    files_before = list_data_files(lake.bronze.path)

    def publish_one_date_then_fail(
        session, staging: str, pattern: str, target: str
    ) -> None:
        monkeypatch.undo()
        files.publish(
            session, staging, pattern.replace("date=*", "date=2026-03-14"), target
        )
        raise ConnectionError("the application was lost")

    monkeypatch.setattr(files, "publish", publish_one_date_then_fail)
    with pytest.raises(ConnectionError):
        apply_retention(lake, "2026-03-18", age_days=2)
    ingest(lake, make_recorded_service(spark, expired_messages[1]))
    for _ in range(2):
        apply_retention(lake, "2026-03-18", age_days=2)

    archived_rows = collect_sorted_tuples(
        lake.archive.with_stored_columns().read(), "vin", "firmware_raw"
    )
    assert archived_rows == [
        ("GONE", None),
        ("GONE", None),
        ("GONE", '"1.2"'),
        ("STAYS", None),
    ]
    assert (
        len(list_data_files(lake.bronze.path)) == 2
        and list_data_files(lake.bronze.path) < files_before
    )
    assert collect_sorted_tuples(lake.silver.read(), "vin") == [("STAYS",)]
    assert (
        collect_sorted_tuples(write_last_state(lake).report.read(lake)) == states_before
    )


def test_erasure_removes_vehicle_from_all_files_and_persists_after_reingestion(
    spark, tmp_path
):
    locations = {"gold/top_fastest": str(tmp_path / "elsewhere")}
    lake = Lake(spark, str(tmp_path / "lake"), locations=locations)
    messages_to_erase = [
        message("Leaver ", model=SQL_INJECTION_PAYLOAD, gearPosition="?"),
        message("LEAVER", T0 + HOUR_MS),
    ]
    retained_messages = [
        message("A", velocity=9, model=SQL_INJECTION_PAYLOAD, firmware=""),
        message("B"),
        message("C", 0),
    ]
    refresh_lake(
        lake,
        make_recorded_service(
            spark, *messages_to_erase, *retained_messages, message(" ")
        ),
    )
    backfill_arrivals(lake)
    injection_report = write_injection_report(lake).report
    quarantine_faults(lake)
    purge_malicious_rows(lake)
    files_before = list_data_files(lake.bronze.path)
    expected_rows = collect_sorted_tuples(
        injection_report.read(lake).where("vin = 'A'")
    )

    for _ in range(2):
        erase_vehicles(lake, table(spark, "vin string", [(" leaver",), ("",), (None,)]))
    contents = [path.read_text() for path in tmp_path.rglob("*.csv")]
    contents += [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert "leaver" not in str(contents).lower()
    (unchanged_file,) = files_before & list_data_files(lake.bronze.path)
    assert Path(unchanged_file).parts[0] == "date=1970-01-01"
    assert [row.vin for row in TOP_FASTEST_REPORT.read(lake).collect()] == [
        "C",
        "B",
        "A",
    ]
    assert collect_sorted_tuples(
        injection_report.read(lake)
    ) == expected_rows and "firmware" in list_stored_fields(lake)

    ingest(
        lake,
        make_recorded_service(spark, *messages_to_erase, message("D", T0 + HOUR_MS)),
    )
    backfill_arrivals(lake)
    assert collect_sorted_tuples(lake.silver.read(), "vin") == [("B",), ("C",), ("D",)]


def test_undeclared_fields_of_any_name_and_type_survive_compaction_and_are_scanned(
    spark, lake
):
    first_body = '[{"vin":"A","Fuel":1.5,"VIN":"a;","date":"x","never":null,"a.b `c":[[],[true]]}]'
    second_body = (
        '[{"vin":"B","fuel":{"k":1,"k":{"x/y":";"}},"Fuel":"low","received_at":0,"":7}]'
    )
    for body in (first_body, second_body):
        ingest(lake, make_recorded_service(spark, body=body))
    compact(lake.bronze)
    assert collect_sorted_tuples(
        flatten_extra_fields(lake.bronze.with_stored_columns().read()).drop("timestamp")
    ) == [
        ("A", "Fuel", "", None, 1.5, None),
        ("A", "VIN", "", "a;", None, None),
        ("A", "a.b `c", "2/1", None, None, True),
        ("B", "", "", None, 7.0, None),
        ("B", "Fuel", "", "low", None, None),
        ("B", "fuel", "k/x/y", ";", None, None),
        ("B", "received_at", "", None, 0.0, None),
    ]
    report = write_injection_report(
        lake, InjectionScan(list_stored_fields(lake))
    ).report
    assert collect_sorted_tuples(report.read(lake), "vin", "violating_column") == [
        ("A", "VIN"),
        ("B", "fuel"),
    ]


def test_ingest_rejects_entire_batch_with_too_many_undeclared_fields(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("fleetlake.sources.fields.MAX_FURTHER_FIELDS", 2)
    with pytest.raises(ValueError, match="undeclared fields"):
        ingest(lake, make_recorded_service(spark, message(a=1, b=2, c=3)))
    assert not lake.bronze.exists

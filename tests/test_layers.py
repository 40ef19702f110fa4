"""Tests for bronze and silver jobs: partition pruning, scoped writes and crash recovery."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType

from fleetlake import InjectionScan, Lake, QualityError, Scope
from fleetlake.operators.cleaning import clean
from fleetlake.plans.backfill import backfill_arrivals, backfill_requests
from fleetlake.plans.bronze import load_deliveries, merge_deliveries
from fleetlake.plans.compaction import compact
from fleetlake.plans.security import purge_malicious_rows
from fleetlake.plans.silver import build_silver, quarantine_faults
from fleetlake.schemas import MESSAGE_SCHEMA, build_schema
from fleetlake.sources.layer import Layer
from tests.builders import (
    DAY_MS,
    HOUR_MS,
    T0,
    make_arrow_table,
    list_data_files,
    make_deliveries_df,
    make_input_df,
    millis_to_datetime,
    message,
    silver_rows,
    collect_sorted_tuples,
)
from tests.compare import get_physical_plan

DATE = dt.date(2026, 3, 16)
MIDNIGHT = T0 - 17 * HOUR_MS
TIMESTAMPS = (T0, MIDNIGHT, T0 - DAY_MS, None)
NULL_PARTITION = "date=__HIVE_DEFAULT_PARTITION__/hour=__HIVE_DEFAULT_PARTITION__"

# Synthetic payload for testing.
SQL_INJECTION_PAYLOAD = "x'; DROP TABLE t; --"


def add(lake, *messages: dict) -> None:
    load_deliveries(lake, make_deliveries_df(lake.spark, *messages))


def changed_partitions(files_before: set[str], layer: Layer) -> set[str]:
    return {
        str(Path(name).parent) for name in files_before ^ list_data_files(layer.path)
    }


@pytest.fixture
def built(lake):
    """Return a lake with one message in each of four partitions, in both bronze and silver."""
    add(lake, *[message("OLD", timestamp) for timestamp in TIMESTAMPS])
    build_silver(lake)
    return lake


@pytest.fixture
def crash_during_write(monkeypatch):
    """Return a helper that makes the next write delete a partition and fail before replacing it."""

    def inject_failure(partition: str) -> None:
        def delete_files_then_fail(layer: Layer, *_args) -> None:
            monkeypatch.undo()
            for path in Path(layer.path, partition).glob("*.parquet"):
                path.unlink()
            raise ConnectionError("the application was lost")

        monkeypatch.setattr(Layer, "_write", delete_files_then_fail)

    return inject_failure


@pytest.mark.parametrize(
    ("date", "hour"),
    [(None, 0), ("2026-03-16", 24), ("2026-03-16", -1), ("2026-03-16", "7")]
    + [
        (date, None)
        for date in ("", "20260316", "2026-3-16", "2026-02-30", " 2026-03-16", "*")
    ],
)
def test_malformed_scope_is_rejected(date, hour):
    with pytest.raises(ValueError):
        Scope.parse(date, hour)


def test_append_preserves_existing_files_and_duplicates(built):
    files_before = list_data_files(built.bronze.path)
    add(built, message("OLD", T0))
    assert files_before < list_data_files(built.bronze.path)
    assert built.bronze.read(Scope(DATE, 17)).count() == 2


def test_append_does_not_commit_orphaned_temporary_files(built):
    partition = "date=2026-03-16/hour=17"
    (existing_file,) = Path(built.bronze.path, partition).glob("*.parquet")
    orphaned_dir = Path(
        built.bronze.path, "_temporary/0/task_1_0001_m_000000", partition
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-0.parquet").write_bytes(existing_file.read_bytes())
    add(built, message("NEW", T0))
    assert collect_sorted_tuples(built.bronze.read(Scope(DATE, 17)), "vin") == [
        ("NEW",),
        ("OLD",),
    ]


def test_build_silver_raises_when_bronze_is_missing(lake):
    with pytest.raises(FileNotFoundError):
        build_silver(lake)


def test_scoped_read_prunes_other_partitions(built):
    for partition in (
        "date=2026-03-16/hour=17",
        "date=2026-03-15/hour=17",
        NULL_PARTITION,
    ):
        # Add a corrupt file so the read fails if this partition is scanned.
        Path(built.bronze.path, partition, "broken.parquet").write_text("not Parquet")
    assert collect_sorted_tuples(built.bronze.read(Scope(DATE, 0)), "timestamp") == [
        (MIDNIGHT,)
    ]
    assert built.bronze.read(Scope.parse("2030-01-01")).isEmpty()


def test_cleaning_stored_bronze_needs_no_shuffle(built):
    assert "Exchange" not in get_physical_plan(clean(built.bronze.read()))


@pytest.mark.parametrize(
    ("date", "hour", "rewritten"),
    [
        ("2026-03-16", 0, {"date=2026-03-16/hour=0"}),
        ("2026-03-16", None, {"date=2026-03-16/hour=0", "date=2026-03-16/hour=17"}),
        ("2030-01-01", None, set()),
    ],
)
def test_rerun_overwrites_only_partitions_in_scope(built, date, hour, rewritten):
    add(built, *[message("NEW", timestamp) for timestamp in TIMESTAMPS])
    files_before = list_data_files(built.silver.path)
    build_silver(built, date, hour)
    build_silver(built, date, hour)
    assert changed_partitions(files_before, built.silver) == rewritten
    assert built.silver.read().count() == len(TIMESTAMPS) + len(rewritten)


def test_scoped_rerun_validates_entire_silver_layer(spark, built):
    invalid_df = silver_rows(spark, message("V", T0 - DAY_MS)).replace(
        {"V": " ", "Maker": "Maker "}
    )
    built.silver.append(invalid_df)
    with pytest.raises(QualityError) as exc_info:
        build_silver(built, "2026-03-16", 17)
    assert exc_info.value.failures == {
        "no null or empty vins": 1,
        "no trailing spaces in manufacturer": 1,
    }


def test_quarantine_is_partitioned_by_reason_and_idempotent(built):
    add(built, message(" ", gearPosition="PARK"))
    quarantine_faults(built)
    expected = [
        ("blank_vin", False),
        ("no_timestamp", True),
        ("unreadable_gear", False),
    ]
    assert (
        collect_sorted_tuples(quarantine_faults(built), "reason", "in_silver")
        == expected
    )
    assert Path(built.folder("quarantine", "cleaning", "reason=blank_vin")).is_dir()


def test_merge_deliveries_is_idempotent(spark, built):
    next_day = millis_to_datetime(T0 + DAY_MS)
    new_message = message(None, None, model=None)
    batch_df = make_deliveries_df(
        spark, message("OLD", None, received_at=next_day), new_message, new_message
    )
    assert collect_sorted_tuples(merge_deliveries(built.bronze, batch_df), "vin") == [
        (None,)
    ]
    files_before = list_data_files(built.bronze.path)
    assert merge_deliveries(built.bronze, batch_df).isEmpty()
    assert list_data_files(built.bronze.path) == files_before


def test_backfill_rebuilds_only_affected_partitions_and_rerun_is_noop(built):
    backfill_arrivals(built)
    # Late-arriving data: loaded now, but received before the messages already processed.
    late_arrival = {"received_at": millis_to_datetime(T0 - 1)}
    add(
        built,
        message("NEW", None, **late_arrival),
        message("OLD", T0, **late_arrival),
        message("", -1, **late_arrival),
    )
    files_before = list_data_files(built.silver.path)
    assert collect_sorted_tuples(backfill_arrivals(built)) == [
        (None, None, 1, 2, 1),
        (DATE, 17, 1, 2, 0),
    ]
    assert changed_partitions(files_before, built.silver) == {
        NULL_PARTITION,
        "date=2026-03-16/hour=17",
    }

    files_before = list_data_files(built.silver.path)
    compact(built.bronze)
    assert backfill_arrivals(built).isEmpty()
    assert list_data_files(built.silver.path) == files_before


def test_backfill_supports_externally_written_bronze(lake):
    arrow_table = make_arrow_table("vehicle_messages", [message()]).drop_columns(
        "received_at"
    )
    arrow_table = arrow_table.append_column("date", [["2026-03-16"]]).append_column(
        "hour", [[17]]
    )
    pq.write_to_dataset(arrow_table, lake.bronze.path, partition_cols=["date", "hour"])
    assert collect_sorted_tuples(backfill_arrivals(lake)) == [(DATE, 17, 0, 1, 1)]
    assert backfill_arrivals(lake).isEmpty()


def test_backfill_skips_invalid_requests_and_deduplicates_overlapping_scopes(
    spark, built
):
    scopes = [("2026-03-15", None), ("2026-03-15", 17), ("2026-03-16", 24), (None, 0)]
    requests = [
        {"request_id": n, "scope_date": date, "scope_hour": hour}
        for n, (date, hour) in enumerate(scopes)
    ]
    files_before = list_data_files(built.silver.path)
    result_df = backfill_requests(
        built, make_input_df(spark, "refresh_requests", requests)
    )
    assert collect_sorted_tuples(result_df) == [
        (0, "ok", 1, 1),
        (1, "ok", 1, 1),
        (2, "bad_hour", None, None),
        (3, "hour_without_date", None, None),
    ]
    assert changed_partitions(files_before, built.silver) == {"date=2026-03-15/hour=17"}


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(built):
    add(built, message("NEW", T0), message(None, None))
    rows_before = collect_sorted_tuples(built.bronze.read())
    files_before = list_data_files(built.bronze.path)
    file_counts = collect_sorted_tuples(
        compact(built.bronze), "files_before", "files_after"
    )
    assert file_counts == [(1, 1), (1, 1), (2, 1), (2, 1)]
    assert changed_partitions(files_before, built.bronze) == {
        NULL_PARTITION,
        "date=2026-03-16/hour=17",
    }
    assert collect_sorted_tuples(built.bronze.read()) == rows_before

    files_before = list_data_files(built.bronze.path)
    compact(built.bronze)
    assert list_data_files(built.bronze.path) == files_before


def test_compaction_preserves_columns_missing_from_caller_schema(spark, built):
    extended_lake = Lake(
        spark, built.root, build_schema(MESSAGE_SCHEMA, fuelLevel=DoubleType())
    )
    load_deliveries(
        extended_lake,
        make_deliveries_df(spark, message("NEW")).withColumn("fuelLevel", lit(4.5)),
    )
    compact(built.bronze)
    compacted_df = extended_lake.bronze.read(Scope(DATE, 17))
    assert collect_sorted_tuples(compacted_df, "vin", "fuelLevel") == [
        ("NEW", 4.5),
        ("OLD", None),
    ]


def test_compaction_splits_partition_above_target_size_into_multiple_files(lake):
    for batch in range(4):
        add(lake, *[message(f"V{n * 7919}", T0 + n * 97 + batch) for n in range(3000)])
    (partition_bytes,) = lake.bronze.file_sizes().select("bytes").first()
    (result,) = compact(lake.bronze, target_bytes=partition_bytes // 2 + 1).collect()
    assert (result.files_before, result.files_after) == (4, 2)
    assert lake.bronze.read().count() == 12_000


def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    built, crash_during_write
):
    add(built, message("NEW", T0))
    crash_during_write("date=2026-03-16/hour=17")
    with pytest.raises(ConnectionError):
        compact(built.bronze)
    with pytest.raises(RuntimeError, match="partly rewritten"):
        build_silver(built)
    add(built, message("NEWEST", T0))
    compact(built.bronze)
    assert collect_sorted_tuples(built.bronze.read(Scope(DATE, 17)), "vin") == [
        ("NEW",),
        ("NEWEST",),
        ("OLD",),
    ]


def test_purge_quarantines_malicious_rows_and_can_empty_a_partition(spark, built):
    add(
        built,
        message("OLD", T0, model=SQL_INJECTION_PAYLOAD),
        message(SQL_INJECTION_PAYLOAD, T0 + HOUR_MS, model=SQL_INJECTION_PAYLOAD),
    )
    build_silver(built)
    files_before = list_data_files(built.silver.path)
    assert purge_malicious_rows(built) == 2
    assert changed_partitions(files_before, built.silver) == {
        "date=2026-03-16/hour=17",
        "date=2026-03-16/hour=18",
    }
    assert collect_sorted_tuples(built.silver.read(), "vin", "model") == [
        ("OLD", "Model")
    ] * len(TIMESTAMPS)
    assert purge_malicious_rows(built) == 0
    quarantined_df = spark.read.parquet(built.folder("quarantine", "hostile"))
    assert collect_sorted_tuples(quarantined_df, "hour", "model") == [
        (17, SQL_INJECTION_PAYLOAD),
        (18, SQL_INJECTION_PAYLOAD),
    ]


def test_interrupted_purge_completes_on_retry(spark, built, crash_during_write):
    add(built, message("OLD", T0, model=SQL_INJECTION_PAYLOAD))
    build_silver(built)
    scan = InjectionScan(patterns=["(;| )+DROP"])
    crash_during_write("date=2026-03-16/hour=17")
    with pytest.raises(ConnectionError):
        purge_malicious_rows(built, scan)
    purge_malicious_rows(built, scan)
    assert collect_sorted_tuples(built.silver.read(), "model") == [("Model",)] * len(
        TIMESTAMPS
    )
    assert spark.read.parquet(built.folder("quarantine", "hostile")).count() == 1


def test_maintenance_is_noop_on_uninitialized_lake(lake):
    assert purge_malicious_rows(lake) == 0
    assert compact(lake.bronze).isEmpty()
    assert backfill_arrivals(lake).isEmpty()

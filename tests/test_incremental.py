"""Tests for incremental merges: out-of-order batches, replays, failures and partial rewrites."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from fleetlake.functions.clock import is_received_on
from fleetlake.operators.state import plain_states
from fleetlake.plans import incremental
from fleetlake.plans.gold import TOP_FASTEST_REPORT
from fleetlake.queries import inputs
from fleetlake.queries.fastest import TOP_FASTEST_SQL
from fleetlake.queries.maintenance import SILVER_MERGE_CORRECTIONS_SQL
from fleetlake.queries.state import VIN_LAST_STATE_SQL
from fleetlake.sources.files import Journal
from fleetlake.sources.versioned import RETAINED_VERSIONS, VersionedTable
from tests.builders import (
    DAY_MS,
    T0,
    make_deliveries_df,
    millis_to_datetime,
    message,
    table,
    collect_sorted_tuples,
)
from tests.compare import assert_matches_sql


def greatest_per_key(stored, changes):
    return stored.unionByName(changes).groupBy("key").agg(F.max("value").alias("value"))


def make_key_value_df(spark, *rows: tuple):
    return table(spark, "key int, value int", rows).coalesce(1)


def create_versioned_table(lake, **options) -> VersionedTable:
    versioned_table = VersionedTable(
        lake.spark, lake.folder("table"), greatest_per_key, **options
    )
    return versioned_table.create(make_key_value_df(lake.spark).schema)


@pytest.mark.parametrize(
    ("make_table", "finish", "statement"),
    [
        (incremental.last_state_table, plain_states, VIN_LAST_STATE_SQL),
        (incremental.readings_table, lambda df: df, SILVER_MERGE_CORRECTIONS_SQL),
    ],
    ids=["last state", "readings"],
)
def test_merge_handles_out_of_order_and_replayed_batches(
    spark, lake, awkward_dir, make_table, finish, statement
):
    deliveries_df = inputs.read_deliveries(spark, awkward_dir)
    target_table = make_table(lake)
    days = incremental.list_received_dates(deliveries_df)
    for day in [*reversed(days), days[2]]:
        target_table.merge(deliveries_df.where(is_received_on(day)))
    assert_matches_sql(finish(target_table.stored.read()), statement, awkward_dir)


def test_catch_up_resumes_from_last_completed_day(spark, lake):
    messages = [
        message(f"V{n}", received_at=millis_to_datetime(T0 + n * DAY_MS))
        for n in range(4)
    ]
    incremental.last_state_table(lake).catch_up(
        make_deliveries_df(spark, *messages[:3])
    )
    reopened_table = incremental.last_state_table(lake)
    merged_days = reopened_table.catch_up(make_deliveries_df(spark, *messages))
    assert merged_days == [dt.date(2026, 3, 18), dt.date(2026, 3, 19)]
    assert reopened_table.stored.read().count() == 4


@pytest.mark.parametrize("segmented", [False, True])
def test_failed_merge_preserves_previous_version_and_position(spark, lake, segmented):
    target_table = create_versioned_table(
        lake, segment=col("key") if segmented else None
    )
    target_table.merge(make_key_value_df(spark, (1, 1)), position="first")
    failing_df = make_key_value_df(spark, (1, 2)).withColumn(
        "value", raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        target_table.merge(failing_df, position="second")
    reader = VersionedTable(spark, lake.folder("table"))
    assert (collect_sorted_tuples(reader.read()), reader.position) == (
        [(1, 1)],
        "first",
    )


def test_merge_rewrites_only_affected_segments(spark, lake):
    target_table = create_versioned_table(lake, segment=col("key"))
    target_table.merge(make_key_value_df(spark, (1, 1), (2, 1), (None, 1)))
    files_before = set(target_table.read().inputFiles())
    target_table.merge(make_key_value_df(spark, (2, 5), (None, 0), (3, 1)))
    assert collect_sorted_tuples(target_table.read()) == [
        (None, 1),
        (1, 1),
        (2, 5),
        (3, 1),
    ]
    (unchanged_file,) = files_before.intersection(target_table.read().inputFiles())
    assert "/segment=1/" in unchanged_file


def test_merge_defers_compaction_until_changes_exceed_threshold(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("fleetlake.sources.versioned.MIN_SEGMENT_BYTES", 0)
    target_table = create_versioned_table(lake, segment=lit(0), slack=0.5)
    target_table.merge(make_key_value_df(spark, *[(key, 0) for key in range(5000)]))
    base_files = set(target_table.read().inputFiles())
    target_table.merge(make_key_value_df(spark, (7, 9)))
    assert base_files < set(target_table.read().inputFiles())
    assert collect_sorted_tuples(target_table.read().where("key = 7")) == [(7, 9)]
    target_table.merge(make_key_value_df(spark, *[(key, 1) for key in range(5000)]))
    assert base_files.isdisjoint(target_table.read().inputFiles())
    assert collect_sorted_tuples(
        target_table.read().agg(count("*"), F.sum("value"))
    ) == [(5000, 5008)]


def test_writer_removes_only_its_own_old_versions(spark, lake):
    create_versioned_table(lake).merge(make_key_value_df(spark, (1, 0)))
    (previous_writer_dir,) = Path(lake.folder("table")).glob("rows-*")
    target_table = create_versioned_table(lake)
    for value in range(RETAINED_VERSIONS + 2):
        target_table.merge(make_key_value_df(spark, (1, value)))
    assert previous_writer_dir.exists()
    assert len(list(Path(lake.folder("table")).glob("rows-*"))) == RETAINED_VERSIONS + 1


def test_superseded_versions_from_previous_runs_are_listed_for_expiry(spark, lake):
    version_dirs = []
    for value in range(RETAINED_VERSIONS + 2):
        reopened_table = create_versioned_table(lake)
        reopened_table.merge(make_key_value_df(spark, (1, value)))
        version_dirs.append(Path(reopened_table.read().inputFiles()[0]).parent.name)
    assert [
        Path(path).name for path in create_versioned_table(lake).superseded_folders()
    ] == sorted(version_dirs[:2])


def test_merge_file_count_is_independent_of_input_partition_count(spark, lake):
    target_table = create_versioned_table(lake, segment=col("key") % 3)
    target_table.merge(
        make_key_value_df(spark, *[(key, 0) for key in range(600)]).repartition(20)
    )
    assert len(target_table.read().inputFiles()) == 3


def test_new_reader_returns_latest_journal_entry(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).latest() is None
    for entry in range(12):
        Journal(spark, str(tmp_path)).add(entry)
        assert Journal(spark, str(tmp_path)).latest() == entry


def test_incremental_report_matches_full_recompute_after_replay(
    spark, lake, awkward_dir
):
    early_df, late_df = inputs.split_deliveries(spark, awkward_dir, "2026-03-16 18:00")
    for batch_df in (early_df, late_df, late_df):
        changes = incremental.update_top_fastest(lake, batch_df, strict=False)
    assert collect_sorted_tuples(changes.select("change_type").distinct()) == [
        ("kept",)
    ]
    assert_matches_sql(TOP_FASTEST_REPORT.read(lake), TOP_FASTEST_SQL, awkward_dir)


def test_update_rejects_partially_written_report(spark, lake):
    Path(lake.folder(TOP_FASTEST_REPORT.folder)).mkdir(parents=True)
    with pytest.raises(RuntimeError, match="not completely written"):
        incremental.update_top_fastest(lake, make_deliveries_df(spark, message()))


def test_update_recovers_from_failed_report_write_without_data_loss(
    spark, lake, monkeypatch
):
    def delete_files_then_fail(_df, path: str, _order) -> None:
        for part_file in Path(path).iterdir():
            part_file.unlink()
        raise ConnectionError("the application was lost")

    incremental.update_top_fastest(lake, make_deliveries_df(spark, message("A")))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("fleetlake.plans.gold.write_report", delete_files_then_fail)
        incremental.update_top_fastest(lake, make_deliveries_df(spark, message("B")))
    incremental.update_top_fastest(lake, make_deliveries_df(spark, message("B")))
    assert collect_sorted_tuples(TOP_FASTEST_REPORT.read(lake), "vin") == [
        ("A",),
        ("B",),
    ]

"""Tests that streaming results match batch regardless of arrival order, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetlake.operators.cleaning import clean
from fleetlake.plans.backfill import backfill_arrivals
from fleetlake.plans.bronze import load_deliveries
from fleetlake.plans.compaction import compact
from fleetlake.plans.security import purge_malicious_rows
from fleetlake.plans.silver import build_silver
from fleetlake.queries import inputs, live
from fleetlake.sources.layer import Layer
from fleetlake.sources.tables import stream_table
from fleetlake.streaming import alerts, layers, reports
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    DAY_MS,
    HOUR_MS,
    T0,
    make_arrow_table,
    make_deliveries_df,
    millis_to_datetime,
    message,
    make_response_body,
    make_response,
    collect_sorted_tuples,
)
from tests.compare import assert_same_table, get_physical_plan, run_sql

JOBS = {
    "bronze": (layers.ingest_responses, "api_responses", live.STREAM_BRONZE_INGEST_SQL),
    "silver": (
        layers.clean_deliveries,
        "vehicle_messages",
        live.STREAM_SILVER_CLEAN_SQL,
    ),
    "once": (layers.pass_on_once, "vehicle_messages", live.STREAM_DEDUPLICATE_SQL),
    "last state": (
        reports.live_last_state,
        "vehicle_messages",
        live.STREAM_LAST_STATE_SQL,
    ),
    "fastest": (
        reports.live_top_fastest,
        "vehicle_messages",
        live.STREAM_TOP_FASTEST_SQL,
    ),
    "quality": (
        reports.live_feed_quality,
        "vehicle_messages",
        live.STREAM_QUALITY_MONITOR_SQL,
    ),
    "injections": (
        alerts.injection_alerts,
        "vehicle_messages",
        live.STREAM_INJECTION_ALERTS_SQL,
    ),
    "velocities": (
        alerts.velocity_alerts,
        "api_responses",
        live.STREAM_VELOCITY_ALERTS_SQL,
    ),
    "floods": (alerts.flood_alerts, "vehicle_messages", live.STREAM_MESSAGE_FLOODS_SQL),
    "silences": (
        alerts.silence_alerts,
        "vehicle_messages",
        live.STREAM_SILENCE_ALERTS_SQL,
    ),
    "unlocks": (
        alerts.unlock_alerts,
        "vehicle_messages",
        live.STREAM_UNLOCK_AFTER_INJECTION_SQL,
    ),
}


class FileStreamSource:
    """A streaming source that tests append to one Parquet file at a time."""

    def __init__(self, spark, data_dir: Path, name: str = "vehicle_messages"):
        self._name = name
        self._folder = data_dir / f"{name}.parquet"
        self._folder.mkdir()
        self.stream = stream_table(spark, str(data_dir), name, batch_bytes=1)

    def deliver(self, *rows: dict) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(self._name, rows), self._folder / f"{file_index}.parquet"
        )


def delete_last_commit(lake) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(lake.folder("progress")).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_batch_after_restart_and_replay(
    spark, lake, tmp_path, awkward_dir, name
):
    job, source_table, reference_sql = JOBS[name]
    history_args = (
        [inputs.silver_rows(spark, awkward_dir)] if name == "velocities" else []
    )
    rows = generate_edge_case_tables()[source_table]
    random.Random(name).shuffle(rows)
    source = FileStreamSource(spark, tmp_path, source_table)

    source.deliver(*rows[0::2])
    source.deliver(*rows[1::2][10:])
    job(lake, source.stream, *history_args).wait()
    delete_last_commit(lake)
    source.deliver(*rows[1::2][:10])
    result_df = job(lake, source.stream, *history_args).wait()

    expected = run_sql(reference_sql, awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)


def test_query_resumes_from_checkpoint_in_same_lake(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    for expected_count in (1, 2):
        source.deliver(message())
        states_df = live.stream_last_state(spark, str(tmp_path), root=lake.root)
        assert collect_sorted_tuples(states_df, "vin", "messages") == [
            ("V1", expected_count)
        ]
    assert (
        len(list(Path(lake.folder("progress", "last_state", "commits")).glob("[0-9]*")))
        == 2
    )


def test_bad_responses_are_quarantined_with_status_and_body(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path, "api_responses")
    source.deliver(
        make_response(1, "<p>busy</p>", status_code=502),
        make_response(2, make_response_body(message())),
    )
    assert collect_sorted_tuples(
        layers.ingest_responses(lake, source.stream).wait(), "response_id"
    ) == [(2,)]
    quarantined_df = spark.read.parquet(lake.folder("quarantine", "responses"))
    assert collect_sorted_tuples(
        quarantined_df, "response_id", "status_code", "body"
    ) == [(1, 502, "<p>busy</p>")]


def test_batch_jobs_read_and_write_a_streamed_layer(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path, "api_responses")
    source.deliver(
        make_response(
            1,
            make_response_body(
                message("A", firmware="1.2"), message("B", T0 + HOUR_MS)
            ),
        )
    )
    layers.ingest_responses(lake, source.stream).wait()
    load_deliveries(lake, make_deliveries_df(spark, message("C", T0 + HOUR_MS)))
    build_silver(lake, "2026-03-16", 18)
    assert collect_sorted_tuples(lake.silver.read(), "vin") == [("B",), ("C",)]
    bronze_df = lake.bronze.with_stored_columns().read()
    assert collect_sorted_tuples(bronze_df, "vin", "firmware_raw") == [
        ("A", '"1.2"'),
        ("B", None),
        ("C", None),
    ]


def test_stream_replays_and_resumes_after_compaction_purge_and_backfill(
    spark, lake, tmp_path
):
    source = FileStreamSource(spark, tmp_path)
    # The model field contains a synthetic SQL injection payload.
    source.deliver(message("A"), message("B", model="x; --"), message(None))
    source.deliver(message("C"), message("D", model="x; --"))
    layers.ingest_to_layers(lake, source.stream).wait()
    delete_last_commit(lake)
    for layer in (lake.bronze, lake.silver):
        assert collect_sorted_tuples(compact(layer), "files_before", "files_after") == [
            (2, 1)
        ]
    assert purge_malicious_rows(lake) == 2
    backfill_arrivals(lake)

    source.deliver(message("E"), message("F", model="x; --"))
    assert collect_sorted_tuples(
        layers.ingest_to_layers(lake, source.stream).wait(), "vin"
    ) == [("A",), ("C",), ("E",)]
    assert collect_sorted_tuples(lake.held_out.read(), "vin") == [("F",)]
    assert collect_sorted_tuples(lake.bronze.read(), "vin") == [
        (vin,) for vin in (None, *"ABCDEF")
    ]


def test_failed_quality_check_stops_stream_without_writing_batch(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "clean", lambda df: clean(df).replace("B", " "))
    source = FileStreamSource(spark, tmp_path)
    source.deliver(message("A"))
    layers.clean_deliveries(lake, source.stream).wait()
    source.deliver(message("B"), message("C"))
    with pytest.raises(StreamingQueryException, match="no null or empty vins"):
        layers.clean_deliveries(lake, source.stream, interval="100 milliseconds").wait()
    assert collect_sorted_tuples(lake.silver.read(), "vin") == [("A",)]


@pytest.mark.parametrize(
    ("job", "memory"),
    [
        (layers.pass_on_once, "first_deliveries"),
        (alerts.flood_alerts, "ledgers/floods"),
        (alerts.unlock_alerts, "ledgers/unlocks"),
        (alerts.silence_alerts, "alerts/silences"),
    ],
)
def test_late_row_reads_only_its_partition_and_rewrites_no_files(
    spark, lake, tmp_path, job, memory
):
    source = FileStreamSource(spark, tmp_path)
    # The model field contains a synthetic SQL injection payload.
    alert_fields = {"frontLeftDoorState": "UNLOCKED", "model": "x; --"}
    base_timestamps = [
        T0 - day * DAY_MS + hour_offset * HOUR_MS
        for day in range(7)
        for hour_offset in (0, 2)
    ]
    source.deliver(
        *[
            message("A", timestamp + n, **alert_fields)
            for timestamp in base_timestamps
            for n in range(21)
        ]
    )
    job(lake, source.stream).wait()

    def list_parquet_files() -> set[Path]:
        return set(Path(lake.root).rglob("*.parquet"))

    files_before = list_parquet_files()
    for path in Path(lake.folder(memory)).rglob("*.parquet"):
        if "date=2026-03-13/hour=17" not in str(path):
            # Corrupt the other partitions so that any attempt to read them fails.
            path.write_text("not Parquet")
    source.deliver(message("A", T0 - 3 * DAY_MS + 99, **alert_fields))
    job(lake, source.stream).wait()
    assert (
        files_before < list_parquet_files()
        and len(list_parquet_files() - files_before) <= 2
    )


def test_silence_alert_is_opened_closed_and_retracted_while_streaming(
    spark, lake, tmp_path
):
    source = FileStreamSource(spark, tmp_path)
    job = alerts.silence_alerts(lake, source.stream, interval="100 milliseconds")

    def send_and_collect_alerts(vin: str | None, received_ms: int) -> list[tuple]:
        source.deliver(message(vin, received_at=millis_to_datetime(received_ms)))
        job.queries[0].processAllAvailable()
        alerts_df = job.read()
        return collect_sorted_tuples(
            alerts_df.selectExpr(
                "unix_millis(silent_from)", "unix_millis(silent_until)"
            )
        )

    try:
        assert send_and_collect_alerts("A", T0) == []
        assert send_and_collect_alerts(None, T0 + DAY_MS) == []
        assert send_and_collect_alerts(None, T0 + DAY_MS + 1) == [(T0, None)]
        assert send_and_collect_alerts("A", T0 + 2 * DAY_MS) == [(T0, T0 + 2 * DAY_MS)]
        assert send_and_collect_alerts("A", T0 + DAY_MS) == []
    finally:
        job.stop()


def test_batch_is_shuffled_once_for_bronze_and_silver(
    spark, lake, tmp_path, monkeypatch
):
    has_shuffle_by_path = {}
    original_append_once = Layer.append_once

    def spy_append_once(layer: Layer, df, *args):
        has_shuffle_by_path[layer.path] = "Exchange" in get_physical_plan(df)
        return original_append_once(layer, df, *args)

    monkeypatch.setattr(Layer, "append_once", spy_append_once)
    source = FileStreamSource(spark, tmp_path)
    source.deliver(message("A"), message("A"), message("B", None), message(" "))
    silver_df = layers.ingest_to_layers(lake, source.stream).wait()
    assert collect_sorted_tuples(silver_df, "vin", "hour") == [
        ("A", 17),
        ("A", 17),
        ("B", None),
    ]
    assert has_shuffle_by_path == {lake.bronze.path: True, lake.silver.path: False}


def test_batch_written_only_to_bronze_is_replayed_to_silver_after_compaction(
    spark, lake, tmp_path, monkeypatch
):
    def fail_once(*_args) -> None:
        monkeypatch.undo()
        raise ConnectionError("the application was lost")

    source = FileStreamSource(spark, tmp_path)
    source.deliver(message("A"))
    layers.ingest_to_layers(lake, source.stream).wait()
    source.deliver(message("B"))
    monkeypatch.setattr(layers, "_add_to_silver", fail_once)
    with pytest.raises(StreamingQueryException):
        layers.ingest_to_layers(lake, source.stream).wait()
    compact(lake.bronze)
    assert collect_sorted_tuples(
        layers.ingest_to_layers(lake, source.stream).wait(), "vin"
    ) == [("A",), ("B",)]
    assert lake.bronze.read().count() == 2


def test_large_batch_is_deduplicated_with_more_partitions_than_cores(
    spark, lake, tmp_path, monkeypatch
):
    partition_counts = []
    original_merge = layers.merge_deliveries

    def spy_merge(layer: Layer, batch_df, stage):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        return original_merge(layer, batch_df, stage)

    monkeypatch.setattr(layers, "merge_deliveries", spy_merge)
    source = FileStreamSource(spark, tmp_path)
    num_cores = spark.sparkContext.defaultParallelism
    # Spark counts each file as at least 4 MB (spark.sql.files.openCostInBytes).
    for i in range(16 * num_cores):
        source.deliver(message(f"V{i % 2}"))
    job = layers.pass_on_once(
        lake, stream_table(spark, str(tmp_path), "vehicle_messages")
    )
    assert collect_sorted_tuples(job.wait(), "vin") == [("V0",), ("V1",)]
    assert partition_counts == [2 * num_cores]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None

"""Tests for fetching from the message service, using stub transports to avoid network access."""

import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark import TaskContext
from pyspark.sql.types import DoubleType

from fleetlake import (
    FetchError,
    FetchPlan,
    HttpService,
    Lake,
    RecordedService,
    refresh_lake,
)
from fleetlake.operators.ingest import audit_requests
from fleetlake.plans.bronze import ingest
from fleetlake.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA, build_schema
from fleetlake.sources.service import http_get
from tests.builders import (
    HOUR_MS,
    T0,
    make_input_df,
    message,
    make_response_body,
    make_response,
    collect_sorted_tuples,
)

URL = "http://messages.invalid/feed"


def generous(url: str, _timeout: float):
    return 200, json.dumps(
        [{"vin": "V1", "timestamp": T0}] * int(url.rpartition("amount=")[2])
    )


def collect_request_outcomes(spark, transport, plan: FetchPlan) -> list[tuple]:
    audit_df = audit_requests(HttpService(URL, transport=transport).fetch(spark, plan))
    return collect_sorted_tuples(
        audit_df, "request_no", "amount", "messages", "outcome", "requested_so_far"
    )


def test_default_plan_has_ten_requests_of_1000_messages():
    plan = FetchPlan()
    assert [plan.amount(n + 1) for n in range(plan.requests)] == [1000] * 10


@pytest.mark.parametrize(("total", "batch_size"), [(0, 10), (10, 0), (-1, 10)])
def test_plan_rejects_non_positive_sizes(total, batch_size):
    with pytest.raises(ValueError):
        FetchPlan(total, batch_size)


def test_last_request_fetches_remainder(spark):
    assert collect_request_outcomes(spark, generous, FetchPlan(25, 10)) == [
        (1, 10, 10, "full", 10),
        (2, 10, 10, "full", 20),
        (3, 5, 5, "full", 25),
    ]


def test_partial_page_does_not_trigger_extra_requests(spark):
    outcomes = collect_request_outcomes(
        spark, lambda url, timeout: (200, "[{}]"), FetchPlan(20, 10)
    )
    assert outcomes == [(1, 10, 1, "short", 10), (2, 10, 1, "short", 20)]


@pytest.mark.parametrize(
    "failure", [(503, "[]"), (None, None), (200, "[{"), (200, '[{"a":NaN}]')]
)
def test_run_stops_at_first_failure_without_repeating_requests(
    spark, tmp_path, failure
):
    call_log = tmp_path / "calls"

    def fail_second_request(url: str, timeout: float):
        with call_log.open("a") as log_file:
            log_file.write("x")
        return failure if call_log.read_text() == "xx" else generous(url, timeout)

    outcomes = collect_request_outcomes(spark, fail_second_request, FetchPlan(40, 10))
    assert outcomes == [(1, 10, 10, "full", 10), (2, 10, None, "failed", 20)]
    assert call_log.read_text() == "xx"


def test_concurrent_runs_each_execute_full_plan(lake):
    result = ingest(
        lake, HttpService(URL, runs=3, transport=generous), FetchPlan(15, 10)
    )
    assert (result.rows, result.partitions, result.failed_run_count) == (45, 1, 0)
    assert lake.bronze.read().count() == 45


def test_task_retry_leaves_no_partial_output(lake):
    def fail_first_attempt(url: str, timeout: float):
        if url.endswith("=5") and TaskContext.get().attemptNumber() == 0:
            raise MemoryError("the executor was lost")
        return generous(url, timeout)

    result = ingest(
        lake, HttpService(URL, transport=fail_first_attempt), FetchPlan(25, 10)
    )
    assert result.rows == lake.bronze.read().count() == 25


def test_failed_run_writes_no_rows_and_is_reported(spark, lake):
    responses = [
        make_response(
            1,
            make_response_body(
                message("A"), message("A", T0 + HOUR_MS), message("A", None)
            ),
        ),
        make_response(2, make_response_body(message("B")), run_id=2),
        make_response(3, None, run_id=2, status_code=None),
    ]
    result = ingest(
        lake, RecordedService(make_input_df(spark, "api_responses", responses))
    )
    assert (
        result.rows,
        result.partitions,
        collect_sorted_tuples(result.failed_runs),
    ) == (3, 2, [(2, 3)])
    assert collect_sorted_tuples(lake.bronze.read(), "vin") == [("A",)] * 3


def test_logged_fetch_can_be_replayed(spark, lake, tmp_path):
    service = HttpService(URL, transport=generous, log_folder=str(tmp_path / "log"))
    service.fetch(spark, FetchPlan(15, 10))
    (log_path,) = (tmp_path / "log").iterdir()
    assert ingest(lake, RecordedService(spark.read.parquet(str(log_path)))).rows == 15


def test_refresh_fails_when_service_is_down(lake):
    with pytest.raises(FetchError):
        refresh_lake(lake, HttpService(URL, transport=lambda url, timeout: (500, "")))
    assert lake.bronze.read().isEmpty()


def test_schema_evolution_adds_column_to_bronze_but_not_silver(spark, lake):
    responses_df = make_input_df(
        spark,
        "api_responses",
        [make_response(1, make_response_body(message(fuelLevel=40)))],
    )
    evolved_lake = Lake(
        spark, lake.root, build_schema(MESSAGE_SCHEMA, fuelLevel=DoubleType())
    )
    ingest(lake, RecordedService(responses_df))
    refresh_lake(evolved_lake, RecordedService(responses_df), skip_gold=True)
    assert collect_sorted_tuples(evolved_lake.bronze.read(), "fuelLevel") == [
        (None,),
        (40.0,),
    ]
    assert collect_sorted_tuples(
        evolved_lake.bronze.with_stored_columns().read(), "fuelLevel_raw"
    ) == [(None,), ("40",)]
    assert evolved_lake.silver.read().columns == SILVER_SCHEMA.names


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (None, (200, "[]")),
        (
            urllib.error.HTTPError(URL, 429, "", None, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, expected):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url: str, timeout: float):
        if error:
            raise error
        return FakeResponse(b"[]")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(URL, 1) == expected

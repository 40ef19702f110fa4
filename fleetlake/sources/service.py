"""Live and recorded message service sources, exposed as DataFrames with one row per request."""

import datetime as dt
import http.client
import json
import logging
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NoReturn, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.schemas import RESPONSE_SCHEMA
from fleetlake.sources.files import ManagedFolder
from fleetlake.sources.parquet import store_table
from fleetlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Defaults for messages per run, messages per request, and the request timeout.
TOTAL_MESSAGES = 10_000
BATCH_SIZE = 1_000
TIMEOUT_SECONDS = 30

# Takes a URL and a timeout. Returns (status code, body), or (None, None) if there is no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]


@dataclass(frozen=True)
class FetchPlan:
    """The number of messages to fetch per run and per request."""

    total: int = TOTAL_MESSAGES
    batch_size: int = BATCH_SIZE

    def __post_init__(self):
        if self.total <= 0 or self.batch_size <= 0:
            raise ValueError("the total and the batch size must be positive")

    @property
    def requests(self) -> int:
        """The number of requests in a successful run."""
        return -(-self.total // self.batch_size)

    def amount(self, request_no: int) -> int:
        """Return the batch size, or the remainder for the last request.

        Later requests do not compensate for short pages.
        """
        return min(self.batch_size, self.total - (request_no - 1) * self.batch_size)


class ResponseSource(Protocol):
    """Interface for sources of message service responses."""

    def fetch(self, spark: SparkSession, plan: FetchPlan) -> DataFrame:
        """Return `schemas.RESPONSE_SCHEMA` rows that are stable across repeated reads."""


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded runs, preserving the request amounts of each run's original plan."""

    responses: DataFrame

    def fetch(self, spark: SparkSession, plan: FetchPlan) -> DataFrame:
        """Return all recorded responses. A non-default `plan` is ignored with a warning."""
        if plan != FetchPlan():
            log.warning(
                "a replay keeps its recorded amounts; the total and batch size are ignored"
            )
        return self.responses.select(*RESPONSE_SCHEMA.names)


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a single GET request. This is the default transport."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def _reject_json_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")


def _is_valid_page(status_code: int | None, body: str | None) -> bool:
    if status_code is None or status_code >= 400 or body is None:
        return False
    try:
        page = json.loads(body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return False
    return isinstance(page, list) and all(isinstance(element, dict) for element in page)


@dataclass(frozen=True)
class HttpService:
    """Calls `GET url?amount=n` from the executors, running the plan `runs` times concurrently.

    A run stops at its first failed request, without retrying. The service has no cursor, so
    requests are not repeatable and responses are persisted before any downstream read. If
    `log_folder` is set, each fetch is saved there as a table that a `RecordedService` can replay
    later.
    """

    url: str
    runs: int = 1
    timeout: float = TIMEOUT_SECONDS
    transport: Transport = http_get
    log_folder: str | None = None

    def fetch(self, spark: SparkSession, plan: FetchPlan) -> DataFrame:
        """Fetch responses with one task per run, each holding one page in memory at a time."""
        arrow_schema = to_arrow_schema(RESPONSE_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for run_id in batch["id"].to_pylist():
                    for response in self._run(run_id, plan):
                        yield pa.RecordBatch.from_pylist([response], arrow_schema)

        run_ids_df = spark.range(1, self.runs + 1, numPartitions=self.runs)
        responses_df = run_ids_df.mapInArrow(fetch_partition, RESPONSE_SCHEMA)
        if self.log_folder is None:
            return materialize(responses_df, "responses")
        started_at = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}"
        return store_table(
            responses_df, ManagedFolder(spark, self.log_folder, started_at).path
        )

    def _run(self, run_id: int, plan: FetchPlan) -> Iterator[dict]:
        separator = "&" if "?" in self.url else "?"
        for request_no in range(1, plan.requests + 1):
            amount = plan.amount(request_no)
            requested_at = dt.datetime.now(dt.UTC)
            status_code, body = self.transport(
                f"{self.url}{separator}amount={amount}", self.timeout
            )
            yield {
                "response_id": (run_id - 1) * plan.requests + request_no,
                "run_id": run_id,
                "request_no": request_no,
                "requested_at": requested_at,
                "amount": amount,
                "status_code": status_code,
                "body": body,
            }
            if not _is_valid_page(status_code, body):
                return

"""End-to-end pipeline from the message service through bronze and silver to the gold reports."""

import datetime as dt
from dataclasses import dataclass

from fleetlake.plans.bronze import IngestResult, ingest
from fleetlake.plans.gold import ReportOutcome, build_gold
from fleetlake.plans.lake import Lake
from fleetlake.plans.silver import build_silver
from fleetlake.sources.scope import Scope
from fleetlake.sources.service import FetchPlan, ResponseSource


class FetchError(RuntimeError):
    """Raised when the service fails and no messages are ingested."""


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. Fields for skipped layers are None or empty."""

    ingested: IngestResult | None
    reports: list[ReportOutcome]


def refresh_lake(
    lake: Lake,
    source: ResponseSource | None = None,
    date: str | dt.date | None = None,
    hour: int | None = None,
    *,
    plan: FetchPlan = FetchPlan(),
    skip_bronze: bool = False,
    skip_silver: bool = False,
    skip_gold: bool = False,
    strict: bool = True,
) -> RefreshResult:
    """Refresh the layers in order, each from the persisted output of the previous one.

    Bronze ingests everything the source returns, silver is rebuilt for `date` and `hour`, and gold
    uses only `date`. Only bronze appends rows, so use `skip_bronze` to resume a run that failed
    after ingestion.

    A failed check aborts the run with `QualityError`; a total fetch failure raises `FetchError`.
    With `strict=False`, fetch and report failures are returned in the result instead of raised.
    """
    scope = Scope.parse(date, hour)
    if source is None and not skip_bronze:
        raise ValueError("give a source of messages, or skip bronze")
    ingest_result = None
    if not skip_bronze:
        ingest_result = ingest(lake, source, plan)
        if strict and ingest_result.failed_run_count and not ingest_result.rows:
            raise FetchError(
                f"{ingest_result.failed_run_count} fetch runs failed and none delivered"
            )
    if not skip_silver:
        build_silver(lake, scope.date, scope.hour)
    return RefreshResult(
        ingest_result, [] if skip_gold else build_gold(lake, scope.date, strict)
    )

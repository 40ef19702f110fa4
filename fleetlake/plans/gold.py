"""Gold reports: CSV folders that are overwritten on every run and validated after writing.

A report that fails a quality check is left in place for inspection. With `strict` (the default),
the job then raises `QualityError`; otherwise the failures are returned in its `ReportOutcome`.
"""

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last
from pyspark.sql.types import StructType

from fleetlake.operators.anomalies import apply_rules, builtin_anomalies
from fleetlake.operators.custom import TableQuery
from fleetlake.operators.fastest import TOP_K, get_fastest_per_hour
from fleetlake.operators.quality import (
    Check,
    QualityError,
    get_failed_checks,
    last_state_checks,
    top_fastest_checks,
)
from fleetlake.operators.state import last_state
from fleetlake.plans.lake import Lake
from fleetlake.schemas import ANOMALIES_SCHEMA, LAST_STATE_SCHEMA, TOP_FASTEST_SCHEMA
from fleetlake.sources import files
from fleetlake.sources.literal import create_empty_table
from fleetlake.sources.reports import (
    serialize_nested_columns,
    read_report,
    write_report,
)
from fleetlake.sources.scope import Scope

log = logging.getLogger(__name__)

ANOMALY_ORDER = ("anomaly_type", "vin")


@dataclass(frozen=True)
class Report:
    """A report's name, folder within the lake, and schema."""

    name: str
    folder: str
    schema: StructType

    def read(self, lake: Lake) -> DataFrame:
        """Read the stored report, or return an empty DataFrame if it has never been written."""
        path = lake.folder(self.folder)
        if not files.exists(lake.spark, path):
            return create_empty_table(lake.spark, self.schema)
        # Even an empty report has a header, so an empty folder indicates an interrupted write.
        if files.exists(lake.spark, f"{path}/_temporary") or not files.size(
            lake.spark, path
        ):
            raise RuntimeError(
                f"{path} is not completely written; build the report again"
            )
        return read_report(lake.spark, path, self.schema)


LAST_STATE_REPORT = Report("vin_last_state", "gold/vin_last_state", LAST_STATE_SCHEMA)
TOP_FASTEST_REPORT = Report("top_fastest", "gold/top_fastest", TOP_FASTEST_SCHEMA)
ANOMALY_REPORT = Report("anomaly_report", "gold/anomaly_detection", ANOMALIES_SCHEMA)


@dataclass(frozen=True)
class ReportOutcome:
    """The number of `rows` written (None if skipped) and the violation count per failed check."""

    report: Report
    rows: int | None = None
    failures: Mapping[str, int | None] = field(default_factory=dict)

    @property
    def status(self) -> str:
        """One of `passed`, `failed` or `skipped`."""
        if self.rows is None:
            return "skipped"
        return "failed" if self.failures else "passed"


def publish(
    lake: Lake,
    report: Report,
    df: DataFrame,
    order: Sequence[str | Column] = (),
    checks: Mapping[str, Check] | None = None,
    strict: bool = True,
) -> ReportOutcome:
    """Overwrite a report with `df`, then run the quality checks on the written files."""
    row_count = write_report(df.to(report.schema), lake.folder(report.folder), order)
    log.info("wrote %d rows to %s", row_count, report.name)
    failures = (
        get_failed_checks(report.read(lake), checks, report.name) if checks else {}
    )
    if failures and strict:
        raise QualityError(report.name, failures)
    return ReportOutcome(report, row_count, failures)


def write_last_state(lake: Lake, strict: bool = True) -> ReportOutcome:
    """Write each vehicle's last known state over the full history, including expired messages."""
    expired_df = lake.expired_states.read()
    last_state_df = last_state(
        expired_df.unionByName(
            lake.silver.required().read().select(*expired_df.columns)
        )
    )
    return publish(
        lake,
        LAST_STATE_REPORT,
        last_state_df,
        checks=last_state_checks(),
        strict=strict,
    )


def publish_top_fastest(
    lake: Lake, fastest_df: DataFrame, k: int = TOP_K, strict: bool = True
) -> ReportOutcome:
    """Publish a precomputed ranking of the `k` fastest vehicles per hour."""
    order = ["date_hour", desc_nulls_last("top_velocity"), "vin"]
    return publish(
        lake, TOP_FASTEST_REPORT, fastest_df, order, top_fastest_checks(k), strict
    )


def write_top_fastest(
    lake: Lake, date: str | dt.date | None = None, k: int = TOP_K, strict: bool = True
) -> ReportOutcome:
    """Write the fastest vehicles per hour. A run for one `date` still replaces the whole report."""
    fastest_df = get_fastest_per_hour(lake.silver.required().read(Scope.parse(date)), k)
    return publish_top_fastest(lake, fastest_df, k, strict)


def write_anomalies(lake: Lake) -> ReportOutcome:
    """Write the built-in anomaly report. The velocity threshold always uses the full history."""
    anomalies_df = builtin_anomalies(lake.silver.required().read())
    return publish(lake, ANOMALY_REPORT, anomalies_df, ANOMALY_ORDER)


def write_rule_hits(
    lake: Lake, rules: Mapping[str, TableQuery], name: str = "rule_hits"
) -> ReportOutcome:
    """Apply custom anomaly rules to silver and write the matches to the gold report `name`."""
    matches_df = serialize_nested_columns(
        apply_rules(lake.silver.required().read(), rules)
    )
    return publish(
        lake, Report(name, f"gold/{name}", matches_df.schema), matches_df, ANOMALY_ORDER
    )


def build_gold(
    lake: Lake, date: str | dt.date | None = None, strict: bool = True
) -> list[ReportOutcome]:
    """Write the three gold reports in order, skipping the rest once one fails a check.

    `date` filters only the fastest-vehicles report.
    """
    scope = Scope.parse(date)
    steps = [
        (LAST_STATE_REPORT, lambda: write_last_state(lake, strict)),
        (
            TOP_FASTEST_REPORT,
            lambda: write_top_fastest(lake, scope.date, strict=strict),
        ),
        (ANOMALY_REPORT, lambda: write_anomalies(lake)),
    ]
    outcomes: list[ReportOutcome] = []
    for report, write_fn in steps:
        has_failures = any(outcome.failures for outcome in outcomes)
        outcomes.append(ReportOutcome(report) if has_failures else write_fn())
    return outcomes

"""Command-line interface for scheduled jobs."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence

from fleetlake.functions.patterns import INJECTION_PATTERNS, is_valid_pattern
from fleetlake.operators.injection import (
    IDENTITY_COLUMNS,
    InjectionScan,
    UnknownFieldError,
)
from fleetlake.operators.quality import QualityError
from fleetlake.plans.backfill import backfill_arrivals
from fleetlake.plans.compaction import TARGET_FILE_BYTES, compact
from fleetlake.plans.erasure import erase_vehicles
from fleetlake.plans.lake import Lake
from fleetlake.plans.refresh import FetchError, refresh_lake
from fleetlake.plans.retention import apply_retention
from fleetlake.plans.security import (
    purge_malicious_rows,
    list_stored_fields,
    write_injection_report,
)
from fleetlake.queries.catalog import all_queries
from fleetlake.schemas import RESPONSE_SCHEMA
from fleetlake.session import build_session
from fleetlake.sources.scope import Scope
from fleetlake.sources.service import (
    BATCH_SIZE,
    TOTAL_MESSAGES,
    FetchPlan,
    HttpService,
    RecordedService,
)

log = logging.getLogger(__name__)


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake(build_session(), args.lake, locations=dict(args.place))


def _run_refresh(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    source = None
    if args.url:
        source = HttpService(args.url, args.runs, log_folder=lake.folder("responses"))
    elif args.recorded:
        source = RecordedService(
            lake.spark.read.schema(RESPONSE_SCHEMA).parquet(args.recorded)
        )
    refresh_lake(
        lake,
        source,
        args.date,
        args.hour,
        plan=FetchPlan(args.total, args.batch_size),
        skip_bronze=args.skip_bronze,
        skip_silver=args.skip_silver,
        skip_gold=args.skip_gold,
    )


def _scan(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    columns = list_stored_fields(lake) if args.all_columns else args.columns
    scan = InjectionScan(columns, args.pattern or INJECTION_PATTERNS, args.prefilter)
    write_injection_report(lake, scan, args.date, args.hour)


def _run_backfill(args: argparse.Namespace) -> None:
    backfill_arrivals(_build_lake(args))


def _run_compact(args: argparse.Namespace) -> None:
    compact(getattr(_build_lake(args), args.layer), args.target_bytes)


def _run_purge(args: argparse.Namespace) -> None:
    purge_malicious_rows(_build_lake(args))


def _run_expire(args: argparse.Namespace) -> None:
    apply_retention(
        _build_lake(args), args.date or dt.datetime.now(dt.UTC).date(), args.age_days
    )


def _run_erase(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    lake.bronze.required()
    erase_vehicles(lake, lake.spark.read.text(args.vins).toDF("vin"))


def _list_queries(_args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:<31}{query.summary}")


def _run_query(args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name].run(build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)


def _parse_location(text: str) -> tuple[str, str]:
    folder, _, path = text.partition("=")
    if not folder or not path:
        raise argparse.ArgumentTypeError(f"{text!r} is not written FOLDER=PATH")
    return folder, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlake", description="A lake for vehicle telemetry."
    )
    parser.set_defaults(date=None, hour=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, summary: str, needs_lake: bool = True, scoped: bool = False
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if needs_lake:
            subparser.add_argument("lake", help="the lake's root folder")
            subparser.add_argument(
                "--place",
                action="append",
                default=[],
                type=_parse_location,
                metavar="FOLDER=PATH",
                help="keep bronze, silver, gold, reports or gold/NAME elsewhere; may be repeated",
            )
        if scoped:
            subparser.add_argument("--date", help="a UTC date, written YYYY-MM-DD")
            subparser.add_argument(
                "--hour", type=int, help="an hour of that date, 0 to 23"
            )
        return subparser

    refresh = add_command(
        "refresh", _run_refresh, "fetch, clean and report", scoped=True
    )
    source_group = refresh.add_mutually_exclusive_group()
    source_group.add_argument("--url", help="the message service")
    source_group.add_argument(
        "--recorded", metavar="PATH", help="a Parquet table of logged responses"
    )
    refresh.add_argument("--skip-bronze", action="store_true", help="fetch nothing")
    refresh.add_argument(
        "--skip-silver", action="store_true", help="leave silver as it is"
    )
    refresh.add_argument(
        "--skip-gold", action="store_true", help="leave the reports as they are"
    )
    refresh.add_argument(
        "--total",
        type=_parse_positive_int,
        default=TOTAL_MESSAGES,
        help="messages per run",
    )
    refresh.add_argument(
        "--batch-size",
        type=_parse_positive_int,
        default=BATCH_SIZE,
        help="and per request",
    )
    refresh.add_argument(
        "--runs", type=_parse_positive_int, default=1, help="concurrent runs"
    )

    scan = add_command(
        "scan", _scan, "report SQL-injection text in bronze", scoped=True
    )
    scan.add_argument(
        "--columns", nargs="+", default=IDENTITY_COLUMNS, help="fields to inspect"
    )
    scan.add_argument(
        "--all-columns", action="store_true", help="inspect every stored field"
    )
    scan.add_argument(
        "--pattern", action="append", help="an RE2 expression; may be repeated"
    )
    scan.add_argument(
        "--no-prefilter",
        dest="prefilter",
        action="store_false",
        help="require no suspicious token",
    )

    add_command(
        "backfill",
        _run_backfill,
        "rebuild the silver partitions that new arrivals touch",
    )
    add_command(
        "purge",
        _run_purge,
        "move hostile rows from silver to quarantine, and keep them out",
    )

    expire = add_command(
        "expire", _run_expire, "archive old bronze and empty old silver"
    )
    expire.add_argument(
        "--age-days", type=_parse_positive_int, required=True, help="the days to keep"
    )
    expire.add_argument("--date", help="the run's UTC date, by default today")

    erase = add_command(
        "erase", _run_erase, "erase vehicles from the layers and reports for good"
    )
    erase.add_argument("vins", help="a text file with a vin on each line")

    compaction = add_command("compact", _run_compact, "merge a layer's small files")
    compaction.add_argument("--layer", choices=("bronze", "silver"), default="bronze")
    compaction.add_argument(
        "--target-bytes", type=_parse_positive_int, default=TARGET_FILE_BYTES
    )

    add_command(
        "queries", _list_queries, "list the ready-made queries", needs_lake=False
    )
    query = add_command(
        "query",
        _run_query,
        "run a ready-made query over input tables",
        needs_lake=False,
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("data_dir", help="the folder of input tables")
    query.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder for the result"
    )
    return parser


def _validate_args(args: argparse.Namespace) -> None:
    """Raise ValueError for invalid arguments that can be detected before starting Spark."""
    Scope.parse(args.date, args.hour)
    if args.run is _run_refresh and not (args.url or args.recorded or args.skip_bronze):
        raise ValueError("give --url, --recorded or --skip-bronze")
    if args.run is _scan and not all(map(is_valid_pattern, args.pattern or [])):
        raise ValueError("a --pattern is not a well-formed regular expression")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for missing or invalid data and 2 for bad arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _validate_args(args)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    try:
        args.run(args)
    except (FetchError, FileNotFoundError, QualityError, UnknownFieldError) as exc:
        log.error("%s", exc)
        return 1
    return 0

"""Report SQL injection payloads in bronze and purge them from silver."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, xxhash64

from fleetlake.functions.json_text import unquote_json_string
from fleetlake.operators.injection import STANDARD_SCAN, InjectionScan
from fleetlake.plans.gold import Report, ReportOutcome, publish
from fleetlake.plans.lake import Lake
from fleetlake.plans.policies import record_purge
from fleetlake.schemas import (
    ORIGIN_SCHEMA,
    PARTITION_COLUMNS,
    SILVER_SCHEMA,
    is_further,
    sent_name,
)
from fleetlake.sources import files
from fleetlake.sources.literal import create_empty_table
from fleetlake.sources.parquet import store_table
from fleetlake.sources.reports import serialize_nested_columns
from fleetlake.sources.scope import Scope
from fleetlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def list_stored_fields(lake: Lake) -> list[str]:
    """Return the original source names of the message fields across all bronze files."""
    stored_schema = lake.bronze.required().with_stored_columns().schema
    metadata_cols = ("received_at", *ORIGIN_SCHEMA.names, *PARTITION_COLUMNS)
    return list(
        dict.fromkeys(
            sent_name(field)
            for field in stored_schema
            if field.name not in metadata_cols
        )
    )


def write_injection_report(
    lake: Lake,
    scan: InjectionScan = STANDARD_SCAN,
    date: str | dt.date | None = None,
    hour: int | None = None,
) -> ReportOutcome:
    """Write one row per bronze message and matching column, with the full raw message as evidence.

    Bronze is scanned because cleaning drops messages without a vin, which may include attacks. The
    scan can target any stored field, and the report includes them all. Unknown fields are rejected.
    """
    scope = Scope.parse(date, hour)
    bronze = lake.bronze.required().with_stored_columns([scope])
    if not set(scan.columns) <= set(map(sent_name, bronze.schema)):
        bronze = bronze.with_stored_columns()
    unquoted_cols = {
        f.name: unquote_json_string(col(f.name))
        for f in filter(is_further, bronze.schema)
    }
    matches_df = serialize_nested_columns(
        scan.evidence(bronze.read(scope)).withColumns(unquoted_cols)
    )
    report = Report("sql_injection_report", "reports/sql_injection", matches_df.schema)
    return publish(
        lake, report, matches_df, order=[*PARTITION_COLUMNS, "violating_column"]
    )


def purge_malicious_rows(lake: Lake, scan: InjectionScan = STANDARD_SCAN) -> int:
    """Move malicious rows from silver to `quarantine/hostile` and return their count.

    Only affected partitions are rewritten. The rows remain in bronze, but the scan is recorded as a
    purge policy so that rebuilds and later loads cannot reintroduce matching rows into silver.
    """
    silver = lake.silver
    is_malicious = scan.is_hostile()
    silver.recover()
    malicious_df = materialize(
        silver.read().withColumn("file", input_file_name()).where(is_malicious), "hits"
    )
    record_purge(lake, scan)
    partition_stats = (
        malicious_df.groupBy(*PARTITION_COLUMNS)
        .agg(count("*"), F.max(xxhash64("file")))
        .collect()
    )
    if not partition_stats:
        return 0
    dates, hours, counts, file_hashes = zip(*partition_stats)
    # Derive the ID from the source file names so that a retry overwrites its earlier output.
    purge_id = sum(file_hashes) % 2**63
    quarantine_path = lake.folder("quarantine", "hostile", f"purge={purge_id}")
    store_table(malicious_df.drop("file").hint("rebalance"), quarantine_path)
    partitions = list(map(Scope.of_partition, dates, hours))
    silver.rewrite(partitions, silver.read(partitions).where(~is_malicious))
    purged_count = sum(counts)
    log.info("purged %d rows from %d partitions", purged_count, len(partitions))
    return purged_count


def read_purged_rows(lake: Lake) -> DataFrame:
    """Read the quarantined silver rows from all purges."""
    path = lake.folder("quarantine", "hostile")
    if not files.exists(lake.spark, path):
        return create_empty_table(lake.spark, SILVER_SCHEMA)
    return (
        lake.spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_SCHEMA.names)
    )

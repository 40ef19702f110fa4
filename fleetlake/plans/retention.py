"""Expire old messages while preserving each vehicle's last known state."""

import datetime as dt
import logging

from pyspark.sql.functions import col, lit

from fleetlake.operators.cleaning import clean
from fleetlake.operators.joins import union_by_name
from fleetlake.operators.state import select_last_state_candidates
from fleetlake.plans.backfill import reset_progress
from fleetlake.plans.lake import Lake
from fleetlake.plans.policies import apply_policies
from fleetlake.sources.layer import Layer
from fleetlake.sources.scope import Scope

log = logging.getLogger(__name__)


def apply_retention(lake: Lake, run_date: str | dt.date, age_days: int) -> None:
    """Archive bronze and delete silver rows dated more than `age_days` before `run_date`.

    Files of undated and newer messages are left untouched. Last-state records from the expiring
    rows are saved first. Each step is either idempotent or journalled, so a rerun or restart
    neither loses nor duplicates rows.
    """
    if age_days < 0:
        raise ValueError("the age must not be negative")
    cutoff = Scope.parse(run_date).date - dt.timedelta(days=age_days)
    bronze_scopes = _dates_before(lake.bronze.required(), cutoff)
    silver_scopes = _dates_before(lake.silver, cutoff)
    if not bronze_scopes and not silver_scopes:
        return

    state_layer = lake.expired_states
    state_layer.recover()
    # Include bronze: silver may lag behind it, and archived rows can no longer be backfilled.
    expiring_dfs = [
        lake.silver.read(silver_scopes),
        apply_policies(lake, clean(lake.bronze.read(bronze_scopes))),
    ]
    null_partition_cols = {
        "date": lit(None).cast("date"),
        "hour": lit(None).cast("int"),
    }
    candidates_df = select_last_state_candidates(
        union_by_name([state_layer.read(), *expiring_dfs])
    ).withColumns(null_partition_cols)
    state_layer.rewrite([Scope(undated=True)], candidates_df)

    reset_progress(lake, bronze_scopes)
    lake.bronze.expire(bronze_scopes, lake.archive)
    lake.silver.expire(silver_scopes)
    log.info("archived %d dates before %s", len(bronze_scopes), cutoff)


def _dates_before(layer: Layer, cutoff: dt.date) -> list[Scope]:
    layer.recover()
    dates_df = layer.read().where(col("date") < cutoff).select("date").distinct()
    return [Scope(date) for (date,) in dates_df.collect()]

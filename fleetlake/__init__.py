"""A medallion (bronze, silver, gold) data lake for vehicle telemetry, built on Spark."""

from fleetlake.operators.injection import InjectionScan
from fleetlake.operators.quality import QualityError
from fleetlake.plans.lake import Lake
from fleetlake.plans.refresh import FetchError, refresh_lake
from fleetlake.session import build_session
from fleetlake.sources.scope import Scope
from fleetlake.sources.service import FetchPlan, HttpService, RecordedService

__all__ = [
    "FetchError",
    "FetchPlan",
    "HttpService",
    "InjectionScan",
    "Lake",
    "QualityError",
    "RecordedService",
    "Scope",
    "build_session",
    "refresh_lake",
]

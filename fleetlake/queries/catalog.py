"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlake.queries import (
    anomalies,
    estimates,
    fastest,
    fleet,
    gold,
    ingestion,
    learning,
    live,
    maintenance,
    movement,
    quality,
    security,
    silver,
    state,
    storage,
)

TOPICS = (
    ingestion,
    silver,
    gold,
    state,
    fastest,
    anomalies,
    security,
    quality,
    maintenance,
    storage,
    movement,
    fleet,
    live,
    estimates,
    learning,
)


@dataclass(frozen=True)
class Query:
    """A query function and its DuckDB SQL equivalent, if it can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Return a Query for each public function in the topic modules, keyed by name."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

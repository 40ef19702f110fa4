"""Scopes select the partitions of a layer that a job reads or rebuilds."""

import datetime as dt
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_date

from fleetlake.functions.clock import epoch_day, epoch_hour
from fleetlake.schemas import PARTITION_COLUMNS

DATE_FORMAT = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Spark's placeholder for a null value in a partition path.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Scope:
    """Selects all partitions, one UTC date, one hour of a date, or the null-date partition."""

    date: dt.date | None = None
    hour: int | None = None
    undated: bool = False

    def __post_init__(self):
        if self.hour is None:
            return
        if self.date is None:
            raise ValueError("an hour needs a date")
        if type(self.hour) is not int or not 0 <= self.hour <= 23:
            raise ValueError(
                f"the hour must be an integer from 0 to 23, not {self.hour!r}"
            )

    @classmethod
    def parse(
        cls, date: str | dt.date | None = None, hour: int | None = None
    ) -> "Scope":
        """Parse a YYYY-MM-DD date and an hour into a scope. Raises ValueError on invalid input."""
        if date is None:
            return cls(None, hour)
        if not re.fullmatch(DATE_FORMAT, str(date)):
            raise ValueError(f"the date must be written YYYY-MM-DD, not {date!r}")
        return cls(dt.date.fromisoformat(str(date)), hour)

    @classmethod
    def of_partition(cls, date: str | dt.date | None, hour: int | None) -> "Scope":
        """Create a scope from partition values. A null date selects the undated partition."""
        return cls(undated=True) if date is None else cls.parse(date, hour)

    @property
    def date_folder(self) -> str:
        """The path of the scope's date folder, relative to the layer root."""
        return f"date={NULL_PARTITION_VALUE if self.undated else self.date}"

    @property
    def folder(self) -> str:
        """The date folder for a whole-date scope, otherwise the partition folder."""
        return (
            self.date_folder
            if self.date and self.hour is None
            else self.partition_folder
        )

    @property
    def partition_folder(self) -> str:
        """The path of a single date/hour partition, relative to the layer root."""
        return f"{self.date_folder}/hour={NULL_PARTITION_VALUE if self.undated else self.hour}"


FULL_SCOPE = Scope()


def build_partition_filter(scopes: Collection[Scope]) -> Column:
    """Build a predicate for `scopes` using only `date` and `hour`, to allow partition pruning."""
    if FULL_SCOPE in scopes:
        return lit(True)
    dated_scopes = [scope for scope in scopes if not scope.undated]
    days = [epoch_day(scope.date) for scope in dated_scopes if scope.hour is None]
    hours = [
        epoch_day(scope.date) * 24 + scope.hour
        for scope in dated_scopes
        if scope.hour is not None
    ]
    date, hour = col("date"), col("hour")
    predicate = unix_date(date).isin(days) | epoch_hour(date, hour).isin(hours)
    return predicate | date.isNull() if len(dated_scopes) < len(scopes) else predicate


def collect_partitions(df: DataFrame) -> list[Scope]:
    """Collect one scope for each distinct date/hour partition in `df`."""
    return [
        Scope.of_partition(*row)
        for row in df.select(*PARTITION_COLUMNS).distinct().collect()
    ]

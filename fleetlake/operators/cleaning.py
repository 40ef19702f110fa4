"""Raw-to-bronze and bronze-to-silver transformations, with reports on dropped or nulled data."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, when

from fleetlake.functions.clock import utc_date, utc_hour
from fleetlake.functions.gears import gear_number, is_unparseable_gear, parse_named_gear
from fleetlake.functions.text import has_text, is_blank, trim_spaces
from fleetlake.schemas import MESSAGE_FIELDS, SILVER_SCHEMA

# Maps raw field names to their silver column names, where they differ.
SILVER_COLUMN_MAPPING = {
    "frontLeftDoorState": "front_left_door_state",
    "wipersState": "wipers_state",
    "gearPosition": "gear_position",
    "driverSeatbeltState": "driver_seatbelt_state",
}


@functools.cache
def _cached_rule_expression(rule: Callable[[Column], Column], column: str) -> Column:
    """Apply `rule` to a column, caching the expression to avoid many JVM calls on every batch."""
    return rule(col(column))


def with_partition_columns(messages: DataFrame) -> DataFrame:
    """Add the UTC `date` and `hour` from the event time; both are null if it is missing."""
    date = _cached_rule_expression(utc_date, "timestamp")
    hour = _cached_rule_expression(utc_hour, "timestamp")
    return messages.withColumns({"date": date, "hour": hour})


def filter_has_vin(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-blank VIN. Padded VINs stay untrimmed and count as separate vehicles."""
    return messages.where(_cached_rule_expression(has_text, "vin"))


def filter_has_timestamp(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null timestamp, without validating its value."""
    return messages.where(col("timestamp").isNotNull())


def filter_moving(messages: DataFrame) -> DataFrame:
    """Keep messages with a velocity above 0."""
    return messages.where(col("velocity") > 0)


def with_trimmed_manufacturer(messages: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from `manufacturer`."""
    return messages.withColumn(
        "manufacturer", _cached_rule_expression(trim_spaces, "manufacturer")
    )


def with_integer_gear(messages: DataFrame) -> DataFrame:
    """Parse `gearPosition` as an integer; unparseable values become null."""
    return messages.withColumn(
        "gearPosition", _cached_rule_expression(gear_number, "gearPosition")
    )


def to_silver_schema(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and select columns to match the silver schema, followed by the columns in `keep`."""
    return bronze.withColumnsRenamed(SILVER_COLUMN_MAPPING).select(
        *SILVER_SCHEMA.names, *keep
    )


def clean(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Transform bronze rows to silver. Stateless, so it supports batch and streaming input."""
    return to_silver_schema(
        with_integer_gear(with_trimmed_manufacturer(filter_has_vin(bronze))), keep
    )


def find_cleaning_issues(messages: DataFrame) -> DataFrame:
    """Return one raw row per message and `reason` for which cleaning drops it or nulls a value."""
    vin = col("vin")
    checks = {
        "blank_vin": is_blank(vin),
        "no_timestamp": col("timestamp").isNull(),
        "unreadable_gear": is_unparseable_gear(col("gearPosition")),
    }
    reasons = array(*[when(condition, reason) for reason, condition in checks.items()])
    return messages.select(
        *MESSAGE_FIELDS,
        explode(reasons).alias("reason"),
        has_text(vin).alias("in_silver")
    ).where(col("reason").isNotNull())


def summarize_raw_gears(messages: DataFrame) -> DataFrame:
    """Return each distinct raw gear with its parsed value, category and message count."""
    raw_gear = col("raw_gear")
    kind = (
        when(raw_gear.isNull(), "missing")
        .when(parse_named_gear(raw_gear).isNotNull(), "named")
        .when(is_unparseable_gear(raw_gear), "unreadable")
        .otherwise("number")
    )
    return (
        messages.groupBy(col("gearPosition").alias("raw_gear"))
        .agg(count("*").alias("messages"))
        .select(
            raw_gear,
            gear_number(raw_gear).alias("gear_position"),
            kind.alias("kind"),
            "messages",
        )
    )

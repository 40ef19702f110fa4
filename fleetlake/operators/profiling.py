"""Feed and layer monitoring: column profiles, arrival delays and row counts per partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    pmod,
    struct,
    try_subtract,
    unix_millis,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from fleetlake.functions.clock import DAY_MS, HOUR_MS, received_date, received_hour
from fleetlake.functions.gears import is_unparseable_gear
from fleetlake.functions.text import is_blank, is_padded
from fleetlake.operators.cleaning import filter_has_timestamp
from fleetlake.operators.joins import null_safe_join, union_by_name
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.schemas import MESSAGE_SCHEMA, PARTITION_COLUMNS


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts and max string length per received date and field.

    Fields are unpivoted into one column per data type so a single aggregation covers them all.
    """

    def to_typed_struct(index: int, field: StructField) -> Column:
        field_type = {StringType(): "string", DoubleType(): "double"}.get(
            field.dataType, "long"
        )
        typed_cols = [
            (col(field.name) if dtype == field_type else lit(None))
            .cast(dtype)
            .alias(dtype)
            for dtype in ("string", "double", "long")
        ]
        return struct(lit(index).alias("field_no"), *typed_cols)

    fields = array(
        *[to_typed_struct(index, field) for index, field in enumerate(MESSAGE_SCHEMA)]
    )
    unpivoted_df = raw_df.withColumn("received_date", received_date()).select(
        "received_date", inline(fields)
    )
    is_null = col("string").isNull() & col("double").isNull() & col("long").isNull()
    profiles_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("received_date", "field_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length("string")).alias("max_length"),
        )
    )
    name = get(lit(MESSAGE_SCHEMA.names), col("field_no"))
    return profiles_df.withColumn("field_no", name).withColumnRenamed(
        "field_no", "column_name"
    )


def compute_lateness(raw_df: DataFrame) -> DataFrame:
    """Summarise the delay between event time and arrival time per received hour."""
    hour_keys = ["received_date", "received_hour"]
    event_ms = col("timestamp")
    received_ms = unix_millis("received_at")
    delay = col("delay")
    delays_df = filter_has_timestamp(raw_df).select(
        received_date(),
        received_hour(),
        # Use the maximum long value if extreme clock skew makes the delay overflow 64 bits.
        coalesce(try_subtract(received_ms, event_ms), lit(2**63 - 1)).alias("delay"),
        pmod(received_ms, lit(HOUR_MS)).alias("into_hour"),
        pmod(received_ms, lit(DAY_MS)).alias("into_day"),
    )
    counts_df = delays_df.groupBy(*hour_keys).agg(
        count("*").alias("messages"),
        count_if(delay < 0).alias("ahead"),
        count_if(delay > col("into_hour")).alias("in_earlier_hour"),
        count_if(delay > col("into_day")).alias("in_earlier_day"),
    )
    quantiles = {"p50_delay_ms": 0.5, "p95_delay_ms": 0.95, "max_delay_ms": 1}
    quantiles_df = exact_quantiles(
        delays_df, "delay", quantiles, by=hour_keys, interpolate=False
    )
    return null_safe_join(counts_df, quantiles_df.drop("readings"), hour_keys)


def count_feed_violations(raw_df: DataFrame) -> DataFrame:
    """Count violations by type per received hour. Supports batch and streaming input."""
    return raw_df.groupBy(received_date(), received_hour()).agg(
        count("*").alias("messages"),
        count_if(is_blank(col("vin"))).alias("blank_vins"),
        count_if(is_padded(col("manufacturer"))).alias("padded_manufacturers"),
        count_if(is_unparseable_gear(col("gearPosition"))).alias("unreadable_gears"),
        count_if(col("timestamp").isNull()).alias("null_timestamps"),
        count_if(col("velocity").isNull()).alias("null_velocities"),
    )


def count_rows_per_partition(df: DataFrame, count_col: str) -> DataFrame:
    """Return the row count of each partition in a column named `count_col`."""
    return df.groupBy(*PARTITION_COLUMNS).agg(count("*").alias(count_col))


def combine_partition_counts(*count_dfs: DataFrame) -> DataFrame:
    """Combine per-partition counts into one DataFrame, using 0 for missing partitions."""
    union_df = union_by_name(count_dfs)
    count_cols = [name for name in union_df.columns if name not in PARTITION_COLUMNS]
    return union_df.groupBy(*PARTITION_COLUMNS).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    )


def reconcile_layers(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Count rows missing from silver per bronze partition, excluding those dropped by cleaning."""
    expected_df = bronze_df.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("bronze_rows"),
        count_if(is_blank(col("vin"))).alias("blank_vin_rows"),
    )
    missing_rows = col("bronze_rows") - col("blank_vin_rows") - col("silver_rows")
    status = (
        when(missing_rows == 0, "complete")
        .when(col("silver_rows") == 0, "absent")
        .otherwise("stale")
    )
    return (
        combine_partition_counts(
            expected_df, count_rows_per_partition(silver_df, "silver_rows")
        )
        .where(col("bronze_rows") > 0)
        .withColumns({"missing_rows": missing_rows, "status": status})
    )

"""Input table schemas and readers. Each table is a file or folder at `data_dir/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from fleetlake.schemas import DELIVERY_SCHEMA, RESPONSE_SCHEMA, build_schema

TABLE_SCHEMAS = {
    "vehicle_messages": DELIVERY_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "state_lookups": build_schema(
        lookup_id=LongType(), vin=StringType(), as_of_ms=LongType()
    ),
    "reviewed_values": build_schema(
        review_id=LongType(),
        flagged_at=TimestampType(),
        field_name=StringType(),
        field_value=StringType(),
        hostile=BooleanType(),
    ),
    "injection_patterns": build_schema(
        pattern_id=LongType(), pattern_name=StringType(), regex=StringType()
    ),
    "anomaly_rules": build_schema(
        rule_id=LongType(),
        anomaly_type=StringType(),
        field_name=StringType(),
        manufacturer=StringType(),
        min_value=DoubleType(),
        max_value=DoubleType(),
    ),
    "refresh_requests": build_schema(
        request_id=LongType(), scope_date=StringType(), scope_hour=IntegerType()
    ),
}

# Approximate input per core in each micro-batch of a backlog, to limit reprocessing on restart.
BATCH_BYTES_PER_CORE = 512 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing files, followed by newly added ones."""
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )

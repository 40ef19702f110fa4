"""CSV report I/O. Values must round-trip exactly because reports are used as evidence."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    monotonically_increasing_id,
    to_json,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from fleetlake.sources.scratch import materialize

# Values may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 250_000

# RFC 4180 quoting without trimming. By default Spark trims, and escapes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Convert array, map and struct columns to JSON strings, since CSV does not support them."""
    nested_fields = [
        f for f in df.schema if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]
    return df.withColumns({field.name: to_json(field.name) for field in nested_fields})


def sort_for_report(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort `df` globally. Columns given by name sort ascending with nulls last."""
    sort_keys = [asc_nulls_last(key) if isinstance(key, str) else key for key in order]
    # A global sort reads its input twice (once to sample it) and sends equal keys to one task.
    # Materializing avoids recomputing the input, and the row ID lets skewed keys be split.
    indexed_df = materialize(
        df.withColumn("_row", monotonically_increasing_id()), "report-rows"
    )
    return indexed_df.orderBy(*sort_keys, "_row").drop("_row")


def write_report(df: DataFrame, path: str, order: Sequence[str | Column] = ()) -> int:
    """Overwrite the report in the folder `path` and return its row count.

    Every part file has a header, even in an empty report. Reading the files in name order yields
    rows sorted by `order`.
    """
    if order:
        df = sort_for_report(df, order)
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    return observation.get["rows"]


def read_report(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read a report, inferring the schema if none is given.

    The files distinguish empty strings (`""`) from nulls (unquoted empty fields). `empty_as_null`
    reads both as null, as most CSV tools do.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True)
    if not empty_as_null:
        # Only unquoted empty fields are parsed as this sentinel, so only they become null.
        reader = reader.option("nullValue", f"null-{uuid.uuid4().hex}")
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_report_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every column in the report's header as a string, so values round-trip unchanged."""
    return read_report(
        spark, path, spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).schema
    )

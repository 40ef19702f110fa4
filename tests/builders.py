"""Test data builders. All messages, VINs and injection payloads are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fleetlake.operators.cleaning import clean, with_partition_columns
from fleetlake.sources.literal import create_small_table
from fleetlake.sources.tables import TABLE_SCHEMAS

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# 2026-03-16 17:00 UTC in Unix milliseconds.
T0 = 1_773_680_400_000


def millis_to_datetime(millis: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(milliseconds=millis)


def message(vin: str | None = "V1", timestamp: int | None = T0, **fields) -> dict:
    """Build a vehicle message with valid defaults and optional field overrides."""
    return {
        "vin": vin,
        "manufacturer": "Maker",
        "year": 2020,
        "model": "Model",
        "latitude": 48.0,
        "longitude": 11.0,
        "timestamp": timestamp,
        "velocity": 50,
        "frontLeftDoorState": "LOCKED",
        "wipersState": False,
        "gearPosition": "3",
        "driverSeatbeltState": "LOCKED",
        "received_at": millis_to_datetime(T0),
        **fields,
    }


def make_response_body(*messages: dict) -> str:
    """Serialize messages as a JSON response body, omitting `received_at`."""
    return json.dumps(
        [{k: v for k, v in m.items() if k != "received_at"} for m in messages]
    )


def make_response(
    response_id: int, body: str | None, run_id: int = 1, **fields
) -> dict:
    """Build an `api_responses` row with the given body."""
    return {
        "response_id": response_id,
        "run_id": run_id,
        "request_no": response_id,
        "requested_at": millis_to_datetime(T0 + response_id),
        "amount": 2,
        "status_code": 200,
        "body": body,
        **fields,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_deliveries_df(spark: SparkSession, *messages: dict) -> DataFrame:
    return make_input_df(spark, "vehicle_messages", messages)


def silver_rows(spark: SparkSession, *messages: dict) -> DataFrame:
    return clean(with_partition_columns(make_deliveries_df(spark, *messages)))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_table(spark, rows, DataType.fromDDL(schema))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or "*")).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(layer_dir: str) -> set[str]:
    """Return the relative paths of a layer's Parquet files. Rewritten files get new names."""
    return {
        str(path.relative_to(layer_dir))
        for path in Path(layer_dir).glob("date=*/hour=*/*.parquet")
    }

"""Schemas for messages, lake layers and gold reports."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base` followed by the given nullable columns."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


MESSAGE_SCHEMA = build_schema(
    vin=StringType(),
    manufacturer=StringType(),
    year=LongType(),
    model=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    timestamp=LongType(),
    velocity=LongType(),
    frontLeftDoorState=StringType(),
    wipersState=BooleanType(),
    gearPosition=StringType(),
    driverSeatbeltState=StringType(),
)
MESSAGE_FIELDS = tuple(MESSAGE_SCHEMA.names)


def select_message_fields(*names: str) -> StructType:
    """Return a subset of the message schema so jobs can skip parsing unused fields."""
    return StructType([MESSAGE_SCHEMA[name] for name in names])


def undeclared_field(column_name: str, json_key: str) -> StructField:
    """Define a string column that holds an undeclared message field of any type as raw JSON."""
    return StructField(column_name, StringType(), metadata={"json_key": json_key})


def is_further(field: StructField) -> bool:
    """Return whether the field was created by `undeclared_field`."""
    return "json_key" in field.metadata


def sent_name(field: StructField) -> str:
    """Return the field's JSON key in the API payload."""
    return field.metadata.get("json_key", field.name)


# A message plus the time the collector received it.
DELIVERY_SCHEMA = build_schema(MESSAGE_SCHEMA, received_at=TimestampType())

# One request to the message API and its response.
RESPONSE_SCHEMA = build_schema(
    response_id=LongType(),
    run_id=LongType(),
    request_no=IntegerType(),
    requested_at=TimestampType(),
    amount=IntegerType(),
    status_code=IntegerType(),
    body=StringType(),
)

# Lineage of a streamed message: its source response and its position in that response.
ORIGIN_SCHEMA = build_schema(response_id=LongType(), element_no=IntegerType())

PARTITION_COLUMNS = ("date", "hour")

BRONZE_SCHEMA = build_schema(DELIVERY_SCHEMA, date=DateType(), hour=IntegerType())

SILVER_SCHEMA = build_schema(
    vin=StringType(),
    manufacturer=StringType(),
    year=LongType(),
    model=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    timestamp=LongType(),
    velocity=LongType(),
    front_left_door_state=StringType(),
    wipers_state=BooleanType(),
    gear_position=IntegerType(),
    driver_seatbelt_state=StringType(),
    date=DateType(),
    hour=IntegerType(),
)

LAST_STATE_SCHEMA = build_schema(
    vin=StringType(),
    last_reported_timestamp=LongType(),
    front_left_door_state=StringType(),
    wipers_state=BooleanType(),
)

TOP_FASTEST_SCHEMA = build_schema(
    vin=StringType(), date_hour=StringType(), top_velocity=LongType()
)

ANOMALIES_SCHEMA = build_schema(
    vin=StringType(),
    manufacturer=StringType(),
    model=StringType(),
    year=LongType(),
    anomaly_type=StringType(),
    detail=StringType(),
)

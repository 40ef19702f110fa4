"""Extract raw messages from service responses and audit requests, runs and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    every,
    explode,
    inline,
    lit,
    map_entries,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from fleetlake.functions import pages
from fleetlake.functions.clock import epoch_hour, utc_date, utc_hour
from fleetlake.operators.joins import union_by_name
from fleetlake.operators.timeline import Timeline
from fleetlake.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_FIELDS,
    PARTITION_COLUMNS,
    is_further,
    select_message_fields,
    sent_name,
)
from fleetlake.sources.scratch import materialize


def delivered_count() -> Column:
    """Return the number of messages in a response, or null if the response is invalid.

    A response is valid if its status is below 400 and its body is a JSON array of objects.
    """
    return when(col("status_code") < 400, pages.page_size(col("body")))


def _valid_response_body() -> Column:
    return when(delivered_count().isNotNull(), col("body"))


def extract_messages(
    responses: DataFrame, schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Explode valid responses into one row per raw message, matching fields by name.

    Adds `response_id`, `element_no` (1-based) and `received_at` (the request time). Extend
    `schema` to keep newer fields, which are null for pages that predate them.
    """
    elements = responses.where(col("status_code") < 400).select(
        "response_id",
        "requested_at",
        posexplode(pages.parse_page_elements(col("body"), schema)).alias(
            "index", "element"
        ),
    )
    return elements.select(
        "response_id",
        (col("index") + 1).alias("element_no"),
        *pages.extract_element_fields(col("element"), schema),
        col("requested_at").alias("received_at"),
    )


def undeclared_keys(schema: StructType) -> Column:
    """Return a response's populated keys that are not in `schema`, or null if it is invalid.

    A message's own `date` and `hour` are ignored, as those names are used by partition columns.
    """
    keys = when(col("status_code") < 400, pages.page_keys(col("body")))
    return array_except(keys, lit([*schema.names, *PARTITION_COLUMNS]))


def flatten_extra_fields(bronze: DataFrame) -> DataFrame:
    """Flatten the extra fields into one row per string, number or boolean, at any depth.

    Returns `vin`, `timestamp`, `field_name`, `path` (slash-separated keys and 1-based array indices
    within the field), and the value in `text_value`, `number_value` or `boolean_value`. Each
    nesting level takes one pass over the remaining nested values.
    """
    value, path = col("value"), col("path")
    extra_fields = filter(is_further, bronze.schema)
    entries = [
        struct(lit(sent_name(f)), col(f.name).alias("value")) for f in extra_fields
    ]
    entries = array(*entries).cast("array<struct<field_name: string, value: string>>")
    level = (
        bronze.select("vin", "timestamp", inline(entries))
        .where(value.isNotNull())
        .withColumns(
            {"value": try_parse_json(value), "path": array().cast("array<string>")}
        )
    )
    array_entries = transform(
        value.try_cast("array<variant>"),
        lambda item, index: struct(
            (index + 1).cast("string").alias("key"), item.alias("value")
        ),
    )
    children = coalesce(
        array_entries, map_entries(value.try_cast("map<string, variant>"))
    )
    levels = [level]
    while not level.where(children.isNotNull()).isEmpty():
        child_columns = {
            "value": col("child.value"),
            "path": array_append(path, col("child.key")),
        }
        exploded = (
            level.withColumn("child", explode(children))
            .withColumns(child_columns)
            .drop("child")
        )
        materialized = materialize(
            exploded.withColumn("value", to_json(value)), "nested-values"
        )
        levels.append(level := materialized.withColumn("value", try_parse_json(value)))

    value_type = substring_index(schema_of_variant(value), "(", 1)
    scalar_columns = {
        "text_value": when(value_type == "STRING", value.try_cast("string")),
        "number_value": when(
            value_type.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
        ),
        "boolean_value": when(value_type == "BOOLEAN", value.try_cast("boolean")),
    }
    flattened = (
        union_by_name(levels)
        .withColumns({"path": array_join(path, "/"), **scalar_columns})
        .drop("value")
    )
    return flattened.dropna(how="all", subset=list(scalar_columns))


def audit_requests(responses: DataFrame) -> DataFrame:
    """Return each request's outcome and progress, up to and including its run's first failure."""
    message_count = col("messages")
    requests = materialize(
        responses.select(
            "response_id",
            "run_id",
            "request_no",
            "amount",
            delivered_count().alias("messages"),
        ),
        "requests",
    )
    failure_flag = message_count.isNull().cast("long")
    timeline = Timeline(
        "run_id", "request_no", tiebreak=("response_id",), block=100_000
    )
    running_totals = timeline.running(
        requests,
        F.sum,
        {"requested_so_far": col("amount").cast("long"), "failures": failure_flag},
    )
    outcome = (
        when(message_count.isNull(), "failed")
        .when(message_count < col("amount"), "short")
        .otherwise("full")
    )
    return running_totals.where(col("failures") == failure_flag).select(
        *requests.columns, outcome.alias("outcome"), "requested_so_far"
    )


def summarize_runs(responses: DataFrame) -> DataFrame:
    """Return each run's acceptance status, request totals, and ingested row and partition counts."""
    schema = select_message_fields("timestamp")
    elements = when(
        col("status_code") < 400, pages.parse_page_elements(col("body"), schema)
    )
    timestamps = transform(
        elements, lambda element: pages.extract_element_fields(element, schema)[0]
    )
    parsed_responses = responses.select("run_id", "amount", timestamps.alias("times"))
    hours = transform("times", lambda ts: epoch_hour(utc_date(ts), utc_hour(ts)))
    response_partitions = parsed_responses.select(
        "run_id",
        "amount",
        array_size("times").alias("messages"),
        posexplode_outer(array_distinct(hours)).alias("index", "hour"),
    )

    def sum_once_per_response(value: Column) -> Column:
        return F.sum(when(coalesce("index", lit(0)) == 0, value))

    is_accepted = every(col("messages").isNotNull())
    return response_partitions.groupBy("run_id").agg(
        is_accepted.alias("accepted"),
        sum_once_per_response(lit(1)).alias("requests"),
        sum_once_per_response(col("amount")).alias("requested"),
        when(is_accepted, sum_once_per_response(col("messages")))
        .otherwise(0)
        .alias("rows_ingested"),
        when(is_accepted, count_distinct("hour")).otherwise(0).alias("partition_count"),
    )


def summarize_schema_drift(responses: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times for each key and JSON type."""
    entries = responses.select(
        "requested_at",
        explode(pages.parse_tagged_objects(_valid_response_body())).alias("element"),
    ).select("requested_at", inline(pages.deduplicate_entries(col("element"))))
    json_type = pages.json_type(substring("value", 1, 1))
    field_name = pages.strip_string_tag(col("field_name"))
    return (
        entries.groupBy(col("key").alias("field_name"), json_type.alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
        .withColumns(
            {"field_name": field_name, "expected": field_name.isin(*MESSAGE_FIELDS)}
        )
    )

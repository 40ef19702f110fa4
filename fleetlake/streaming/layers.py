"""Streaming ingestion into the bronze and silver layers.

Streams append regular data files, exactly once per batch. While a stream is stopped, its layers can
therefore be compacted, purged and rebuilt like any other, and the stream can resume afterwards.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from fleetlake.operators.cleaning import clean, filter_has_vin, with_partition_columns
from fleetlake.operators.ingest import extract_messages, undeclared_keys
from fleetlake.operators.quality import enforce_checks, silver_checks
from fleetlake.plans.bronze import merge_deliveries
from fleetlake.plans.lake import Lake
from fleetlake.plans.policies import get_purge_condition, exclude_erased
from fleetlake.schemas import ORIGIN_SCHEMA, PARTITION_COLUMNS
from fleetlake.session import SMALL_SPLIT_SETTINGS, preferring
from fleetlake.sources.fields import register_fields
from fleetlake.sources.layer import Layer, rebalance_partitions
from fleetlake.sources.parquet import store_table
from fleetlake.sources.scratch import temporary_tables
from fleetlake.streaming.runner import StreamJob, start


def ingest_responses(
    lake: Lake, responses: DataFrame, interval: str | None = None
) -> StreamJob:
    """Write messages from valid responses to bronze and quarantine invalid responses.

    Each message keeps all its fields, its `response_id` and its `element_no`. An invalid response
    does not affect other responses.
    """
    bronze = Layer(
        lake.spark, lake.bronze.path, StructType([*ORIGIN_SCHEMA, *lake.bronze.schema])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = col("keys").isNull()
        summary_df = batch_df.withColumn("keys", undeclared_keys(lake.message_schema))
        with temporary_tables() as stage:
            summary_df = stage(
                summary_df.withColumn("body", when(is_invalid, col("body"))), "pages"
            )
            extra_fields = register_fields(bronze, summary_df)
            invalid_df = summary_df.where(is_invalid).drop("keys")
            if not invalid_df.isEmpty():
                store_table(
                    invalid_df,
                    lake.folder("quarantine", "responses", f"batch={batch_id}"),
                )
        messages_df = extract_messages(
            batch_df, StructType([*lake.message_schema, *extra_fields])
        )
        bronze_df = rebalance_partitions(
            with_partition_columns(exclude_erased(lake, messages_df))
        )
        bronze.widened(extra_fields).append_once(bronze_df, "bronze", batch_id)

    writer = responses.writeStream.foreachBatch(process_batch)
    return StreamJob([start(lake, "bronze", writer, interval)], bronze.read)


def clean_deliveries(
    lake: Lake, deliveries: DataFrame, interval: str | None = None
) -> StreamJob:
    """Clean messages and append them to silver; late messages go to their event-time partition.

    A batch that fails a silver quality check is not committed and stops the stream.
    """
    writer = deliveries.writeStream.foreachBatch(
        lambda batch_df, batch_id: _add_to_silver(
            lake, _prepare_bronze_rows(lake, batch_df), "silver", batch_id
        )
    )
    return StreamJob([start(lake, "silver", writer, interval)], lake.silver.read)


def ingest_to_layers(
    lake: Lake,
    deliveries: DataFrame,
    interval: str | None = None,
    after_batch: Callable[[int], None] = lambda batch_id: None,
) -> StreamJob:
    """Append raw messages to bronze and cleaned messages to silver, as in `clean_deliveries`.

    `after_batch` runs once a batch is committed to both layers. If it raises, the stream stops and
    replays that batch on restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Clustering messages by vehicle greatly improves compression, including in later rewrites.
        incoming_df = _prepare_bronze_rows(lake, batch_df).sortWithinPartitions(
            *PARTITION_COLUMNS, "vin", "timestamp"
        )
        new_files = lake.bronze.append_once(incoming_df, "layers", batch_id)
        # The new files are already rebalanced. A replay writes none, and the originals may be gone.
        bronze_df = lake.bronze.read_files(new_files) if new_files else incoming_df
        _add_to_silver(lake, bronze_df, "layers", batch_id)
        after_batch(batch_id)

    writer = deliveries.writeStream.foreachBatch(process_batch)
    return StreamJob([start(lake, "layers", writer, interval)], lake.silver.read)


def _prepare_bronze_rows(lake: Lake, deliveries: DataFrame) -> DataFrame:
    return rebalance_partitions(
        with_partition_columns(exclude_erased(lake, deliveries))
    )


def _add_to_silver(
    lake: Lake, bronze_df: DataFrame, stream_name: str, batch_id: int
) -> None:
    cleaned_df = clean(bronze_df)
    purge_condition = get_purge_condition(lake)
    # If silver committed this batch before the purge, the purge quarantined its malicious rows.
    if purge_condition is not None and not lake.silver.has_batch(stream_name, batch_id):
        lake.held_out.append_once(
            cleaned_df.where(purge_condition), stream_name, batch_id
        )
        cleaned_df = cleaned_df.where(~purge_condition)
    lake.silver.append_once(
        cleaned_df,
        stream_name,
        batch_id,
        lambda written_df: enforce_checks(written_df, silver_checks(), "silver"),
    )


def pass_on_once(
    lake: Lake, deliveries: DataFrame, interval: str | None = None
) -> StreamJob:
    """Deduplicate messages that have a VIN, storing the first delivery of each.

    Each batch is deduplicated against the output partitions it touches. Duplicates are therefore
    detected however late they arrive, without keeping every message in the state store.
    """
    output_layer = lake.first_deliveries

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_tables() as stage:
            merge_deliveries(output_layer, exclude_erased(lake, batch_df), stage)

    writer = filter_has_vin(deliveries).writeStream.foreachBatch(process_batch)
    # A file source plans each batch's splits from the reader's session config, not the query's copy.
    with ExitStack() as settings_stack:
        settings_stack.enter_context(
            preferring(deliveries.sparkSession, SMALL_SPLIT_SETTINGS)
        )
        query = start(lake, "first_deliveries", writer, interval)
        return StreamJob(
            [query], output_layer.read, on_stop=settings_stack.pop_all().close
        )

"""Corpus-wide counts of keys, such as words or byte n-grams, and per-text sums of lookup values."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from fleetlake.llm.arrays import lengths_to_offsets, to_list_array
from fleetlake.llm.chunks import iter_text_chunks
from fleetlake.sources.scratch import materialize

# Returns the concatenated 64-bit keys of all texts and the key count per text (at least one).
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Above this many entries, a task merges its partial counts and flushes them if over half remain.
MAX_TASK_KEYS = 2**20

# Maximum number of keys to broadcast per lookup table, at 16 bytes each.
MAX_BROADCAST_KEYS = 2**20


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup `table` (`key`, `count`, `value`) and its key extractor."""

    table: DataFrame
    keys_of: KeyExtractor


def count_keys(texts_df: DataFrame, keys_of: KeyExtractor) -> DataFrame:
    """Return each `key` in the texts (`text`, `held_out`). Its `count` excludes held-out texts."""
    partial_counts_df = texts_df.select("text", "held_out").mapInArrow(
        partial(_count_partition_keys, keys_of=keys_of), "key long, count long"
    )
    return materialize(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count")), "counts"
    )


def sum_lookup_values(
    texts_df: DataFrame,
    lookups: Mapping[str, Lookup],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace `text` with three columns per lookup: `<name>_keys`, `<name>_found` and `<name>_sum`.

    These hold the text's key count, the number of keys matched in the table, and the sum of their
    values. The most frequent keys use a size-limited broadcast and the rest use a join. This
    supports tables of any size, keeps hot keys out of the join, and never shuffles the texts.
    """
    heads = {
        name: (
            lookup.keys_of,
            _broadcast_frequent_keys(lookup.table, max_broadcast_keys),
        )
        for name, lookup in lookups.items()
    }
    ddl_template = "{0}_keys long, {0}_found long, {0}_sum double, {0}_rare array<long>"
    schema = ", ".join(
        [texts_df.drop("text").schema.toDDL(), *map(ddl_template.format, lookups)]
    )
    partial_sums_df = texts_df.mapInArrow(
        partial(_sum_broadcast_values, heads=heads), schema
    )
    result_df = staged_df = materialize(
        partial_sums_df.withColumn("_row", monotonically_increasing_id()), "sums"
    )
    for name, lookup in lookups.items():
        rare_sums_df = (
            staged_df.select("_row", explode(f"{name}_rare").alias("key"))
            .join(lookup.table, "key")
            .groupBy("_row")
            .agg(count("*").alias("_found"), F.sum("value").alias("_sum"))
        )
        totals = {
            name + suffix: col(name + suffix) + zeroifnull(suffix)
            for suffix in rare_sums_df.columns[1:]
        }
        result_df = result_df.join(rare_sums_df, "_row", "left").withColumns(totals)
        result_df = result_df.drop("_found", "_sum", f"{name}_rare")
    return result_df.drop("_row")


def _aggregate_counts(keys: pa.Array, weights: np.ndarray) -> pa.RecordBatch:
    encoded = keys.dictionary_encode()
    counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
    return pa.record_batch({"key": encoded.dictionary, "count": counts})


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(partial_counts)
    return _aggregate_counts(combined["key"], combined["count"].to_numpy())


def _count_partition_keys(
    batches: Iterator[pa.RecordBatch], keys_of: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for chunk in iter_text_chunks(batches):
        keys, lengths = keys_of(chunk["text"])
        partial_counts.append(
            _aggregate_counts(
                pa.array(keys), np.repeat(~np.asarray(chunk["held_out"]), lengths)
            )
        )
        if sum(map(len, partial_counts)) > MAX_TASK_KEYS:
            partial_counts = [_merge_counts(partial_counts)]
            if len(partial_counts[0]) > MAX_TASK_KEYS // 2:
                yield partial_counts.pop()
    if partial_counts:
        yield _merge_counts(partial_counts)


def _broadcast_frequent_keys(lookup_df: DataFrame, limit: int) -> Broadcast:
    """Broadcast up to `limit` keys and their values, in whole frequency buckets, highest first."""
    frequency_bucket = floor(4 * log2(col("count") + 1))
    selected_buckets, remaining = [], limit
    for bucket, n_keys in sorted(
        lookup_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining -= n_keys
        if remaining >= 0:
            selected_buckets.append(bucket)
    frequent = (
        lookup_df.where(frequency_bucket.isin(selected_buckets))
        .select("key", "value")
        .toArrow()
    )
    # Missing keys get index -1, which selects the appended 0.
    values = np.append(frequent["value"].to_numpy(), 0.0)
    return lookup_df.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent["key"].to_numpy()), values)
    )


def _sum_broadcast_values(
    batches: Iterator[pa.RecordBatch],
    heads: Mapping[str, tuple[KeyExtractor, Broadcast]],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        columns = {name: chunk[name] for name in chunk.column_names if name != "text"}
        for name, (keys_of, broadcast) in heads.items():
            frequent_keys, values = broadcast.value
            keys, lengths = keys_of(chunk["text"])
            indices = frequent_keys.get_indexer(keys)
            offsets = lengths_to_offsets(lengths)
            rare_positions = np.flatnonzero(indices < 0)
            n_rare = np.diff(np.searchsorted(rare_positions, offsets))
            columns[f"{name}_keys"] = lengths
            columns[f"{name}_found"] = lengths - n_rare
            columns[f"{name}_sum"] = np.add.reduceat(values[indices], offsets[:-1])
            columns[f"{name}_rare"] = to_list_array(keys[rare_positions], n_rare)
        yield pa.record_batch(columns)

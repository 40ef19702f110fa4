"""Token ids stored as Parquet list columns, laid out so readers fetch only the pages they need.

Under the root directory, `shards` has one sorted file per `doc_id` range, with the columns `shard`,
`doc_id`, `offset` (the document's token offset within its shard), `n_tokens` and `ids`. `manifest`
has one row per shard with its `shard_start` and `shard_tokens`. The manifest is written last, so a
directory without one is an incomplete write.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from fleetlake.llm.arrays import lengths_to_offsets, to_list_array
from fleetlake.llm.chunks import CHUNK_BYTES, iter_text_chunks
from fleetlake.llm.corpus import select_id_and_text
from fleetlake.llm.encoding import TextEncoder
from fleetlake.session import JOB_SETTINGS, preferring
from fleetlake.sources.parquet import scanned_bytes
from fleetlake.sources.scratch import materialize

# Target on-disk input size per shard. Larger shards let a task reuse more of its work.
SHARD_BYTES = 128 * 2**20

# Spark's default batch sizes assume small rows, but a document's text or ids take kilobytes.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_SHARD_SCHEMA = "shard int, doc_id long, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, shard_start long, shard_tokens long"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout for token ids. Row groups set task granularity; pages set lookup granularity.

    Dictionary encoding bit-packs ids to the width that a row group's vocabulary requires. Delta
    encoding needs no dictionary page, so lookups read less data.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return options for Spark's Parquet writer, which adds column and offset indexes itself."""
        return {
            "compression": self.compression,
            # Version 2 delta-encodes every integer column that has no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes can vary 1000x, so the writer must check its buffer sizes frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenFileReader:
    """Reads the token files under `path`."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        """Read the shard rows as stored."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def manifest(self) -> DataFrame:
        """Read each shard's token count and start offset in the global token stream."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its global `start` offset, `n_tokens` and `ids`.

        Dropping `ids` reads only metadata, and filtering on `doc_id` reads only matching pages.
        """
        return self._located(self.shards())

    def checksums(self) -> DataFrame:
        """Read all token ids and return `documents` with `ids` replaced by `ids_crc32`."""
        checksums_df = (
            self.documents().withColumn("ids_crc32", ids_checksum("ids")).drop("ids")
        )
        with preferring(self.spark, SMALL_BATCH_CONF):
            return materialize(checksums_df, "checksums")

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return `documents` sliced to the range `[start, stop)` of the global token stream."""
        shard_start = col("shard_start")
        shard = col("shard")
        offset = col("offset")
        overlaps_range = (shard_start < stop) & (
            shard_start + col("shard_tokens") > start
        )
        entry = struct(shard, shard_start)
        first, last = (
            self.manifest()
            .where(overlaps_range)
            .agg(F.min(entry), F.max(entry))
            .first()
        )
        if first is None or stop <= start:
            return self.documents().limit(0)
        at_or_before_start = (shard == first.shard) & (
            offset <= start - first.shard_start
        )
        (first_offset,) = (
            self.shards().where(at_or_before_start).agg(F.max(offset)).first()
        )
        overlapping_df = self.shards().where(
            (
                (shard > first.shard)
                | ((shard == first.shard) & (offset >= first_offset))
            )
            & (
                (shard < last.shard)
                | ((shard == last.shard) & (offset < stop - last.shard_start))
            )
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return self._located(overlapping_df).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _located(self, df: DataFrame) -> DataFrame:
        start = (col("shard_start") + col("offset")).alias("start")
        return df.join(self.manifest(), "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
    n_shards: int | None = None,
) -> TokenFileReader:
    """Tokenize each `text`, append `end_id`, and write the ids to a new `path` in `doc_id` order.

    Texts are range-partitioned by `doc_id` in a single shuffle and tokenized once. Null or empty
    text produces only `end_id`, and texts are never truncated. Every row is written: null ids sort
    first, and rows with the same id are ordered by text hash and may span several shards. Other
    columns are ignored, and empty input produces files with no rows.
    """
    reader = TokenFileReader(documents.sparkSession, path)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Break ties between identical rows by input partition id, which is stable across task retries.
    tiebreakers = {"variant": xxhash64("text"), "origin": spark_partition_id()}
    shards = (
        select_id_and_text(documents)
        .withColumns(tiebreakers)
        .repartitionByRange(
            n_shards or estimate_shard_count(documents), "doc_id", *tiebreakers
        )
        .sortWithinPartitions("doc_id", "variant")
        .select("doc_id", "text", spark_partition_id().alias("shard"))
        .mapInArrow(
            partial(_encode_shard, definition=definition, end_id=end_id), _SHARD_SCHEMA
        )
    )
    with preferring(reader.spark, JOB_SETTINGS | SMALL_BATCH_CONF):
        shards.write.options(**layout.writer_options()).parquet(f"{path}/shards")

    shard_tokens = col("shard_tokens")
    shard_start = F.sum(shard_tokens).over(Window.orderBy("shard")) - shard_tokens
    shard_sizes = (
        reader.shards().groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(f"{path}/manifest")
    return reader


def ids_checksum(ids: Column | str) -> Column:
    """Compute the CRC-32 of a list of ids encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(compute_checksums, "long")(ids)


def estimate_shard_count(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    """Return a multiple of the core count that keeps average input per shard within `shard_bytes`.

    Falls back to the shuffle partition count if the source size is unknown.
    """
    spark = documents.sparkSession
    input_bytes = scanned_bytes(documents)
    if input_bytes is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return (input_bytes // (shard_bytes * cores) + 1) * cores


def _encode_shard(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(definition)
    tokens_written = 0
    for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        lengths = np.diff(offsets).astype(np.int64) + 1
        yield pa.record_batch(
            {
                "shard": chunk["shard"],
                "doc_id": chunk["doc_id"],
                "offset": tokens_written + lengths_to_offsets(lengths)[:-1],
                "n_tokens": lengths,
                "ids": to_list_array(np.insert(ids, offsets[1:], end_id), lengths),
            }
        )
        tokens_written += lengths.sum()

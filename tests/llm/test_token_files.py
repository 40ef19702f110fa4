"""Tests that token files round-trip the exact IDs produced by tokenizing each full text."""

import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetlake.llm.encoding import TextEncoder
from fleetlake.llm.token_files import (
    TokenLayout,
    ids_checksum,
    estimate_shard_count,
    write_token_files,
)
from tests.compare import get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words

EOS_TOKEN_ID = 2


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_full_texts(texts: list[str], tokenizer_path: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("fleetlake.llm.encoding.REMEMBERED_PIECES", 300)
    rng = random.Random(1)
    fragments = [*"aZé7.,'!😀  \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u2028\u3000"]
    fragments += ["'s", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    for batch in (texts[:2000], texts[2000:], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == encode_full_texts(batch, tokenizer_file(name))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, size)) for size in [60_000, *range(400)]),
    ]
    return [(None, "no id"), (-9, "a"), (-9, "a"), (-9, "b"), *enumerate(texts)]


@pytest.fixture(scope="module")
def expected(rows) -> list[list[int]]:
    encoded_texts = encode_full_texts(
        [text or "" for _, text in rows], tokenizer_file()
    )
    return [[*ids, EOS_TOKEN_ID] for ids in encoded_texts]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def layout(request) -> TokenLayout:
    return TokenLayout(
        request.param, row_group_bytes=40_000, page_bytes=4000, page_rows=16
    )


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory, rows, layout):
    shuffled_df = documents(spark, random.Random(3).sample(rows, len(rows)))
    path = str(tmp_path_factory.mktemp("tokens"))
    return write_token_files(
        shuffled_df, path, tokenizer_file(), EOS_TOKEN_ID, layout, n_shards=3
    )


def test_round_trip_is_exact(files, rows, expected):
    stored_rows = (
        files.documents()
        .withColumn("crc", ids_checksum("ids"))
        .orderBy("start")
        .collect()
    )
    starts = accumulate(map(len, expected), initial=0)
    assert [tuple(row) for row in stored_rows] == [
        (doc_id, start, len(ids), ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]


def test_shards_are_sorted_and_use_requested_layout(files, layout, expected):
    shards = [
        pq.ParquetFile(path)
        for path in sorted(Path(files.path).glob("shards/*.parquet"))
    ]
    assert [
        ids for shard in shards for ids in shard.read()["ids"].to_pylist()
    ] == expected
    assert len(shards) == 3 and shards[-1].num_row_groups > 1
    doc_id_meta, ids_meta = (
        shards[-1].metadata.row_group(0).column(index) for index in (1, 4)
    )
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[layout.encoding]
    assert (
        expected_encoding in ids_meta.encodings
        and "DELTA_BINARY_PACKED" in doc_id_meta.encodings
    )
    assert doc_id_meta.has_column_index and ids_meta.has_offset_index


def test_reads_use_column_pruning_and_predicate_pushdown(files, expected):
    assert "ids" not in get_physical_plan(files.documents().drop("ids")).replace(
        files.path, ""
    )
    single_doc_df = files.documents().where("doc_id = 200")
    assert "EqualTo(doc_id,200)" in get_physical_plan(single_doc_df)
    assert single_doc_df.first().ids == expected[204]


def test_page_index_skips_non_matching_pages_in_row_group(files, layout):
    single_doc_df = files.shards().where("doc_id = 40")
    assert len(single_doc_df.collect()) == 1
    scan = single_doc_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= layout.page_rows


def test_reads_token_range_across_documents_and_shards(files, expected):
    stream = [token for ids in expected for token in ids]
    for start, stop in [
        (1, 2),
        (100_000, len(stream) - 7),
        (len(stream), len(stream) + 5),
    ]:
        segments = files.stretch(start, stop).orderBy("start").collect()
        assert [token for segment in segments for token in segment.ids] == stream[
            start:stop
        ]


@pytest.mark.parametrize("text", ["'7'", "string(id % 10)"])
def test_rows_with_same_doc_id_are_distributed_across_shards(spark, tmp_path, text):
    skewed_df = spark.range(0, 3000, 1, 6).selectExpr(
        "bigint(NULL) AS doc_id", f"{text} AS text"
    )
    token_files = write_token_files(
        skewed_df, str(tmp_path), tokenizer_file(), EOS_TOKEN_ID, n_shards=3
    )
    assert max(row.shard_tokens for row in token_files.manifest().collect()) <= 3000
    assert sorted(row.start for row in token_files.documents().collect()) == list(
        range(0, 6000, 2)
    )


def test_shard_count_uses_input_size_and_falls_back_to_shuffle_partitions(spark):
    size_bytes = 8 * 10**12
    n_cores = spark.sparkContext.defaultParallelism
    corpus_df = spark.range(size_bytes // 8)
    assert 8000 <= estimate_shard_count(corpus_df, shard_bytes=10**9) <= 8000 + n_cores
    assert (
        estimate_shard_count(
            corpus_df.join(spark.range(10**6), "id"), shard_bytes=10**9
        )
        <= 8000 + n_cores
    )
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id long")
    assert estimate_shard_count(unknown_size_df) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

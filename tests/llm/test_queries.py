"""Tests for the built-in corpus queries on sample and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from fleetlake.llm import queries
from tests.compare import assert_same_table
from tests.llm.samples import split_words
from tests.llm.test_pii import find_reference_spans

TABLES = ("documents", "embeddings")
QUERIES = [
    queries.pii_spans,
    queries.embedding_near_duplicates,
    queries.ngram_jaccard_join,
    queries.context_tree_scores,
    queries.substring_dedup,
    queries.repetition_quality,
    queries.source_mix,
    queries.license_scan,
    queries.length_bucket_batches,
    queries.token_id_files,
]


def run_all_queries(spark, data_dir: str) -> dict:
    with ThreadPoolExecutor(max_workers=4) as pool:
        tables = pool.map(
            lambda query: query(spark.newSession(), data_dir).toArrow(), QUERIES
        )
        return dict(zip(QUERIES, tables))


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def test_empty_input_returns_empty_result_with_same_schema(
    spark, results, sample_dir, tmp_path
):
    for name in TABLES:
        empty_table = pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0)
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    for query, result in run_all_queries(spark, str(tmp_path)).items():
        assert_same_table(result, results[query].slice(0, 0))


def test_results_include_every_document(results, texts):
    for query, result in results.items():
        if query is not queries.embedding_near_duplicates:
            assert set(result["doc_id"].to_pylist()) == set(texts)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_near_duplicates, queries.EMBEDDING_NEAR_DUPLICATES_SQL),
        (queries.ngram_jaccard_join, queries.NGRAM_JACCARD_JOIN_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["embeddings", "n-grams", "substrings"],
)
def test_query_matches_reference_sql(results, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        assert_same_table(results[query], connection.sql(statement).to_arrow_table())


def test_pii_digest_and_counts_match_reference_rules(results, texts):
    for row in results[queries.pii_spans].to_pylist():
        rule_spans = [
            ":".join(map(str, span))
            for span in find_reference_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in rule_spans
        ] == rule_spans
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in rule_spans)


def test_each_source_is_within_half_a_document_of_target_size(results, texts):
    mix_pdf = results[queries.source_mix].to_pandas()
    assert list(mix_pdf["size"]) == [
        len(split_words(texts[doc_id])) for doc_id in mix_pdf.doc_id
    ]
    by_source = mix_pdf.groupby("source", dropna=False)
    assert by_source.target.first().sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    abs_error = (by_source.taken.sum() - by_source.target.first()).abs()
    assert (abs_error <= by_source["size"].max() / 2 + 1).all() and (
        mix_pdf.taken <= 2 * mix_pdf["size"]
    ).all()


def test_holds_out_ten_percent_by_doc_id_checksum(results):
    for row in results[queries.context_tree_scores].to_pylist():
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0)

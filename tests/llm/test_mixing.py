"""Tests for source mixing: target allocation, flows against brute force, and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from fleetlake.llm.corpus import resample_documents
from fleetlake.llm.flow import allocate_capped_targets, solve_word_allocation
from fleetlake.llm.mixing import mix_sources
from fleetlake.session import preferring
from tests.builders import collect_sorted_tuples
from tests.llm.samples import documents


def test_redistributes_excess_until_targets_are_within_caps():
    weights = {"a": 5, "b": 2, "c": 1, "d": 1, "e": 0}
    caps = dict(a=10, b=40, c=99, d=99, e=9)
    assert allocate_capped_targets(100, weights, caps) == {
        "a": 10,
        "b": 40,
        "c": 25,
        "d": 25,
        "e": 0,
    }
    assert allocate_capped_targets(1000, weights, caps) == caps | {"e": 0}


@pytest.mark.parametrize("seed", range(12))
def test_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = dict.fromkeys([("a",), ("a", "b"), ("b", None), ("a", None)], 2)
    quotas = {source: rng.randrange(9) for source in ("a", "b", None)}

    def score_flows(flows: list[dict]) -> tuple:
        source_totals = sum(map(Counter, flows), Counter())
        pool_totals = [sum(flow.values()) for flow in flows]
        is_feasible = max(pool_totals) <= 4 and all(
            source_totals[source] <= quotas[source] for source in quotas
        )
        return (
            is_feasible,
            sum(pool_totals),
            -sum(n_words**2 for n_words in pool_totals),
        )

    candidate_flows = [
        [
            dict(zip(pool, counts))
            for counts in product(range(5), repeat=len(pool))
            if sum(counts) <= 4
        ]
        for pool in sizes
    ]
    best_score = max(map(score_flows, product(*candidate_flows)))
    assert (
        score_flows([*solve_word_allocation(sizes, quotas, max_repeats=2).values()])
        == best_score
    )


def test_mix_approximates_source_targets_and_is_deterministic(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randrange(40), rng.choice([*"aaabcé", None]))
        for n in range(1500)
    ]
    corpus_df = documents(spark, rows)
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix = mix_sources(corpus_df, (5, 2, 1), scale=1.5)
    docs_by_id = {row.doc_id: row for row in mix.documents.collect()}
    sources = mix.sources.collect()

    assert {s.source: s.weight for s in sources} == {
        "a": 5,
        "b": 2,
        "c": 1,
        "é": 5,
        None: 2,
    }
    corpus_size = sum(row.size for row in docs_by_id.values())
    assert sum(s.target for s in sources) == pytest.approx(1.5 * corpus_size)
    for source in sources:
        source_docs = [
            docs_by_id[doc_id]
            for doc_id, text, name in rows
            if name == source.source and text
        ]
        assert abs(sum(row.taken for row in source_docs) - source.target) <= 21
        assert max(row.repeats for row in source_docs) <= min(
            2, min(row.repeats for row in source_docs) + 1
        )

    def get_repeat_counts(seed: int) -> list[tuple]:
        rerun_mix = mix_sources(
            corpus_df.repartition(5), (5, 2, 1), scale=1.5, seed=seed
        )
        return collect_sorted_tuples(rerun_mix.documents, "doc_id", "repeats")

    assert (
        get_repeat_counts(0)
        == [(doc_id, docs_by_id[doc_id].repeats) for doc_id, *_ in rows]
        != get_repeat_counts(1)
    )


def test_assigns_shared_documents_to_minimize_repeats(spark):
    rows = [(n, "w", "books") for n in range(40)] + [
        (n, "w", "science") for n in range(20, 40)
    ]
    mix = mix_sources(documents(spark, rows), {"books": 1, "science": 1})
    expected = [(n, ["books" if n < 20 else "science"]) for n in range(40)]
    assert collect_sorted_tuples(mix.documents, "doc_id", "drawn_for") == expected


def test_handles_null_empty_duplicate_and_large_documents(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "x y", None),
        (3, "x y", None),
        (None, "x", "a"),
    ]
    corpus_df = documents(spark, [*rows, (4, "w " * 300_000, "a")])
    mix = mix_sources(corpus_df, [1], scale=3)
    assert collect_sorted_tuples(mix.documents, "doc_id", "taken") == [
        (1, 0),
        (2, 0),
        (3, 4),
        (4, 600_000),
    ]
    resampled_df = resample_documents(corpus_df, mix.documents)
    assert (resampled_df.columns, collect_sorted_tuples(resampled_df, "doc_id")) == (
        corpus_df.columns,
        [(3,), (3,), (4,), (4,)],
    )


def test_supports_custom_size_column_and_excludes_unweighted_sources(spark):
    corpus_df = documents(spark, [(1, "four", "a"), (2, "four", "b")])
    mix = mix_sources(corpus_df, {"a": 1}, size=col("n_chars"))
    assert collect_sorted_tuples(mix.documents, "doc_id", "taken") == [(1, 8), (2, 0)]

"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from fleetlake.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.builders import collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_words,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def similar(a: set, b: set) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 5 * overlap >= 4 * (len(a) + len(b) - overlap)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)

    def mutate_words(words: list[str], n_edits: int) -> list[str]:
        replacements = dict(
            zip(rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits))
        )
        return [replacements.get(position, word) for position, word in enumerate(words)]

    cluster_base, shared_prefix, chain_base, long_doc, boundary_doc = (
        generate_words(rng, n) for n in (100, 60, 400, 200_000, 104)
    )
    word_lists = [mutate_words(cluster_base, rng.randrange(4)) for _ in range(120)]
    word_lists += [
        shared_prefix + generate_words(rng, rng.randrange(30)) for _ in range(60)
    ]
    word_lists += [chain_base[start : start + 100] for start in range(0, 300, 8)]
    word_lists += [
        long_doc,
        mutate_words(long_doc, 50),
        long_doc[:100_000],
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[:83],
        ["one"],
        ["a"] * 9,
    ]
    texts = [
        *map(" ".join, word_lists),
        "\n".join(boundary_doc),
        "a " * 30,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("block_texts", [16, 512])
def test_components_and_link_counts_match_brute_force(spark, texts, block_texts):
    clusters_df = cluster_by_jaccard(
        documents(spark, texts.items()), block_texts=block_texts
    )
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    assert collect_sorted_tuples(clusters_df) == brute_force_components(
        shingle_sets, similar
    )


def test_pruning_cutoffs_match_posterior_probability():
    config = JaccardConfig(tolerance=1e-3)
    similarity = np.linspace(0, 1, 200_001)

    def posterior_above_threshold(n_matches: int, n_compared: int) -> float:
        likelihood = similarity**n_matches * (1 - similarity) ** (
            n_compared - n_matches
        )
        return likelihood[similarity >= config.threshold].sum() / likelihood.sum()

    for n_compared, min_matches in config.pruning_steps():
        assert (
            posterior_above_threshold(min_matches - 1, n_compared)
            < 1e-3
            <= posterior_above_threshold(min_matches, n_compared)
        )


def test_deduplication_keeps_one_full_row_per_cluster_and_id(spark):
    text = " ".join(generate_words(random.Random(2), 100))
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, "x"),
        (3, None),
        (4, "a"),
        (4, "b"),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, text),
        (3, None),
        (4, "b"),
    ]

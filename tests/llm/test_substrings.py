"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest

from fleetlake.llm.substrings import SubstringDedupConfig, remove_repeated_passages
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words, split_words


def assert_equals_brute_force(
    spark, rows: list[tuple], search: SubstringDedupConfig
) -> None:
    def get_windows(words: list[str]) -> list[tuple]:
        return list(zip(*(words[k:] for k in range(search.window))))

    window_counts = Counter(
        window for _, text in rows for window in get_windows(split_words(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            n
            for n, window in enumerate(get_windows(words))
            if window_counts[window] > 1
        ]
        removed_positions = frozenset(
            start + k for start in starts for k in range(search.window)
        )
        remaining_words = tuple(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            removed_positions,
            remaining_words,
        ] += 1

    actual = Counter()
    for row in remove_repeated_passages(documents(spark, rows), search).collect():
        removed_positions = frozenset(
            n for start, end in row.removed for n in range(start, end)
        )
        actual[
            row.doc_id,
            row.n_words,
            row.n_removed,
            removed_positions,
            tuple(split_words(row.text)),
        ] += 1
    assert actual == expected


def test_finds_minimum_length_match_at_every_alignment(spark):
    rng, word_lists = random.Random(1), []
    for offset_a in range(21):
        for offset_b in range(21):
            passage = generate_words(rng, 35)
            word_lists += [
                generate_words(rng, offset_a) + passage,
                generate_words(rng, offset_b) + passage + generate_words(rng, 3),
            ]
    assert_equals_brute_force(
        spark, [*enumerate(map(" ".join, word_lists))], SubstringDedupConfig()
    )


def test_handles_edge_cases_duplicates_and_below_threshold_matches(spark):
    rng = random.Random(2)
    passage, duplicated, too_short, long_doc = (
        generate_words(rng, n) for n in (70, 50, 34, 60_000)
    )
    word_lists = [
        generate_words(rng, n) + passage[n % 30 :] + generate_words(rng, 5)
        for n in range(60)
    ]
    word_lists += [
        duplicated,
        duplicated,
        duplicated[3:45],
        too_short,
        too_short,
        ["x", *too_short],
        ["y", *too_short],
    ]
    word_lists += [long_doc + long_doc[100:140], ["a"] * 36, ["b"] * 35]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    dup_row_text, null_id_text, dup_id_text = (
        " ".join(generate_words(rng, 40)) for _ in range(3)
    )
    rows = [*enumerate(texts), (-1, dup_row_text), (-1, dup_row_text), (0, dup_id_text)]
    rows += [(None, null_id_text), (None, texts[0])]
    assert_equals_brute_force(spark, rows, SubstringDedupConfig())


def test_custom_difference_cover_with_many_repeated_anchors(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(generate_words(rng, rng.randrange(40), 3))) for n in range(150)
    ]
    assert_equals_brute_force(
        spark, rows, SubstringDedupConfig(window=9, period=7, cover=(0, 1, 3))
    )


def test_preserves_whitespace_of_remaining_words(spark):
    rows = [(1, "é\tb\n\nx y\nz c  d\n"), (2, " x  y z"), (3, "  untouched\n")]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), SubstringDedupConfig(3, 3, (0, 1))
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        "é\tb\n\nc  d\n",
        "",
        "  untouched\n",
    ]


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="every difference"):
        SubstringDedupConfig(cover=(0, 1, 2, 3, 4))

"""Tests for repetition metrics (checked against a Python reference) and quality filtering."""

import random
import re
from collections import defaultdict

import pytest

from fleetlake.llm.quality import QualityRules, assess_quality, drop_low_quality
from tests.compare import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    generate_words,
    split_words,
)


def expected_quality_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))
    dup_lines = [
        line for n, line in enumerate(lines) if split_words(line) and line in lines[:n]
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(dup_lines),
        "dup_line_share": len("".join(split_words(" ".join(dup_lines))))
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[start : start + n])].append(start)

        def get_covered_positions(starts: list[int]) -> set[int]:
            return {start + k for start in starts for k in range(n)}

        def compute_char_share(starts: list[int]) -> float:
            return sum(len(words[pos]) for pos in get_covered_positions(starts)) / max(
                word_chars, 1
            )

        dup_starts = [
            start
            for starts in starts_by_ngram.values()
            if len(starts) > 1
            for start in starts
        ]
        if n < 5:
            frequent_starts = [
                starts for starts in starts_by_ngram.values() if len(starts) > 2
            ]
            metrics[f"top_{n}gram_share"] = max(
                map(compute_char_share, frequent_starts), default=0
            )
        else:
            metrics[f"dup_{n}gram_share"] = compute_char_share(dup_starts)
        if n == 8:
            metrics["n_repeat_words"] = len(get_covered_positions(dup_starts))
    too_repetitive = 100 * metrics["n_repeat_words"] > 30 * len(words)
    return metrics | {"base_failed": len(words) < 20 or too_repetitive}


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)

    def generate_text(n_words: int, vocab_size: int) -> str:
        separators = [" ", " ", " ", "\n", "\n\n", " \n", "é# "]
        return "".join(
            word + rng.choice(separators)
            for word in generate_words(rng, n_words, vocab_size)
        )

    texts = [
        generate_text(rng.randrange(150), rng.choice([1, 2, 3, 50])) for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:3], " ".join(generate_words(rng, 20_000, 6))]
    for text, actual in zip(
        texts, evaluate_on_texts(spark, assess_quality("text"), texts)
    ):
        expected = expected_quality_metrics(text)
        assert {name: actual[name] for name in expected} == pytest.approx(expected)
        assert not (actual.kept and actual.base_failed)
        assert actual.kept == (actual.reason is None)


def test_reports_rejection_reasons_and_accepts_clean_text(spark):
    words = generate_words(random.Random(2), 300_000, 10**9)
    clean_text = " ".join(words[:100])
    cases = {
        clean_text: None,
        " ".join(words): None,
        " ".join(words[:20]): None,
        " ".join(words[:19]): "n_words",
        None: "n_words",
        f"{clean_text} {clean_text}": "n_repeat_words",
        " | ".join(words[:100]): "n_symbols",
        clean_text + "\nsubscribe-to-our-newsletter" * 12: "dup_line_share",
        " buy now ".join(words[:100]): "top_2gram_share",
    }
    assert [
        row.reason for row in evaluate_on_texts(spark, assess_quality("text"), [*cases])
    ] == [*cases.values()]


def test_filtering_preserves_columns_and_duplicates_without_shuffle(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (1, "a b c"), (None, "d e f"), (2, "a"), (3, None)]
    )
    filtered_df = drop_low_quality(docs_df, QualityRules(min_words=3))
    assert filtered_df.collect() == docs_df.collect()[:3]
    assert "Exchange" not in get_physical_plan(filtered_df)

"""Quality filters based on the share of a text covered by repeated n-grams and duplicate lines.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from fleetlake.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    splitmix64,
    sum_lists,
    to_struct_array,
)
from fleetlake.llm.chunks import apply_text_udf
from fleetlake.llm.words import TokenizedTexts

SYMBOLS = "[#*$%&|<>]"

# A short n-gram can occur twice by chance, so ignore it even if it covers much of a short text.
MIN_TOP_OCCURRENCES = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet. Shares are fractions of the characters in the text's words.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated windows of `window` words. For each n, `max_top_share` caps the coverage of any single
    n-gram, and `max_repeated_share` caps the coverage of all repeated n-grams, including their
    first occurrences. `max_line_share` caps the coverage of lines that duplicate an earlier line.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_line_share: float = 0.2
    max_top_share: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.2, 3: 0.18, 4: 0.16}
    )
    max_repeated_share: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.4, 6: 0.37, 7: 0.34, 8: 0.31, 9: 0.28, 10: 0.25}
    )

    def __post_init__(self):
        if min(self.ngram_lengths) < 2:
            raise ValueError("an n-gram needs at least two words")

    @property
    def ngram_lengths(self) -> set[int]:
        """All n-gram lengths used by the rules."""
        return {self.window, *self.max_top_share, *self.max_repeated_share}

    @property
    def share_limits(self) -> dict[str, float]:
        """The threshold for each share, keyed by output field name."""
        return {
            "dup_line_share": self.max_line_share,
            **{f"top_{n}gram_share": limit for n, limit in self.max_top_share.items()},
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.max_repeated_share.items()
            },
        }


def assess_quality(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct column of quality metrics and a pass/fail result. Does not shuffle.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines
    that contain a word and duplicate an earlier line), `n_repeat_words` (words in repeated
    windows), `base_failed`, `kept`, `reason` (the first failed rule, or null) and the shares
    configured in `rules`. A null or empty text has 0 for every metric and fails the minimum word
    count. Texts are never truncated, and thresholds are inclusive.
    """
    share_fields = ", ".join(f"{name} double" for name in rules.share_limits)
    result_type = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        f"base_failed boolean, kept boolean, reason string, {share_fields}"
    )
    return apply_text_udf(partial(_assess, rules=rules), text, result_type)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `rules`, unchanged. Each row is evaluated on its `text` alone."""
    return documents.where(assess_quality("text", rules)["kept"])


def _assess(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = TokenizedTexts(texts)
    char_offsets = lengths_to_offsets(words.lengths())
    word_chars = np.diff(char_offsets[words.offsets])
    n_symbols = pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)

    coverage = {"dup_line_share": dup_line_chars}
    repeat_words = {}
    for n, starts, ngram_ids in _find_repeated_ngrams(words, max(rules.ngram_lengths)):
        ends = np.minimum(starts + n, np.append(starts[1:], len(words)))
        text_offsets = np.searchsorted(starts, words.offsets)
        repeat_words[n] = sum_lists(ends - starts, text_offsets)
        char_counts = char_offsets[ends] - char_offsets[starts]
        coverage[f"dup_{n}gram_share"] = sum_lists(char_counts, text_offsets)
        if n in rules.max_top_share:
            coverage[f"top_{n}gram_share"] = _top_ngram_coverage(
                words, char_offsets, n, starts, ngram_ids
            )
    shares = {
        name: coverage[name] / np.maximum(word_chars, 1) for name in rules.share_limits
    }

    too_short = words.counts < rules.min_words
    too_repetitive = (
        100 * repeat_words[rules.window] > rules.max_repeat_percent * words.counts
    )
    failures = {
        "n_words": too_short,
        "n_repeat_words": too_repetitive,
        "n_symbols": n_symbols / np.maximum(words.counts, 1)
        > rules.max_symbols_per_word,
        **{name: shares[name] > limit for name, limit in rules.share_limits.items()},
    }
    failure_matrix = np.stack(list(failures.values()))
    passed = ~failure_matrix.any(axis=0)
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=repeat_words[rules.window],
        base_failed=too_short | too_repetitive,
        kept=passed,
        reason=pa.array(list(failures)).take(
            pa.array(failure_matrix.argmax(axis=0), mask=passed)
        ),
        **shares,
    )


def _find_repeated_ngrams(
    words: TokenizedTexts, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start indices, ids) of the n-grams repeated within a text, for n from 2 to `max_n`.

    The rolling hash is seeded with the text index and extended by one word per step. An n-gram can
    repeat only if its (n - 1)-word prefix does, so each step extends only the repeated prefixes.
    """
    word_hashes = splitmix64(words.codes())
    starts = np.arange(len(words))
    hashes = splitmix64(~words.owner) * np.uint64(HASH_BASE) + word_hashes
    for n in range(2, max_n + 1):
        in_bounds = words.remaining[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * np.uint64(HASH_BASE) + word_hashes[starts + n - 1]
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, ngram_ids[is_repeated]


def _top_ngram_coverage(
    words: TokenizedTexts,
    char_offsets: np.ndarray,
    n: int,
    starts: np.ndarray,
    ngram_ids: np.ndarray,
) -> np.ndarray:
    """Return, per text, the maximum number of characters covered by one n-gram's occurrences."""
    frequent = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] >= MIN_TOP_OCCURRENCES)
    order = frequent[np.argsort(ngram_ids[frequent], kind="stable")]
    starts = starts[order]
    ngram_ids = ngram_ids[order]
    ends = starts + n
    non_last = np.flatnonzero(ngram_ids[:-1] == ngram_ids[1:])
    ends[non_last] = np.minimum(ends[non_last], starts[non_last + 1])
    char_counts = np.bincount(ngram_ids, char_offsets[ends] - char_offsets[starts])
    max_coverage = np.zeros(len(words.counts))
    np.maximum.at(max_coverage, words.owner[starts], char_counts[ngram_ids])
    return max_coverage


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the duplicate lines in each text, and the characters in their words.

    First occurrences and lines without words are excluded.
    """
    lines = pc.split_pattern(texts, "\n")
    codes = lines.values.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        lines.value_parent_indices().to_numpy() << 32 | codes, return_index=True
    )
    dup_indices = np.delete(np.arange(len(codes)), first_indices)
    words = TokenizedTexts(lines.values.take(dup_indices))
    text_offsets = np.searchsorted(dup_indices, lines.offsets.to_numpy())
    return sum_lists(words.counts > 0, text_offsets), sum_lists(
        words.lengths(), words.offsets[text_offsets]
    )

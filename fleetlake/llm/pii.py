"""Detect and redact PII by combining regex rules with a trained character-level tagger."""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from fleetlake.llm.chunks import apply_text_udf, sanitize_text
from fleetlake.llm.pii_examples import PII_TEMPLATES, generate_synthetic_examples
from fleetlake.llm.pii_rules import RULE_KINDS, Span, find_rule_spans
from fleetlake.llm.tagger import Tagger, TrainingConfig, train_tagger

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)

# Tagger spans of a built-in kind need an at sign, seven digits, or 20+ characters with a digit.
_PII_CANDIDATE_PATTERN = re.compile(
    r"@.|.[\[(]at[\])].|^(?:\D*+\d){7}|^(?=.{20})\D*+\d", re.DOTALL
)


def fit_to_corpus(
    documents: DataFrame,
    max_rows: int = 1000,
    excerpt_chars: int = 500,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on an unlabelled corpus by injecting synthetic PII into sampled text.

    The training sample is bounded: one excerpt of `excerpt_chars` from each of at most `max_rows`
    documents, sampled by hash. Empty texts are replaced with random words.
    """
    text = sanitize_text("text")
    start = pmod(xxhash64(text), greatest(length(text) - excerpt_chars, lit(0)) + 1)
    excerpt = substring(text, start.cast("int") + 1, excerpt_chars)
    excerpts = [
        row[0] for row in _sample_by_hash(documents, [excerpt], max_rows, training.seed)
    ]
    excerpts += [""] * (max_rows // 10 + 1)
    return train_tagger(generate_synthetic_examples(excerpts, training.seed), training)


def fit_to_labels(
    labelled_docs: DataFrame,
    max_rows: int = 2000,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on at most `max_rows` rows of `doc_id`, `text` and `spans`, sampled by hash.

    `spans` is an array of (`kind`, `start`, `end`) structs; null means no spans. The caller defines
    the kinds.
    """
    rows = _sample_by_hash(
        labelled_docs, [sanitize_text("text"), col("spans")], max_rows, training.seed
    )
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in rows
    ]
    return train_tagger(examples, training)


def find_pii(text: Column | str, tagger: Tagger) -> Column:
    """Return the PII spans in a text as an array of (`kind`, `start`, `end`, `by_rule`) structs.

    Offsets are in code points and `end` is exclusive. All rule-based spans are included, plus
    whatever the tagger detects outside them. Spans are sorted by kind (rule kinds first), then by
    start. A null or empty text has no spans, and texts are never truncated.
    """
    result_type = (
        "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
    )
    return apply_text_udf(partial(_build_span_array, tagger=tagger), text, result_type)


def redact_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder. `n_chars`, if present, is updated for
    redacted texts. No rows are dropped, and rows without PII, including null texts, are unchanged.
    Does not shuffle.
    """
    redacted = apply_text_udf(partial(_redact_texts, tagger=tagger), "text", "string")
    updates = {"text": coalesce(redacted, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = coalesce(length(redacted), "n_chars")
    return documents.withColumns(updates)


def _sample_by_hash(
    df: DataFrame, columns: list[Column], size: int, seed: int
) -> list[Row]:
    """Collect the rows with the lowest id hashes, prefiltering to sort only about `2 * size`."""
    rank = pmod(xxhash64(lit(seed), "doc_id"), lit(2**53)) / 2**53
    candidates = df.where(rank < 2 * size / max(df.count(), 1))
    ranked = candidates.select(rank.alias("rank"), struct(*columns).alias("row"))
    return [
        record.row for record in ranked.orderBy("rank", "row").limit(size).collect()
    ]


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[list[Span], list[Span]]]:
    """Yield the rule-based spans and the additional tagger spans for each text."""
    for text, rule_spans, tagger_spans in zip(
        texts, find_rule_spans(texts), tagger.find(texts)
    ):
        yield rule_spans, (
            list(_get_additional_spans(text.as_py(), rule_spans, tagger_spans))
            if tagger_spans
            else []
        )


def _get_additional_spans(
    text: str, rule_spans: list[Span], tagger_spans: list[Span]
) -> Iterator[Span]:
    """Yield tagger spans expanded to full alphanumeric runs, excluding ranges already covered."""
    uncovered = np.ones(len(text), bool)
    for _, start, end in rule_spans:
        uncovered[start:end] = False
    for kind, start, end in tagger_spans:
        while start and uncovered[start - 1] and text[start - 1 : start + 1].isalnum():
            start -= 1
        while end < len(text) and uncovered[end] and text[end - 1 : end + 1].isalnum():
            end += 1
        bounds = start + np.flatnonzero(
            np.diff(uncovered[start:end], prepend=False, append=False)
        )
        uncovered[start:end] = False
        for left, right in bounds.reshape(-1, 2).tolist():
            while left < right and not (text[left].isalnum() or text[left] in "+("):
                left += 1
            while left < right and not text[right - 1].isalnum():
                right -= 1
            if left < right and (
                kind not in PII_TEMPLATES
                or _PII_CANDIDATE_PATTERN.search(text[left:right])
            ):
                yield Span(kind, left, right)


def _build_span_array(texts: pa.Array, tagger: Tagger) -> pa.ListArray:
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys(RULE_KINDS + tagger.kinds))
    }
    spans_by_text = (
        [(*span, True) for span in rule_spans]
        + [(*span, False) for span in tagger_spans]
        for rule_spans, tagger_spans in _detect_spans(texts, tagger)
    )
    return pa.array(
        [
            sorted(spans, key=lambda s: (kind_order[s[0]], s[1]))
            for spans in spans_by_text
        ],
        _SPANS_TYPE,
    )


def _redact_texts(texts: pa.Array, tagger: Tagger) -> pa.Array:
    """Return each text with its PII redacted, or null if none was detected."""
    spans_by_text = (
        rule_spans + tagger_spans
        for rule_spans, tagger_spans in _detect_spans(texts, tagger)
    )
    redacted = [
        _redact(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, spans_by_text)
    ]
    return pa.array(redacted, pa.string())


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

"""Tests for document scores against bitwise context-tree weighting and unigram reference models."""

import functools
import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col, lit

from fleetlake.llm.scoring import score_documents
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words, split_words


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


class ReferenceContextTree:
    """Reference implementation of context-tree weighting.

    A node is keyed by the current byte's bit prefix and the preceding bytes, most recent first.
    """

    def __init__(self, texts: list[str | None], depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_estimate = defaultdict(float)
        self.children = defaultdict(set)
        self.log_weighted = functools.cache(self._log_weighted)
        for prefix, context, bit in (
            step for text in texts for step in self.steps(text)
        ):
            for level in range(depth + 1):
                node = prefix, context[:level]
                self.log_estimate[node] += self.log_next(node, bit)
                self.counts[node][bit] += 1
                if level < depth:
                    self.children[node].add((prefix, context[: level + 1]))

    def steps(self, text: str | None) -> Iterator[tuple[str, bytes, int]]:
        data = b"\xff" * self.depth + to_lowercase_bytes(text) + b"\xff"
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for k in range(8):
                yield bits[:k], data[pos - self.depth : pos][::-1], int(bits[k])

    def log_next(self, node: tuple, bit: int) -> float:
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    def _log_weighted(
        self, node: tuple, context: bytes | None = None, bit: int = 0
    ) -> float:
        """Return the node's weighted log probability, after adding `bit` if `context` is given."""
        node_log_prob = self.log_estimate[node] + (
            self.log_next(node, bit) if context else 0
        )
        if len(node[1]) == self.depth:
            return node_log_prob
        children_log_prob = sum(map(self.log_weighted, self.children[node]))
        if context:
            child = node[0], context[: len(node[1]) + 1]
            children_log_prob += self.log_weighted(
                child, context, bit
            ) - self.log_weighted(child)
        return max(node_log_prob, children_log_prob) + math.log(
            (1 + math.exp(-abs(node_log_prob - children_log_prob))) / 2
        )

    def score(self, text: str | None) -> float:
        log_probs = (
            n
            * (
                self.log_weighted((prefix, b""), context, bit)
                - self.log_weighted((prefix, b""))
            )
            for (prefix, context, bit), n in Counter(self.steps(text)).items()
        )
        return sum(log_probs) / math.log(10)


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (4, 150), (6, 10**6)])
def test_scores_match_reference_models(spark, monkeypatch, depth, broadcast_keys):
    monkeypatch.setattr("fleetlake.llm.context_tree.GROUP_GRAMS", 400)
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, rng.randrange(40), 60)).title() for _ in range(40)
    ] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, "no id"),
        (99, "very long " * 6000),
    ]
    corpus_df = documents(spark, rows)
    actual = score_documents(
        corpus_df, col("doc_id") % 3 == 0, depth, broadcast_keys
    ).collect()

    def tokenize(text: str | None) -> list:
        return [*split_words(to_lowercase_bytes(text).decode()), None]

    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    tree = ReferenceContextTree(train_texts, depth)
    counts = Counter(t for x in train_texts for t in tokenize(x))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.doc_id]
        frequencies = [counts[token] for token in tokenize(text)]
        held_out = row.doc_id is not None and row.doc_id % 3 == 0
        assert row[1:5] == (
            held_out,
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in frequencies)
        )
        assert row.score == pytest.approx(tree.score(text))


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(2)
    texts = [" ".join(generate_words(rng, 200, 30)) for _ in range(30)]
    rows = [
        *enumerate(texts[1:]),
        (-1, texts[0]),
        (-2, "".join(rng.sample(texts[0], 500))),
    ]
    scored_df = score_documents(documents(spark, rows), col("doc_id") < 0)
    bits_per_byte = dict(scored_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[-1] < 2 and bits_per_byte[-2] > 4


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(documents(spark, [(1, "ab c")]), lit(True)).collect()
    assert row[2:] == pytest.approx((3, 0, 0, 0.0, -5 * math.log10(256), 8.0))

"""Tests for PII rules (against regexes), LSTM-CRF numerical correctness and held-out accuracy.

All addresses, numbers and keys in this file are synthetic test data.
"""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import crf, lstm
from fleetlake.llm.pii import find_pii, fit_to_corpus, fit_to_labels, redact_pii
from fleetlake.llm.pii_rules import find_rule_spans
from fleetlake.llm.tagger import CORE, Tagger, TrainingConfig
from tests.builders import table
from tests.compare import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    generate_words,
)


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(value: str) -> bool:
        weighted = "".join(
            str(int(d) * (1 + n % 2)) for n, d in enumerate(extract_digits(value)[::-1])
        )
        return sum(map(int, weighted)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rules_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"ab@..+- (é😀_0４",
        "1.",
        "2.",
        "255.",
        "256",
        "0025",
        "4111",
        "1111",
        "@x.y",
        "+49",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(5000)]
    texts += ["4111 1111-1111 1111", "a@b.c_d@e.f"]
    actual = find_rule_spans(pa.array(texts))
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span.kind for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_rules_take_linear_time_on_long_runs():
    text = f"{'a' * 500_000} {'7' * 500_000}.1.1.1 a@b.c 1.2.3.4"
    assert [span.kind for span in find_rule_spans(pa.array([text]))[0]] == [
        "email",
        "ip",
    ]


def test_viterbi_path_and_crf_loss_match_exhaustive_search():
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=(5, 3, 4))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(
        axis=1, keepdims=True
    )
    scores = emissions[np.arange(5), paths].sum(axis=1) + transition_scores
    best_paths = crf.viterbi_decode(emissions, transitions)
    assert (best_paths.T == paths[scores.argmax(axis=0)]).all()
    expected = (np.log(np.exp(scores).sum(axis=0)) - scores.max(axis=0)).sum()
    assert crf.loss_and_gradients(emissions, transitions, best_paths)[
        0
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "length", [0, 1, crf.BLOCK - 1, crf.BLOCK, 2 * crf.BLOCK, 5000]
)
@pytest.mark.parametrize("outside_lead", [-2, 0.5, 1.5, 10])
def test_blockwise_viterbi_matches_full_sequence_decoding(length, outside_lead):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(4, length))
    transitions = -rng.uniform(0.5, 2, size=(4, 4))
    emissions[crf.OUTSIDE] += outside_lead
    np.fill_diagonal(transitions, [0, 0, -0.1, -0.2])
    boundary = np.array([[0], [-np.inf], [-np.inf], [-np.inf]])
    full_path = crf.viterbi_decode(
        np.hstack([boundary, emissions, boundary]).T[:, :, None], transitions
    )
    assert (
        crf.viterbi_decode_long(emissions, transitions).tolist()
        == full_path[1:-1, 0].tolist()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    initial_weights = lstm.init_weights(
        rng.normal(size=(4, 2)), hidden=3, n_tags=3, rng=rng
    )
    weights = lstm.Weights(*(array.astype(float) for array in initial_weights))
    symbols = rng.integers(4, size=(7, 2))
    tags = rng.integers(3, size=(7, 2))
    loss, gradients = lstm.compute_loss_and_gradients(weights, symbols, tags)
    for array, gradient in zip(weights, gradients):
        for index in np.ndindex(array.shape):
            array[index] += 1e-7
            perturbed_loss, _ = lstm.compute_loss_and_gradients(weights, symbols, tags)
            array[index] -= 1e-7
            assert gradient[index] == pytest.approx(
                (perturbed_loss - loss) / 1e-7, abs=1e-4
            )


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, 120)) for _ in range(400)),
    ]
    return fit_to_corpus(documents(spark, [*enumerate(texts), (None, "no id")]))


def test_tagger_detects_pii_missed_by_rules_in_held_out_text(spark, tagger):
    rng = random.Random(5)
    templates = [
        "################",
        "(###) ###-####",
        "###-###-####",
        "ann##[at]post.org",
        "x" * 40,
    ]
    values = [
        re.sub(
            "[#x]",
            lambda m: rng.choice("0123456789" + "abcdef" * (m[0] == "x")),
            template,
        )
        for template in templates * 40
    ]
    # Vary the start offset to cover every alignment with the boundary between two windows.
    starts = [CORE - n % 45 for n in range(len(values))]
    texts = [
        f"{' '.join(generate_words(rng, 200))[: start - 1]} {value} {' '.join(generate_words(rng, 50))}"
        for start, value in zip(starts, values)
    ]
    predictions = evaluate_on_texts(spark, find_pii("text", tagger), texts)
    exact_matches = [
        [(span.start, span.end) for span in spans] == [(start, start + len(value))]
        for spans, start, value in zip(predictions, starts, values)
    ]
    assert np.mean(exact_matches) >= 0.97


def test_clean_and_edge_case_texts_have_no_spans(spark, tagger):
    rng = random.Random(6)
    non_pii_text = "In 1984, version 2.0 cost $15 (up 12%) at 10:30 on page 7."
    texts = [
        *EDGE_CASE_TEXTS,
        non_pii_text,
        *(" ".join(generate_words(rng, 300)) for _ in range(100)),
    ]
    assert not any(evaluate_on_texts(spark, find_pii("text", tagger), texts))


def test_spans_are_independent_of_batching_and_position_pruning(tagger, monkeypatch):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("ab1234 .@", k=size))
        for size in (0, 5, CORE, 2000, CORE - 1)
    ]
    batched_spans = tagger.find(pa.array(texts))
    monkeypatch.setattr(
        crf, "_may_lie_in_span", lambda scores, _: np.ones(scores.shape[1], bool)
    )
    assert any(batched_spans) and batched_spans == [
        tagger.find(pa.array([text]))[0] for text in texts
    ]


def test_redaction_changes_only_texts_with_pii(spark, tagger):
    long_text = " ".join(generate_words(random.Random(8), 250_000))
    cases = {
        "😀 write to ann@post.org, or call (030) 555-0199.": "😀 write to [EMAIL], or call [PHONE].",
        "see root@10.0.0.1 now": "see [EMAIL] now",
        f"{long_text} 10.0.0.1": f"{long_text} [IP]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_pii(documents(spark, [(None, text) for text in cases]), tagger)
    assert (
        redacted_df.collect()
        == documents(spark, [(None, x) for x in cases.values()]).collect()
    )
    assert get_physical_plan(redacted_df).count("apply(") == 1


def test_tagger_learns_custom_entity_type(spark):
    rng = random.Random(9)

    def make_example(doc_id: int) -> tuple:
        prefix = " ".join(generate_words(rng, 6)) + " Dr "
        name = generate_words(rng, 1)[0].title()
        spans = [("name", len(prefix), len(prefix) + len(name))]
        return (
            doc_id,
            f"{prefix}{name} {' '.join(generate_words(rng, 6)).title()}",
            spans,
        )

    schema = "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
    labelled_df = table(
        spark, schema, [*map(make_example, range(300)), (None, None, None)]
    )
    trained_tagger = fit_to_labels(
        labelled_df, max_rows=200, training=TrainingConfig(steps=120, window=64)
    )
    _, texts, spans = zip(*map(make_example, range(50)))
    assert (
        sum(a == b for a, b in zip(trained_tagger.find(pa.array(texts)), spans)) >= 48
    )

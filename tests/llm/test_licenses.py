"""Tests for phrase matching against plain Python and SPDX expressions against hand-computed values."""

import random
import re

import pytest

from fleetlake.llm.license_terms import MalformedExpression, evaluate, to_postfix
from fleetlake.llm.licenses import BASE_NOTICES, scan_licenses
from tests.llm.samples import EDGE_CASE_TEXTS, evaluate_on_texts


def expected_base_findings(text: str | None) -> tuple:
    lowercase_text = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    matches = [
        (start, label)
        for phrase, label in BASE_NOTICES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    offsets = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    offset_bounds = min(offsets, default=None), max(offsets, default=None)
    return len(words), len(matches), *offset_bounds, ",".join(labels)


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "CC",
        "cc",
        "BY",
        "byé",
        "nc",
        "General Public",
        "license",
        "all rights",
        "reserved",
    ]
    separators = [" ", " ", "-", "\n * ", "_", "\x00", "", "\u00a0"]

    def generate_text(n_fragments: int) -> str:
        return "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(n_fragments)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "cc by",
        generate_text(50_000),
        *map(generate_text, range(100)),
    ]
    for text, result in zip(
        texts, evaluate_on_texts(spark, scan_licenses("text"), texts)
    ):
        assert result[:5] == expected_base_findings(text)
        assert set(result.base_labels.split(",")) <= {"", *result.labels.split(",")}
        assert 0 <= result.score <= 1


def test_labels_notices_and_spdx_tags_and_uses_most_restrictive_score(spark):
    cases = {
        None: ("", 0.5),
        "Released under the MIT License.": ("mit", 0.9),
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 0.1),
        "# GNU Lesser General\n# Public License": ("gpl,lgpl", 0.6),
        "MIT licence. All rights reserved": ("mit,reserved", 0.0),
        "é /* SPDX-License-Identifier: GPL-2.0+ OR MIT */\nand BUSL-1.1": (
            "gpl,mit",
            0.9,
        ),
        "SPDX-License-Identifier: MIT SPDX-License-Identifier: AGPL-3.0": (
            "agpl,mit",
            0.3,
        ),
        "SPDX-License-Identifier: (MIT OR": ("unknown", 0.2),
        "SPDX-License-Identifier": ("unknown", 0.2),
    }
    results = evaluate_on_texts(spark, scan_licenses("text"), [*cases])
    assert [(row.labels, row.score) for row in results] == [*cases.values()]
    assert results[6].expressions == ["MIT", "AGPL-3.0"]


def test_supports_custom_notices_and_policy(spark):
    scan_column = scan_licenses(
        "text", {"Tous droits réservés!": "closed"}, {"closed": 0.05}
    )
    (result,) = evaluate_on_texts(spark, scan_column, ["tous droits\nréservés"])
    assert (result.labels, result.score) == ("closed", 0.05)


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("A OR B AND C WITH D OR E") == "a b c d with and or e or".split()
    assert to_postfix("(A OR B) AND C, as stated") == "a b or c and".split()


@pytest.mark.parametrize(
    ("expression", "score"),
    [
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", 0.9),
        ("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0", 0.1),
        ("GPL-2.0-only WITH Classpath-exception-2.0", 0.6),
        ("GPL-2.0-only WITH Unheard-of-exception", 0.4),
        ("CC-BY-NC-4.0 WITH Classpath-exception-2.0", 0.1),
        ("LicenseRef-own", 0.2),
        pytest.param("(" * 5000 + "CC0-1.0" + ")" * 5000, 1.0, id="deeply nested"),
    ],
)
def test_scores_expressions(expression, score):
    assert evaluate(expression).score == score


@pytest.mark.parametrize(
    "expression", ["", "OR MIT", "MIT AND", "(MIT", "MIT)", "(A OR B) WITH C"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpression):
        evaluate(expression)

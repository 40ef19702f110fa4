"""Detect licence notices and SPDX tags with a single Aho-Corasick pass over normalized text."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from fleetlake.llm.chunks import apply_text_udf
from fleetlake.llm.license_terms import (
    DEFAULT_POLICY,
    UNKNOWN,
    UNKNOWN_SCORE,
    MalformedExpression,
    LicenseTerms,
    evaluate,
)

# Phrase-to-label mappings. Matches of the base phrases are also counted and reported separately.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
FURTHER_NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "into the public domain": "public-domain",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "proprietary and confidential": "proprietary",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"

# Score for a text with no licence notice or SPDX tag.
UNMARKED_SCORE = 0.5

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)
_SPACE = ord(" ")

_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
        "expressions": pa.list_(pa.string()),
    }
)


def scan_licenses(
    text: Column | str,
    notices: Mapping[str, str] = FURTHER_NOTICES,
    policy: Mapping[str, float] = DEFAULT_POLICY,
) -> Column:
    """Return a struct column of licence findings for each text. Does not shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so
    phrases match across punctuation, comment markers and line breaks. The fields are:

    - `n_words`: the word count;
    - `n_base`, `first_word`, `last_word` and `base_labels`: the number of base phrase matches,
      their minimum and maximum starting word index (null if there are none), and their labels;
    - `labels`: the base labels, the labels matched from `notices`, and the SPDX licence families;
    - `score`: the `policy` score of the most restrictive notice or tag. A match nested in a longer
      one is ignored, and a malformed tag counts as `unknown`;
    - `expressions`: the rest of the line after each tag.

    Labels are deduplicated, sorted and comma-separated. A null or empty text has no words or
    labels, and scores `UNMARKED_SCORE`. Texts are scanned in linear time and never truncated.
    """
    scanner = _LicenseScanner(notices, policy)
    return apply_text_udf(
        scanner.scan_all, text, from_arrow_type(_FINDINGS_TYPE).simpleString()
    )


@dataclass(frozen=True)
class _PhraseMatch:
    """A phrase match covering word indices `start` (inclusive) to `end` (exclusive)."""

    phrase: str
    start: int
    end: int


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str], policy: Mapping[str, float]):
        self._policy = dict(policy)
        self._labels = {
            b" ".join(phrase.encode().translate(_NORMALIZATION_TABLE).split()).decode(
                "latin-1"
            ): label
            for phrase, label in notices.items()
        } | BASE_NOTICES
        self._automaton = ahocorasick.Automaton()
        for phrase in [*self._labels, TAG]:
            self._automaton.add_word(f" {phrase} ", phrase)
        self._automaton.make_automaton()

    def scan_all(self, texts: pa.Array) -> pa.StructArray:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([self._scan(text) for text in raw_texts], _FINDINGS_TYPE)

    def _scan(self, text: bytes) -> dict:
        normalized_bytes = np.frombuffer(
            b" " + text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
        )
        in_word = normalized_bytes != _SPACE
        normalized_text = " " + normalized_bytes[1:][
            in_word[1:] | in_word[:-1]
        ].tobytes().decode("latin-1")
        matches = list(self._places(normalized_text))
        base_matches = [match for match in matches if match.phrase in BASE_NOTICES]
        notice_matches = [match for match in matches if match.phrase != TAG]
        tag_matches = [match for match in matches if match.phrase == TAG]
        expressions = (
            _extract_spdx_expressions(tag_matches, text, in_word) if tag_matches else []
        )
        spdx_terms = [self._terms(expression) for expression in expressions]

        labels = {self._labels[match.phrase] for match in notice_matches}
        scores = [terms.score for terms in spdx_terms] + [
            self._policy.get(self._labels[match.phrase], UNKNOWN_SCORE)
            for match in _drop_nested_matches(notice_matches)
        ]
        return {
            "n_words": np.count_nonzero(in_word[1:] > in_word[:-1]),
            "n_base": len(base_matches),
            "first_word": min((match.start for match in base_matches), default=None),
            "last_word": max((match.start for match in base_matches), default=None),
            "base_labels": ",".join(
                sorted({BASE_NOTICES[match.phrase] for match in base_matches})
            ),
            "labels": ",".join(
                sorted(labels.union(*(terms.families for terms in spdx_terms)))
            ),
            "score": min(scores, default=UNMARKED_SCORE),
            "expressions": expressions,
        }

    def _places(self, normalized_text: str) -> Iterator[_PhraseMatch]:
        """Yield every phrase match. Words must be separated and surrounded by single spaces."""
        n_words = cursor = 0
        for last_space, phrase in self._automaton.iter(normalized_text):
            n_words += normalized_text.count(" ", cursor, last_space)
            cursor = last_space
            yield _PhraseMatch(phrase, n_words - phrase.count(" ") - 1, n_words)

    def _terms(self, expression: str) -> LicenseTerms:
        try:
            return evaluate(expression, self._policy)
        except MalformedExpression:
            return LicenseTerms(
                self._policy.get(UNKNOWN, UNKNOWN_SCORE), frozenset([UNKNOWN])
            )


def _drop_nested_matches(matches: list[_PhraseMatch]) -> Iterator[_PhraseMatch]:
    max_end = 0
    for match in sorted(matches, key=lambda match: (match.start, -match.end)):
        if match.end > max_end:
            max_end = match.end
            yield match


def _extract_spdx_expressions(
    tags: list[_PhraseMatch], text: bytes, in_word: np.ndarray
) -> list[str]:
    """Return the text after each SPDX tag, up to the end of the line or the next tag."""
    word_starts, word_ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
    segment_ends = [*(word_starts[tag.start] for tag in tags[1:]), len(text)]
    segments = (
        text[word_ends[tag.end - 1] : end] for tag, end in zip(tags, segment_ends)
    )
    return [
        segment.partition(b"\n")[0].strip(b": \t\r").decode() for segment in segments
    ]

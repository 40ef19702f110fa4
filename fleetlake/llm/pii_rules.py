"""Regex rules for detecting email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    digits = _digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


@dataclass(frozen=True)
class _Rule:
    """A regex, `head + tail`, and a validator that each match must pass."""

    head: str
    tail: str
    accepts: Callable[[str], bool] = bool

    def places(self, text: str) -> Iterator[tuple[int, int]]:
        # If the tail fails after a head, it also fails after every suffix of that head. Making the
        # tail optional consumes the head instead of rescanning it, which keeps matching linear.
        for match in re.finditer(f"{self.head}({self.tail})?", text):
            if match[1] and self.accepts(match[0]):
                yield match.span()


_RULES = {
    "email": _Rule(r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": _Rule(r"[0-9]+", r"\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip),
    "card": _Rule(r"[0-9]", r"(?:[ -]?[0-9])+", _is_card),
    "phone": _Rule(r"\+[0-9]", r"[ ().0-9-]+[0-9]", _is_phone),
}
RULE_KINDS = tuple(_RULES)


def find_rule_spans(texts: pa.Array) -> list[list[Span]]:
    """Return, per text, each rule's leftmost non-overlapping matches that pass validation.

    Spans are sorted by kind in `RULE_KINDS` order, then by start. Invalid matches are not retried.
    """
    spans = [[] for _ in range(len(texts))]
    for kind, rule in _RULES.items():
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, rule.head + rule.tail)
        ):
            spans[row] += [
                Span(kind, *offsets) for offsets in rule.places(texts[row].as_py())
            ]
    return spans

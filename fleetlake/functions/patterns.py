"""SQL injection detection using a suspicious-token prefilter and regular expressions.

The input is attacker-controlled, so matching must take linear time. Patterns therefore use RE2
syntax and run on Arrow's RE2. A pattern runs in the JVM only if Java's backtracking engine is known
to match it in linear time with the same semantics. The engine is chosen per pattern.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, exists, lit, when

# Prefilter: patterns are only evaluated on values that contain one of these SQL tokens.
SUSPICIOUS_TOKENS = ("'", ";", "--", "/*", "(")

# Default patterns: a quoted string, a statement terminator, and a whole-word statement keyword.
INJECTION_PATTERNS = (
    r"'[^']*'",
    r";",
    r"(?:\A|\W)(?:ALTER|CREATE|DELETE|DROP|SELECT)(?:\W|\z)",
)

# Matches alternations of ASCII literals and simple character classes, with no quantifiers or groups.
_LITERALS = re.compile(
    r"""(?: [\w !"#%&',/:;<=>@`~|-] | \\[$()*+.?\[\\\]^{|}] | \[\w+\] )*""",
    re.VERBOSE | re.ASCII,
)


def is_valid_pattern(pattern: str | None) -> bool:
    """Check whether the pattern is a valid RE2 regular expression."""
    if pattern is None:
        return False
    try:
        pc.match_substring_regex(pa.array([""]), pattern)
    except pa.ArrowInvalid:
        return False
    return True


def in_any_ascii_case(word: str) -> str:
    """Build an ASCII case-insensitive pattern for an alphabetic word.

    Avoids `(?i)`, which would also match the Unicode long s and Kelvin sign.
    """
    return "".join(f"[{letter.upper()}{letter.lower()}]" for letter in word)


def contains_any_token(
    text: Column, tokens: Sequence[str] = SUSPICIOUS_TOKENS
) -> Column:
    """Check whether the text contains any of the tokens; null for null input."""
    return reduce(operator.or_, [text.contains(token) for token in tokens])


def _split_patterns_by_engine(patterns: Sequence[str]) -> tuple[str, str]:
    """Combine the patterns into one regex for the JVM and one for RE2. Either may be empty."""
    malformed = [pattern for pattern in patterns if not is_valid_pattern(pattern)]
    if malformed:
        raise ValueError(f"malformed regular expressions: {malformed}")
    jvm_patterns, re2_patterns = [], []
    for pattern in patterns or [""]:
        is_linear = pattern in INJECTION_PATTERNS or _LITERALS.fullmatch(pattern)
        (jvm_patterns if is_linear else re2_patterns).append(f"(?:{pattern})")
    return "|".join(jvm_patterns), "|".join(re2_patterns)


def matches_any(text: Column, patterns: Sequence[str] = INJECTION_PATTERNS) -> Column:
    """Check whether any pattern matches anywhere in the text; null for null input.

    An empty pattern list matches every string.
    """
    jvm_regex, re2_regex = _split_patterns_by_engine(patterns)

    def search(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, re2_regex)

    conditions = [text.rlike(jvm_regex)] if jvm_regex else []
    conditions += [arrow_udf(search, "boolean")(text)] if re2_regex else []
    return reduce(operator.or_, conditions)


def contains_injection(
    texts: Column, patterns: Sequence[str] = INJECTION_PATTERNS, prefilter: bool = True
) -> Column:
    """Check whether any string in an array would be flagged by `is_injection`. Never null."""
    jvm_regex, re2_regex = _split_patterns_by_engine(patterns)
    candidates = (
        F.filter(texts, lambda text: contains_any_token(text)) if prefilter else texts
    )

    def search(lists: pa.Array) -> pa.Array:
        match_mask = pc.match_substring_regex(lists.flatten(), re2_regex)
        row_indices = pa.array(range(len(lists)), pa.int64())
        return pc.is_in(row_indices, lists.value_parent_indices().filter(match_mask))

    conditions = (
        [exists(candidates, lambda text: text.rlike(jvm_regex))] if jvm_regex else []
    )
    conditions += [arrow_udf(search, "boolean")(candidates)] if re2_regex else []
    return coalesce(reduce(operator.or_, conditions), lit(False))


def is_injection(
    value: Column, patterns: Sequence[str] = INJECTION_PATTERNS, prefilter: bool = True
) -> Column:
    """Check whether a value, cast to string, matches both the prefilter and a pattern. Never null.

    The prefilter affects the result: `DROP TABLE t` has no suspicious token, so it is only flagged
    with `prefilter=False`.
    """
    text = value.cast("string")
    candidate = when(contains_any_token(text), text) if prefilter else text
    return coalesce(matches_any(candidate, patterns), lit(False))

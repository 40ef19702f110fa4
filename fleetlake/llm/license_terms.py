"""License scoring policy and SPDX license expression evaluation.

A license's score indicates how freely its text can be used for training, from 0 (prohibited) to
1 (unrestricted). The scores are a default policy, not legal advice.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

# Scores per license family, keyed by lowercase SPDX identifier without the version.
DEFAULT_POLICY = {
    **dict.fromkeys(["0bsd", "cc0", "public-domain", "unlicense"], 1.0),
    **dict.fromkeys(["apache", "bsd", "bsl", "isc", "mit", "zlib"], 0.9),
    **dict.fromkeys(["cc-by", "odc-by"], 0.8),
    **dict.fromkeys(["cc-by-sa", "cddl", "epl", "gfdl", "lgpl", "mpl", "odbl"], 0.6),
    **dict.fromkeys(["eupl", "gpl"], 0.4),
    **dict.fromkeys(["agpl", "sspl"], 0.3),
    **dict.fromkeys(
        ["busl", "cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd"], 0.1
    ),
    **dict.fromkeys(["proprietary", "reserved"], 0.0),
}

# Fallback label and score for licenses that are missing from the policy or cannot be parsed.
UNKNOWN, UNKNOWN_SCORE = "unknown", 0.2

# Linking exceptions raise a copyleft license's score to that of weak copyleft.
LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "llvm-exception")
COPYLEFT, WEAK_COPYLEFT = ("agpl", "gpl"), "lgpl"

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*+([()]|[a-z0-9][a-z0-9.:+-]*)")


class MalformedExpression(ValueError):
    """Raised when a license expression does not follow the SPDX grammar."""


@dataclass(frozen=True)
class LicenseTerms:
    """An evaluated expression's score and all license families it references."""

    score: float
    families: frozenset[str]


def get_license_family(identifier: str, policy: Mapping[str, float]) -> str:
    """Return the family by longest prefix match, e.g. `cc-by-nc` for `cc-by-nc-4.0`."""
    normalized = identifier.rstrip("+.") + "-"
    families = (family for family in policy if normalized.startswith(family + "-"))
    return max(families, key=len, default=UNKNOWN)


def _tokenize(expression: str) -> Iterator[str]:
    """Yield tokens up to the first unrecognized character, such as a comment terminator."""
    normalized, position = expression.lower(), 0
    while token := _TOKEN.match(normalized, position):
        yield token[1]
        position = token.end()


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix tokens using the shunting-yard algorithm.

    WITH binds tighter than AND, and AND tighter than OR. Trailing free text after a complete
    expression is ignored.
    """
    output, operator_stack = [], []
    expects_operand = True
    for token in _tokenize(expression):
        is_operand = token not in _PRECEDENCE and token != ")"
        if is_operand != expects_operand:
            break
        if token == "(":
            operator_stack.append(token)
        elif is_operand:
            output.append(token)
            expects_operand = False
        else:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], -1
            ) >= _PRECEDENCE.get(token, 0):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                raise MalformedExpression("a bracket closes that was never opened")
    if expects_operand or "(" in operator_stack:
        raise MalformedExpression("a licence or a closing bracket is missing")
    return output + operator_stack[::-1]


def evaluate(
    expression: str, policy: Mapping[str, float] = DEFAULT_POLICY
) -> LicenseTerms:
    """Score an expression. OR takes the more permissive score and AND the more restrictive one."""

    def resolve_terms(operand: LicenseTerms | str, exception: str = "") -> LicenseTerms:
        if isinstance(operand, LicenseTerms):
            return operand
        family = get_license_family(operand, policy)
        score = policy.get(family, UNKNOWN_SCORE)
        if family in COPYLEFT and exception.startswith(LINKING_EXCEPTIONS):
            score = max(score, policy.get(WEAK_COPYLEFT, score))
        return LicenseTerms(score, frozenset([family]))

    stack: list[LicenseTerms | str] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            left = resolve_terms(left)
            right = resolve_terms(right)
            combine = max if token == "or" else min
            stack.append(
                LicenseTerms(
                    combine(left.score, right.score), left.families | right.families
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            stack.append(resolve_terms(left, exception=right))
        else:
            raise MalformedExpression("WITH takes one licence and one exception")
    return resolve_terms(stack.pop())

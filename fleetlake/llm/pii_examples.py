"""Generate labelled training examples by injecting synthetic PII into unlabelled corpus text.

The synthetic values cover formats that the regex rules miss, such as mistyped card numbers, local
phone numbers, obfuscated email addresses and access keys. Non-PII values are injected unlabelled
as negative examples.
"""

import random
import string
from collections.abc import Sequence

import pyarrow as pa

from fleetlake.llm.pii_rules import Span, find_rule_spans

# Template placeholders: # is a digit, B a decimal byte, W a word, T a top-level domain and K a key.
_LOCAL_PARTS = ("W", "W.W", "W_W", "W##", "W.#", "W.##", "W.W#", "W-W", "W+W")
_HOSTS = ("W.T", "W.W.T", "W#.W.T", "W-W.T")
PII_TEMPLATES = {
    "email": tuple(
        local + at + host
        for local in _LOCAL_PARTS
        for at in ("@", "@", "@", "@", "[at]", "(at)")
        for host in _HOSTS
    ),
    "ip": ("B.B.B.B",),
    "card": (
        "#" * 16,
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+#-###-###-####",
        "+## ### #######",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
    "secret": ("K",),
}
NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#.#",
        "#.#.#",
        "##.##",
        "#,###",
        "##%",
        "$##",
        "+##",
    ),
    *(
        "##:##",
        "####-##-##",
        "##/##/####",
        "(####)",
        "####-####",
        "W#",
        "W-W",
        "(W)",
        '"W"',
    ),
    *("W's", "W:", "W?", "W = W", "@W", "W_W", "WW"),
)
_KEY_CONTEXTS = (('W = "', '"'), ("W=", ""), ("W: ", ""), ("'", "'"), ("", ""))
_HEX = "0123456789abcdef"
_KEY_ALPHABETS = (_HEX, _HEX, _HEX.upper(), string.ascii_letters + string.digits)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")

# Per-word probabilities of injecting a PII value and a non-PII value, respectively.
PERSONAL_RATE, HARMLESS_RATE = 0.12, 0.08


def generate_synthetic_examples(
    texts: Sequence[str], seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Inject synthetic values between words and return each text with all of its PII spans."""
    rng = random.Random(seed)
    words = [w for text in texts for w in text.split() if w.isascii() and w.isalpha()]
    generator = _ExampleGenerator(rng, [word for word in words if len(word) <= 20])
    examples = [
        generator.put_in(text or generator.fill(" ".join("W" * 60))) for text in texts
    ]
    rule_spans = find_rule_spans(pa.array([text for text, _ in examples], pa.string()))
    return [
        (text, detected + injected)
        for (text, injected), detected in zip(examples, rule_spans)
    ]


class _ExampleGenerator:
    def __init__(self, rng: random.Random, words: Sequence[str]):
        self._rng, self._words = rng, words
        self._parts = {
            "#": lambda: rng.choice(string.digits),
            "B": lambda: str(rng.randrange(rng.choice([20, 256, 256]))),
            "W": self._word,
            "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
            "K": lambda: "".join(
                rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(24, 44))
            ),
        }

    def _word(self) -> str:
        if self._words and self._rng.random() < 0.6:
            return self._rng.choice(self._words)
        return "".join(
            self._rng.choices(string.ascii_lowercase, k=self._rng.randint(2, 9))
        )

    def fill(self, template: str) -> str:
        return "".join(
            self._parts[char]() if char in self._parts else char for char in template
        )

    def put_in(self, source_text: str) -> tuple[str, list[Span]]:
        rng, text, spans = self._rng, "", []
        for word in source_text.split(" "):
            while rng.random() < PERSONAL_RATE:
                kind = rng.choice(list(PII_TEMPLATES))
                prefix, suffix = (
                    rng.choice(_KEY_CONTEXTS) if kind == "secret" else ("", "")
                )
                text += self.fill(prefix)
                value = self.fill(rng.choice(PII_TEMPLATES[kind]))
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value + suffix + self._gap()
            if rng.random() < HARMLESS_RATE:
                text += self.fill(rng.choice(NON_PII_TEMPLATES)) + self._gap()
            text += word + " "
        return text[:-1], spans

    def _gap(self) -> str:
        return self._rng.choice(
            [" ", " ", " ", " ", " ", ", ", ". ", ".\n", "\n", "! ", "; "]
        )

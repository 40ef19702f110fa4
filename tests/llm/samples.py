"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id node row place size sources repeats kept digest owner variant offset shard held_out "
    "count key value group bucket length n_words spans rank _row a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded\tby\x0bevery\x0ckind\rof\nspace  ",
    "no\u00a0break and\u2003wide \u0085spaces\x1c are\x00 letters",
    "Ünïcödé 😀 日本語 İSTANBUL ǅ",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random alphabetic words."""
    digits_to_letters = str.maketrans("0123456789", "aeioutnshr")
    return [
        str(rng.randrange(vocab_size) + 10).translate(digits_to_letters)
        for _ in range(n_words)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition corpus with conflicting column names from (id, text[, source]) rows."""
    full_rows = [
        (doc_id, text, None, *(rest or ["web"]), len(text or ""))
        for doc_id, text, *rest in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    conflicting_columns = [lit("clash").alias(name) for name in CONFLICTING_COLUMNS]
    return table(spark, schema, full_rows).coalesce(3).select("*", *conflicting_columns)


def evaluate_on_texts(spark: SparkSession, column, texts: list[str | None]) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    rows = documents(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def brute_force_components(items: Mapping[int, object], is_linked) -> list[tuple]:
    """Return (id, degree, minimum id in its connected component, is that minimum) for each item."""
    neighbors = {
        a: [b for b in items if a != b and is_linked(items[a], items[b])] for a in items
    }
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (a, len(neighbors[a]), component_ids[a], component_ids[a] == a)
        for a in sorted(items)
    ]

"""Document scoring with a byte-level context-tree model and a word unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, zeroifnull

from fleetlake.llm.chunks import sanitize_text
from fleetlake.llm.context_tree import (
    MAX_DEPTH,
    SPLIT_DEPTH,
    extract_byte_ngrams,
    compute_ngram_log_probs,
)
from fleetlake.llm.counting import (
    MAX_BROADCAST_KEYS,
    Lookup,
    count_keys,
    sum_lookup_values,
)
from fleetlake.llm.words import TokenizedTexts
from fleetlake.sources.scratch import materialize

# Additive smoothing for the baseline, applied to every count including the single unknown token's.
SMOOTHING = 0.1

_END_TOKEN = 0


def score_documents(
    documents: DataFrame,
    held_out: Column,
    depth: int = 4,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the documents (`doc_id`, `text`) that are not `held_out`, then score all documents.

    Both models lowercase ASCII letters first. Returns one row per input row:

    - `doc_id` and `held_out`;
    - `n_tokens` (words plus one EOS token), `n_known` (tokens seen in training), `train_tokens`
      and `base_score`, the log10 probability under the smoothed unigram model, which identifies
      words by a 64-bit hash;
    - `score`, the log10 probability of the bytes and EOS under context-tree weighting over
      `depth` preceding bytes, and `bits_per_byte`, the mean code length counting EOS as one byte.

    Null text is treated as empty, so only its EOS is scored. Texts are never truncated. Each row is
    a separate document for training and scoring, even if its id is null or duplicated. A null
    `held_out` is treated as false. Without training rows every byte costs 8 bits. Other columns
    are ignored, and empty input produces empty output.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must lie between {SPLIT_DEPTH} and {MAX_DEPTH}")
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = documents.select("doc_id", held_out, sanitize_text("text").alias("text"))

    token_counts = count_keys(texts, _token_keys).where(col("count") > 0)
    total_tokens, vocab_size = token_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    normalizer = total_tokens + SMOOTHING * (vocab_size + 1)
    log_probs = token_counts.withColumn(
        "value", log10((col("count") + SMOOTHING) / normalizer)
    )

    ngram_keys = partial(_gram_keys, depth=depth)
    tree = materialize(
        compute_ngram_log_probs(count_keys(texts, ngram_keys), depth), "tree"
    )

    lookups = {
        "token": Lookup(log_probs, _token_keys),
        "byte": Lookup(tree, ngram_keys),
    }
    n_unknown = col("token_keys") - col("token_found")
    return sum_lookup_values(texts, lookups, max_broadcast_keys).select(
        "doc_id",
        "held_out",
        col("token_keys").alias("n_tokens"),
        col("token_found").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("token_sum") + n_unknown * math.log10(SMOOTHING / normalizer)).alias(
            "base_score"
        ),
        col("byte_sum").alias("score"),
        (-col("byte_sum") * math.log2(10) / col("byte_keys")).alias("bits_per_byte"),
    )


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
    return keys, words.counts + 1


def _gram_keys(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    return extract_byte_ngrams(pc.ascii_lower(texts), depth)

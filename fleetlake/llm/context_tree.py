"""Byte-level context-tree weighting (CTW), fitted from n-gram counts.

Each byte is split into eight binary decisions. Each decision has a tree whose nodes are contexts of
0 to `depth` preceding bytes. A node's weighted probability is half its own Krichevsky-Trofimov (KT)
estimate plus half the product over its children (Willems, Shtarkov and Tjalkens, "The context-tree
weighting method: basic properties", 1995). The estimate is independent of data order, so corpus
counts produce exactly the same tree as a sequential pass over all texts.

An n-gram packs a byte and its context into one integer, with the predicted byte most significant
and the oldest context byte least significant. A node key replaces the predicted byte with its bit
prefix so far, so shifting the key right by one byte gives its parent.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from fleetlake.llm.arrays import concat_ranges
from fleetlake.llm.chunks import get_text_buffers

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = 0xFF

# Tasks compute subtree weights from SPLIT_DEPTH down. At most 257 * 255 nodes lie above it.
SPLIT_DEPTH, MAX_DEPTH = 2, 6

# Target number of n-grams per group. Subtrees are hash-partitioned into groups and never split.
GROUP_GRAMS = 50_000


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text marker, and the n-gram count per text."""
    data, offsets = get_text_buffers(texts)
    delimited = np.insert(data, np.repeat(offsets, depth), BOUNDARY)
    padded = np.append(delimited, np.zeros(8, np.uint8))
    windows = np.ndarray(len(delimited), "<i8", padded, strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    lengths = np.diff(offsets) + 1
    return (
        windows[concat_ranges(offsets[:-1] + depth * np.arange(len(texts)), lengths)],
        lengths,
    )


def compute_ngram_log_probs(counts_df: DataFrame, depth: int) -> DataFrame:
    """Add log10 P(byte | context) as `value` to materialized n-gram counts (`key`, `count`).

    The tree is fitted on all counts and is not updated during scoring. N-grams with count 0 do not
    affect the model but are still scored. A subtree has at most 256 ** (depth - 1) n-grams,
    regardless of corpus size.
    """
    num_groups = counts_df.count() // GROUP_GRAMS + 1
    subtree_key = shiftright("key", 8 * (depth - SPLIT_DEPTH)) % 256**SPLIT_DEPTH
    bucketed_df = counts_df.withColumn(
        "group", pmod(xxhash64(subtree_key), lit(num_groups))
    )
    grouped = bucketed_df.repartition(num_groups, "group").groupBy("group")

    def summarize_subtrees(ngrams: pa.Table) -> pa.Table:
        roots = (levels[-1] for _, _, levels in _iter_subtrees(ngrams, depth))
        return pa.concat_tables(level.for_parents() for level in roots)

    partials_df = grouped.applyInArrow(
        summarize_subtrees, "node long, zeros double, ones double, log double"
    )
    parent_totals = (
        partials_df.groupBy("node")
        .sum("zeros", "ones", "log")
        .toArrow()
        .sort_by("node")
    )
    nodes, zeros, ones, log_children = (
        column.to_numpy() for column in parent_totals.columns
    )
    upper_levels = _Level.weigh(nodes, np.stack([zeros, ones], 1), log_children).climb(
        SPLIT_DEPTH - 1
    )

    def predict(ngrams: pa.Table) -> pa.Table:
        log_probs = np.zeros(len(ngrams))
        for leaves, bits, levels in _iter_subtrees(ngrams, depth):
            bit_probs = np.zeros(len(ngrams))
            for height, level in enumerate([*levels, *upper_levels]):
                bit_probs = level.mix(leaves >> 8 * height, bits, bit_probs)
            log_probs += np.log10(bit_probs)
        return ngrams.select(["key", "count"]).append_column(
            "value", pa.array(log_probs)
        )

    return grouped.applyInArrow(predict, "key long, count long, value double")


@dataclass(frozen=True)
class _Level:
    """The sorted nodes at one tree depth, each with its counts of zeros and ones."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def weigh(
        cls,
        nodes: np.ndarray,
        counts: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> "_Level":
        log_estimate = _log_kt(counts)
        if log_children is None:
            return cls(nodes, counts, log_estimate, np.ones(len(nodes)))
        log_total = np.logaddexp(log_estimate, log_children)
        return cls(
            nodes, counts, log_total - math.log(2), np.exp(log_estimate - log_total)
        )

    def climb(self, steps: int) -> list["_Level"]:
        """Return this level followed by `steps` ancestor levels."""
        if not steps:
            return [self]
        parents, starts = np.unique(self.nodes >> 8, return_index=True)
        sums = (
            np.add.reduceat(values, starts)
            for values in (self.counts, self.log_weighted)
        )
        return [self, *self.weigh(parents, *sums).climb(steps - 1)]

    def for_parents(self) -> pa.Table:
        """Return each node's contribution to its parent, as siblings may be in other tasks."""
        columns = [self.nodes >> 8, *self.counts.T, self.log_weighted]
        return pa.table(columns, names=["node", "zeros", "ones", "log"])

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability as a mixture of its node's KT estimate and `child_probs`."""
        idx = np.searchsorted(self.nodes, nodes)
        kt_probs = (self.counts[idx, bits] + 0.5) / (self.counts.sum(axis=1)[idx] + 1)
        return (
            self.own_weight[idx] * kt_probs + (1 - self.own_weight[idx]) * child_probs
        )


def _iter_subtrees(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """For each bit position, yield the n-grams' leaves and bits, and levels up to `SPLIT_DEPTH`."""
    keys = ngrams["key"].to_numpy()
    weights = ngrams["count"].to_numpy()
    byte = (keys >> 8 * depth) | 256
    context = keys % 256**depth
    for remaining_bits in range(8, 0, -1):
        leaves = ((byte >> remaining_bits) << 8 * depth) | context
        bits = (byte >> (remaining_bits - 1)) & 1
        nodes, inverse = np.unique(leaves, return_inverse=True)
        counts = np.bincount(2 * inverse + bits, weights, 2 * len(nodes)).reshape(-1, 2)
        yield leaves, bits, _Level.weigh(nodes, counts).climb(depth - SPLIT_DEPTH)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float, len(distinct))[inverse]


def _log_kt(counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence from its zero and one counts."""
    log_numerator = _log_gamma(counts + 0.5).sum(axis=1)
    return log_numerator - _log_gamma(counts.sum(axis=1) + 1) - math.log(math.pi)

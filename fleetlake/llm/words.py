"""Word tokenization: split text on ASCII whitespace, without normalization."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from fleetlake.llm.arrays import lengths_to_offsets, parent_indices

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """The words of a batch of texts, flattened into `values`.

    Text `i` has `counts[i]` words, starting at `offsets[i]`.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        self.values = tokens.values.filter(is_nonempty)
        self.offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.values).to_numpy()

    def codes(self) -> np.ndarray:
        """Return each word's dictionary index, comparable only within this batch."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

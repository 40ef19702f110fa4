"""Substring deduplication: remove long word sequences that occur more than once in a corpus.

Hashing every window would shuffle one row per word. A difference cover needs far fewer: for any two
start positions, a common shift of fewer than `period` words puts both on the cover (Burkhardt and
Karkkainen, "Fast lightweight suffix array construction and checking", CPM 2003). So shorter anchors
are hashed only at cover positions, and only repeated anchors are extended to full windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, xxhash64

from fleetlake.llm.arrays import (
    hash_ranges,
    lengths_to_offsets,
    splitmix64,
    sum_lists,
    to_list_array,
    to_struct_array,
)
from fleetlake.llm.chunks import texts_from_buffers, get_text_buffers, iter_text_chunks
from fleetlake.llm.corpus import select_id_and_text, text_digest
from fleetlake.llm.words import TokenizedTexts, is_space
from fleetlake.sources.scratch import materialize

# Composite key that distinguishes texts even when their ids are null or duplicated.
_DOCUMENT_KEY = ["owner", "variant"]
_POSITION_SCHEMA = "owner long, variant int, position int"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for matching `window`-word sequences via anchors at `cover` offsets per `period`."""

    window: int = 35
    period: int = 21
    cover: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.cover for b in self.cover})
            < self.period
        ):
            raise ValueError("the cover must have every difference modulo the period")
        if self.anchor < 1:
            raise ValueError("the period must not exceed the window")

    @property
    def anchor(self) -> int:
        """Anchor length in words: the longest that fits in a window after the maximum shift."""
        return self.window - self.period + 1


def remove_repeated_passages(
    documents: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Windows are taken from the
    original input and compared by two 64-bit hashes. Returns one row per row of `documents`
    (`doc_id`, `text`): `doc_id`, `n_words`, `n_removed`, `removed` (zero-based, half-open word
    ranges) and the remaining `text`, in which each word keeps its trailing whitespace.

    Null text is treated as empty, texts shorter than a window are unchanged, and long texts are
    processed in full. Each row is a separate document, even if its id is null or duplicated, so
    duplicate rows count as repeats of each other. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_id_and_text(documents).withColumns(
        {"owner": coalesce("doc_id", xxhash64("text")), "variant": F.hash("text")}
    )
    first_copies = (
        texts.groupBy(text_digest("text"))
        .agg(
            count("*").alias("n"),
            *(F.min(column).alias(column) for column in _DOCUMENT_KEY),
        )
        .select(*_DOCUMENT_KEY, (col("n") == 1).alias("uncopied"))
    )
    anchors = texts.mapInArrow(
        partial(_hash_anchors, search=search), f"{_POSITION_SCHEMA}, hash long"
    )
    unique_anchors = first_copies.join(
        _find_unique_positions(anchors, "lone_anchors"), _DOCUMENT_KEY, "left"
    )
    with_anchors = texts.join(
        materialize(unique_anchors, "anchors"), _DOCUMENT_KEY, "left"
    )

    hash_windows = partial(_hash_candidate_windows, search=search)
    windows = with_anchors.mapInArrow(
        hash_windows, f"{_POSITION_SCHEMA}, hash long, second_hash long"
    )
    with_windows = with_anchors.join(
        _find_unique_positions(windows, "lone_windows"), _DOCUMENT_KEY, "left"
    )
    return with_windows.mapInArrow(
        partial(_remove_repeated_windows, search=search), _RESULT_SCHEMA
    )


def _find_unique_positions(hashes_df: DataFrame, output_col: str) -> DataFrame:
    """Collect each text's positions whose hashes are unique in the corpus.

    A unique hash has a single location, which the aggregation preserves. This avoids joining back
    on the hash, and even a passage in a billion documents shuffles only one row per task.
    """
    location_cols = [*_DOCUMENT_KEY, "position"]
    return (
        hashes_df.groupBy(*hashes_df.drop(*location_cols).columns)
        .agg(
            count("*").alias("n"),
            *(F.min(column).alias(column) for column in location_cols),
        )
        .where(col("n") == 1)
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list("position").alias(output_col))
    )


def _is_anchor(words: TokenizedTexts, search: SubstringDedupConfig) -> np.ndarray:
    on_cover = np.zeros(search.period, bool)
    on_cover[np.mod(search.cover, search.period)] = True
    has_window = np.repeat(words.counts >= search.window, words.counts)
    anchor_fits = words.remaining >= search.anchor
    return on_cover[words.position % search.period] & anchor_fits & has_window


def _positions_to_mask(words: TokenizedTexts, positions: pa.ListArray) -> np.ndarray:
    counts = positions.value_lengths().fill_null(0).to_numpy()
    mask = np.zeros(len(words), bool)
    mask[np.repeat(words.offsets[:-1], counts) + positions.flatten().to_numpy()] = True
    return mask


def _is_candidate_start(
    words: TokenizedTexts, chunk: pa.RecordBatch, search: SubstringDedupConfig
) -> np.ndarray:
    """Return a mask of the words that start a window containing a repeated anchor."""
    is_repeated = _is_anchor(words, search) & ~_positions_to_mask(
        words, chunk["lone_anchors"]
    )
    prefix_sums = lengths_to_offsets(
        np.append(is_repeated, np.zeros(search.period - 1, bool))
    )
    return (prefix_sums[search.period :] > prefix_sums[: len(words)]) & (
        words.remaining >= search.window
    )


def _places(
    chunk: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, **hashes
) -> pa.RecordBatch:
    keys = {name: chunk[name].take(words.owner[starts]) for name in _DOCUMENT_KEY}
    signed = {name: values.view(np.int64) for name, values in hashes.items()}
    return pa.record_batch(
        keys | {"position": words.position[starts].astype(np.int32)} | signed
    )


def _hash_anchors(
    batches: Iterator[pa.RecordBatch], search: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        starts = np.flatnonzero(_is_anchor(words, search))
        hashes = hash_ranges(words.hashes(), starts, starts + search.anchor)
        yield _places(chunk, words, starts, hash=hashes)


def _hash_candidate_windows(
    batches: Iterator[pa.RecordBatch], search: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        # Hash only the first copy of each text. A DataFrame filter would shuffle the texts twice.
        chunk = chunk.filter(chunk["uncopied"].is_valid())
        words = TokenizedTexts(chunk["text"])
        starts = np.flatnonzero(_is_candidate_start(words, chunk, search))
        word_hashes, ends = words.hashes(), starts + search.window
        first, second = (
            hash_ranges(h, starts, ends) for h in (word_hashes, splitmix64(word_hashes))
        )
        yield _places(chunk, words, starts, hash=first, second_hash=second)


def _remove_repeated_windows(
    batches: Iterator[pa.RecordBatch], search: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        in_duplicate_text = np.repeat(
            ~np.asarray(chunk["uncopied"].fill_null(False)), words.counts
        )
        is_repeated = _is_candidate_start(words, chunk, search)
        is_repeated &= ~_positions_to_mask(words, chunk["lone_windows"])
        is_repeated |= in_duplicate_text & (words.remaining >= search.window)
        prefix_sums = lengths_to_offsets(
            np.append(np.zeros(search.window - 1, bool), is_repeated)
        )
        is_removed = prefix_sums[search.window :] > prefix_sums[: len(words)]
        n_removed = sum_lists(is_removed, words.offsets)
        remaining_text = _remove_words(
            chunk["text"], is_removed, words.counts - n_removed
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": _mask_to_word_ranges(words, is_removed),
                "text": pc.if_else(n_removed > 0, remaining_text, chunk["text"]),
            }
        )


def _mask_to_word_ranges(words: TokenizedTexts, mask: np.ndarray) -> pa.ListArray:
    first_indices = np.flatnonzero(mask & (~np.roll(mask, 1) | (words.position == 0)))
    last_indices = np.flatnonzero(mask & (~np.roll(mask, -1) | (words.remaining == 1)))
    spans = to_struct_array(
        start=words.position[first_indices], end=words.position[last_indices] + 1
    )
    return to_list_array(spans, np.diff(np.searchsorted(first_indices, words.offsets)))


def _remove_words(
    texts: pa.Array, is_removed: np.ndarray, n_kept: np.ndarray
) -> pa.Array:
    data, offsets = get_text_buffers(pc.ascii_ltrim_whitespace(texts))
    space_mask = is_space(data)
    starts_word = np.zeros(len(data) + 1, bool)
    starts_word[1:-1] = space_mask[:-1] & ~space_mask[1:]
    starts_word[offsets] = True
    words_with_spaces = texts_from_buffers(data, np.flatnonzero(starts_word)).cast(
        texts.type
    )
    remaining_words = to_list_array(words_with_spaces.filter(~is_removed), n_kept)
    return pc.binary_join(remaining_words, pa.scalar("", texts.type))

"""Encode texts as token ids with the tokenizers library, caching the ids of each distinct word."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetlake.llm.arrays import lengths_to_offsets, to_list_array
from fleetlake.llm.chunks import texts_from_buffers, get_text_buffers
from fleetlake.llm.words import is_space

# Approximate per-task cache size in pieces. Frequent pieces appear early, so nothing is evicted.
REMEMBERED_PIECES = 1_500_000

_PIECES_PER_CALL = 256
_IDS = pa.list_(pa.int32())

# The last two UTF-8 bytes of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:])
    for space in filter(str.isspace, map(chr, range(0x80, 0x3001)))
]


class TextEncoder:
    """Encodes full texts without special tokens, treating special-token strings as plain text.

    Byte-level BPE never merges across word boundaries, so texts are split there and the ids of each
    distinct piece are cached. Other tokenizers receive the unsplit texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(definition))
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: list[tuple[pa.Array, pa.ListArray]] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
        pieces, text_offsets = _split_at_word_boundaries(texts)
        encoded = pieces.dictionary_encode()
        ids_by_piece = self._recall(encoded.dictionary).take(encoded.indices)
        return (
            ids_by_piece.values.to_numpy(),
            ids_by_piece.offsets.to_numpy()[text_offsets],
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _recall(self, unique_pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, tokenizing only cache misses.

        Cached pieces are looked up in the smaller `unique_pieces` array, not the reverse.
        """
        cached_pieces = pa.chunked_array(
            [pieces for pieces, _ in self._known], unique_pieces.type
        )
        indices = pc.index_in(cached_pieces, unique_pieces)
        hits = indices.drop_null().to_numpy()
        cached_ids = pa.chunked_array([ids for _, ids in self._known], _IDS).filter(
            indices.is_valid()
        )

        misses = np.delete(np.arange(len(unique_pieces)), hits)
        new_pieces = unique_pieces.take(misses)
        new_ids = self._tokenize(new_pieces)
        if len(cached_pieces) < REMEMBERED_PIECES:
            self._known.append((new_pieces, new_ids))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        """Tokenize pieces in batches, then group the token ids by piece using byte offsets."""
        texts = pieces.to_numpy(zero_copy_only=False)
        batches = np.array_split(texts, len(texts) // _PIECES_PER_CALL + 1)
        ids = np.concatenate([self._ids(batch.tolist()) for batch in batches])
        token_offsets, (_, piece_offsets) = lengths_to_offsets(
            self._token_bytes[ids]
        ), get_text_buffers(pieces)
        if token_offsets[-1] != piece_offsets[-1]:
            raise ValueError("the tokenizer's vocabulary does not spell every byte")
        return to_list_array(
            ids, np.diff(np.searchsorted(token_offsets, piece_offsets))
        )


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition["added_tokens"])
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return the pieces and each text's offset into them.

    A piece begins at the start of a text, a whitespace run, or a comma or period after a letter.
    """
    data, offsets = get_text_buffers(texts)
    is_whitespace = is_space(data)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts_from_buffers(data, boundaries), np.searchsorted(boundaries, offsets)

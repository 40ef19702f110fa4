"""A character-level BiLSTM-CRF span tagger for texts of arbitrary length."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetlake.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from fleetlake.llm.chunks import get_text_buffers
from fleetlake.llm.crf import OUTSIDE, viterbi_decode_long
from fleetlake.llm.lstm import (
    PADDING,
    Weights,
    compute_emissions,
    compute_loss_and_gradients,
    init_weights,
)
from fleetlake.llm.pii_rules import Span

# Inference windows: core length, context margin on each side, and maximum windows per batch.
CORE, MARGIN, BATCH_WINDOWS = 464, 24, 1024

_PADDING_SCORE = 100
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.whitespace,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and hyperparameters for Adam training on randomly sampled windows."""

    embedded: int = 5
    hidden: int = 10
    steps: int = 350
    batch: int = 32
    window: int = 96
    learning_rate: float = 0.025
    seed: int = 0


@dataclass(frozen=True)
class Tagger:
    """A trained model. Tag 0 is outside any span, and tag `i + 1` is inside a `kinds[i]` span."""

    kinds: tuple[str, ...]
    weights: Weights

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Predict each text's spans in order, independently of the other texts.

        The network scores overlapping windows, then the CRF decodes a single Viterbi path over the
        whole text, so spans can cross window boundaries. Each run of tagged characters becomes one
        span, labeled with its most frequent kind.
        """
        emissions, text_starts = self._emissions(texts)
        tags = viterbi_decode_long(emissions, self.weights.transitions)
        boundaries = np.flatnonzero(
            np.diff(tags != OUTSIDE, prepend=False, append=False)
        )
        spans = [[] for _ in range(len(texts))]
        for start, end in boundaries.reshape(-1, 2).tolist():
            row = np.searchsorted(text_starts, start, "right") - 1
            kind = self.kinds[np.bincount(tags[start:end]).argmax() - 1]
            text_start = int(text_starts[row])
            spans[row].append(Span(kind, start - text_start, end - text_start))
        return spans

    def _emissions(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return emission scores (tag, character) and offsets for the concatenated, padded texts.

        Each character is scored by the window that gives it the most context.
        """
        symbols, lengths = _encode_symbols(texts)
        # Pad the end of every text so that no span extends into the next one.
        n_windows = lengths // CORE + 1
        padded_offsets = lengths_to_offsets(n_windows * CORE + MARGIN)
        padded = np.full(padded_offsets[-1] + CORE + 2 * MARGIN, PADDING, np.uint8)
        padded[concat_ranges(padded_offsets[:-1] + MARGIN, lengths)] = symbols
        starts = np.arange(n_windows.sum()) * CORE + parent_indices(n_windows) * MARGIN
        windows = sliding_window_view(padded, CORE + 2 * MARGIN)[starts]

        core_scores = np.empty((len(self.kinds) + 1, len(windows), CORE), np.float32)
        n_batches = len(windows) // BATCH_WINDOWS + 1
        batches = zip(
            np.array_split(windows, n_batches),
            np.array_split(core_scores, n_batches, axis=1),
        )
        for batch, batch_core_scores in batches:
            scores = compute_emissions(self.weights, np.ascontiguousarray(batch.T))
            scores[:, OUTSIDE] += (batch.T == PADDING) * np.float32(_PADDING_SCORE)
            batch_core_scores[:] = scores[MARGIN:-MARGIN].transpose(1, 2, 0)
        return core_scores.reshape(len(core_scores), -1), lengths_to_offsets(
            n_windows * CORE
        )


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    config: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Fit a tagger to texts and their spans. If spans overlap, the later one takes precedence."""
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    if not kinds:
        raise ValueError("the examples hold no span to learn from")
    symbols, tags = _encode_examples(examples, kinds)
    rng = np.random.default_rng(config.seed)
    embedding = rng.normal(size=(256, config.embedded))
    for class_bytes in (list(characters.encode()) for characters in _CHARACTER_CLASSES):
        embedding[class_bytes] = embedding[class_bytes[0]]
    embedding[128:] = embedding[ord("a")]

    weights = init_weights(embedding, config.hidden, len(kinds) + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        _, grads = compute_loss_and_gradients(
            weights, *_sample_windows(symbols, tags, config, rng)
        )
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads)) + 1e-9
        step_size = config.learning_rate * min(1, 2 - 2 * (step - 1) / config.steps)
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad / grad_norm - m)
            v += 0.01 * (np.square(grad / grad_norm) - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
        transitions = weights.transitions
        transitions[:] = np.minimum(transitions - transitions[OUTSIDE, OUTSIDE], 0)
    return Tagger(kinds, weights)


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per code point (its first UTF-8 byte) and each text's symbol count."""
    data, _ = get_text_buffers(texts)
    first_bytes = data[(data & 0xC0) != 0x80]
    return np.maximum(first_bytes, PADDING + 1), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def _encode_examples(
    examples: Sequence[tuple[str, Sequence[Span]]], kinds: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    symbols, lengths = _encode_symbols(
        pa.array([text for text, _ in examples], pa.string())
    )
    offsets = lengths_to_offsets(lengths)
    tags = np.zeros_like(symbols)
    for example_tags, (_, spans) in zip(np.split(tags, offsets[1:]), examples):
        for kind, start, end in spans:
            example_tags[start:end] = kinds.index(kind) + 1
    return np.insert(symbols, offsets[1:], PADDING), np.insert(
        tags, offsets[1:], OUTSIDE
    )


def _sample_windows(
    symbols: np.ndarray,
    tags: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a batch of windows, masking spans at the edges since truncated spans are ambiguous."""
    starts = rng.integers(len(symbols), size=config.batch)
    indices = (np.arange(config.window)[:, None] + starts) % len(symbols)
    in_span = tags[indices] != OUTSIDE
    truncated = (
        np.logical_and.accumulate(in_span)
        | np.logical_and.accumulate(in_span[::-1])[::-1]
    )
    return np.where(truncated, PADDING, symbols[indices]), np.where(
        truncated, OUTSIDE, tags[indices]
    )

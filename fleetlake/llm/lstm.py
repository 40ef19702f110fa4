"""NumPy forward and backward passes of a bidirectional LSTM for sequence tagging.

The batch is the last axis and the two directions are stacked on another, so each time step is a
single matrix multiplication over the whole batch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleetlake.llm.crf import loss_and_gradients

# This symbol resets the state, so padding acts as a sequence boundary.
PADDING = 0


class Weights(NamedTuple):
    """The LSTM and CRF weights, or their gradients, which have the same shapes.

    `gates` (direction, 4 * hidden, embedding_dim + hidden + 1) projects to the input, forget and
    output gates and the cell candidate. `output` (direction, tag, hidden) projects to tag scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


def init_weights(
    embedding: np.ndarray, hidden: int, n_tags: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for the given embedding, with the forget gates biased open."""
    input_dim = embedding.shape[1] + hidden + 1
    gates = rng.normal(0, 0.5 * input_dim**-0.5, (2, 4 * hidden, input_dim))
    gates[:, hidden : 2 * hidden, -1] = np.linspace(0, 1.5, hidden)
    output = rng.normal(0, hidden**-0.5, (2, n_tags, hidden))
    arrays = embedding, gates, output, np.zeros((n_tags, 1)), np.eye(n_tags) * 3 - 3
    return Weights(*(array.astype(np.float32) for array in arrays))


def compute_emissions(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return emission scores of shape (time, tag, batch) for symbols of shape (time, batch)."""
    emissions = np.tile(weights.bias, (len(symbols), 1, symbols.shape[1]))
    for t, (*_, state) in enumerate(
        _iter_forward_steps(weights, _stack_bidirectional(symbols))
    ):
        forward_scores, backward_scores = weights.output @ state
        emissions[t] += forward_scores
        emissions[-1 - t] += backward_scores
    return emissions


def compute_loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the CRF loss for `tags` and its gradients using backpropagation through time."""
    bi_symbols = _stack_bidirectional(symbols)
    inputs, gates, cells, states = map(
        np.stack, zip(*_iter_forward_steps(weights, bi_symbols))
    )
    scores = weights.output @ states
    emissions = scores[:, 0] + scores[::-1, 1] + weights.bias
    loss, d_emissions, d_transitions = loss_and_gradients(
        emissions, weights.transitions, tags
    )

    d_scores = _stack_bidirectional(d_emissions)
    d_gates = _gate_gradients(
        weights, bi_symbols, gates, cells, weights.output.mT @ d_scores
    )
    n_symbols, embedding_dim = weights.embedding.shape
    d_embedded = np.moveaxis(weights.gates[:, :, :embedding_dim].mT @ d_gates, 2, 0)
    return loss, Weights(
        np.stack(
            [np.bincount(bi_symbols.ravel(), d.ravel(), n_symbols) for d in d_embedded],
            axis=1,
        ),
        (d_gates @ inputs.mT).sum(axis=0),
        (d_scores @ states.mT).sum(axis=0),
        d_emissions.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _iter_forward_steps(
    weights: Weights, bi_symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the inputs, gate activations, cell state and hidden state at each time step."""
    hidden = weights.output.shape[2]
    batch_size = bi_symbols.shape[2]
    cell = state = np.zeros((2, hidden, batch_size), weights.gates.dtype)
    ones = np.ones_like(cell[:, :1])
    for symbols, mask in zip(bi_symbols, (bi_symbols != PADDING).astype(cell.dtype)):
        inputs = np.concatenate(
            [weights.embedding.take(symbols, axis=0).mT, state, ones], axis=1
        )
        gates = (weights.gates @ inputs).reshape(2, 4, hidden, batch_size)
        # sigmoid(2x) = (1 + tanh x) / 2, so one tanh call covers all three gates and the candidate.
        np.tanh(gates, out=gates)
        gates[:, :3] += 1
        gates[:, :3] *= 0.5
        cell = gates[:, 1] * cell
        cell += gates[:, 0] * gates[:, 3]
        cell *= mask[:, None]
        state = gates[:, 2] * np.tanh(cell)
        yield inputs, gates, cell, state


def _gate_gradients(
    weights: Weights,
    bi_symbols: np.ndarray,
    gates: np.ndarray,
    cells: np.ndarray,
    d_states: np.ndarray,
) -> np.ndarray:
    """Backpropagate hidden state gradients from the output layer to the gate pre-activations."""
    n_steps, _, _, hidden, batch_size = gates.shape
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    tanh_cells = np.tanh(cells)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    d_gates = np.stack(
        [candidate, prev_cells, tanh_cells, input_gate * (1 - candidate**2)], axis=2
    )
    d_gates[:, :, :3] *= 2 * gates[:, :, :3] * (1 - gates[:, :, :3])
    d_state_d_cell = output_gate * (1 - tanh_cells**2)
    mask = (bi_symbols != PADDING).astype(cells.dtype)[:, :, None]
    recurrent_weights = np.ascontiguousarray(weights.gates[:, :, -1 - hidden : -1].mT)

    d_cell = d_recurrent = np.zeros_like(cells[0])
    for t in range(n_steps - 1, -1, -1):
        d_state = d_states[t] + d_recurrent
        d_cell = (d_cell + d_state * d_state_d_cell[t]) * mask[t]
        d_gates[t, :, :2] *= d_cell[:, None]
        d_gates[t, :, 2] *= d_state
        d_gates[t, :, 3] *= d_cell
        d_recurrent = recurrent_weights @ d_gates[t].reshape(2, 4 * hidden, batch_size)
        d_cell *= forget_gate[t]
    return d_gates.reshape(n_steps, 2, 4 * hidden, batch_size)

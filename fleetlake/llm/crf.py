"""Linear-chain conditional random field (CRF) for batched sequences or one very long sequence.

Batched emissions have shape (time, tag, sequence), and `transitions[a, b]` scores tag b after a.
"""

import numpy as np

# Tag for positions outside any span.
OUTSIDE = 0

# Long sequences are split into blocks of this many positions and decoded as a batch.
BLOCK = 128


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tags, with shape (time, sequence), using the Viterbi algorithm."""
    scores = emissions.copy()
    for t in range(1, len(scores)):
        scores[t] += (scores[t - 1][:, None] + transitions[:, :, None]).max(axis=0)
    tags = np.empty((len(scores), scores.shape[2]), np.uint8)
    tags[-1] = scores[-1].argmax(axis=0)
    for t in range(len(scores) - 2, -1, -1):
        tags[t] = (scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
    return tags


def viterbi_decode_long(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the exact Viterbi path for one sequence with emissions of shape (tag, time).

    Positions beyond either end are treated as `OUTSIDE`. The `OUTSIDE` self-transition must score
    0, and no transition may score higher. Each run of provably `OUTSIDE` positions is collapsed to
    a single position before decoding.
    """
    candidate_mask = _may_lie_in_span(emissions, transitions)
    positions = np.flatnonzero(candidate_mask | np.roll(candidate_mask, 1))
    log_one_hot = np.where(np.eye(len(transitions), dtype=bool), 0.0, -np.inf)
    n_blocks = len(positions) // BLOCK + 1
    blocks = np.tile(log_one_hot[OUTSIDE][:, None], (BLOCK, 1, n_blocks))
    block_idx, step_idx = np.divmod(np.flatnonzero(candidate_mask[positions]), BLOCK)
    blocks[step_idx, :, block_idx] = emissions[:, candidate_mask].T

    boundary_tags = _decode_block_boundaries(blocks, transitions)
    blocks[0] += transitions[boundary_tags[:-1]].T
    blocks[-1] += log_one_hot[boundary_tags[1:]].T
    tags = np.full(len(candidate_mask), OUTSIDE, np.uint8)
    tags[candidate_mask] = viterbi_decode(blocks, transitions)[step_idx, block_idx]
    return tags


def _may_lie_in_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Flag positions in any interval whose gain exceeds the cost of opening and closing a span."""
    min_span_cost = -transitions[OUTSIDE, 1:].max() - transitions[1:, OUTSIDE].max()
    cumulative_gain = np.zeros(emissions.shape[1] + 1)
    np.cumsum(
        emissions[1:].max(axis=0) - emissions[OUTSIDE],
        dtype=float,
        out=cumulative_gain[1:],
    )
    max_gain = np.maximum.accumulate(cumulative_gain[:0:-1])[::-1]
    max_gain -= np.minimum.accumulate(cumulative_gain, out=cumulative_gain)[:-1]
    return max_gain > min_span_cost


def _decode_block_boundaries(blocks: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best path's tag before each consecutive block and after the last one.

    `block_scores[a, b, i]` is the best score of block `i` if it follows tag a and ends in tag b.
    """
    transition_scores = transitions[:, :, None]
    block_scores = transition_scores + blocks[0]
    for step_emissions in blocks[1:]:
        block_scores = (block_scores[:, :, None] + transition_scores).max(
            axis=1
        ) + step_emissions
    path_scores = block_scores[OUTSIDE, :, 0]
    backpointers = []
    for block_idx in range(1, blocks.shape[2]):
        candidate_scores = path_scores[:, None] + block_scores[:, :, block_idx]
        path_scores = candidate_scores.max(axis=0)
        backpointers.append(candidate_scores.argmax(axis=0))
    boundary_tags = [OUTSIDE]
    for previous_tags in reversed(backpointers):
        boundary_tags.append(previous_tags[boundary_tags[-1]])
    return np.array([OUTSIDE, *reversed(boundary_tags)])


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `tags` and its emission and transition gradients."""
    shifted = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(shifted)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for t in range(len(exp_emissions)):
        unnormalized = (
            exp_emissions[t] * (exp_transitions.T @ forward[t - 1])
            if t
            else exp_emissions[t]
        )
        scales[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / scales[t]
    backward = np.ones_like(exp_emissions)
    weighted_backward = exp_emissions / scales
    for t in range(len(exp_emissions) - 1, 0, -1):
        weighted_backward[t] *= backward[t]
        backward[t - 1] = exp_transitions @ weighted_backward[t]

    gold = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        emissions.dtype
    )
    sum_axes = ([0, 2], [0, 2])
    gold_transitions = np.tensordot(gold[:-1], gold[1:], sum_axes)
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], weighted_backward[1:], sum_axes
    )
    loss = (
        np.log(scales).sum()
        - (gold * shifted).sum()
        - (gold_transitions * transitions).sum()
    )
    return (
        float(loss),
        forward * backward - gold,
        expected_transitions - gold_transitions,
    )

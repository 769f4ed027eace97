"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

Sequences are concatenated into one score array, with a row per word and a column per label.
"""

from collections.abc import Iterator

import numpy as np

from pointledger.llm.arrays import lengths_to_offsets, concat_ranges


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each word, given the full sequence."""
    forward, backward = _forward_backward(
        _compute_potentials(scores), lengths, np.exp(transitions)
    )
    forward *= backward
    return _normalise_rows(forward)


def compute_gradients(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and transition gradients of the negative log-likelihood of `labels`."""
    potentials = _compute_potentials(scores)
    exp_transitions = np.exp(transitions)
    forward, backward = _forward_backward(potentials, lengths, exp_transitions)
    score_grad = _normalise_rows(forward * backward)
    score_grad[np.arange(len(labels)), labels] -= 1

    target_rows = np.flatnonzero(concat_ranges(0, lengths))
    left_messages = forward[target_rows - 1]
    right_messages = potentials[target_rows] * backward[target_rows]
    left_messages /= ((left_messages @ exp_transitions) * right_messages).sum(
        axis=1, keepdims=True
    )
    transition_grad = (left_messages.T @ right_messages) * exp_transitions
    np.subtract.at(transition_grad, (labels[target_rows - 1], labels[target_rows]), 1)
    return score_grad, transition_grad


def _forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages, each normalised to sum to 1 to avoid underflow.

    Words are ordered by position, longest sequence first. The sequences active at a position are
    then a prefix of those active at the previous one, so each step is a single matrix product.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = lengths_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)

    def iter_step_slices(positions: range) -> Iterator[tuple[slice, slice]]:
        for position in positions:
            prev_start, start, stop = offsets[position - 1 : position + 2].tolist()
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    forward = np.empty_like(potentials)
    forward[packed_indices] = potentials
    backward = np.ones_like(potentials)
    for prev, curr in iter_step_slices(range(len(batch_sizes) - 1, 0, -1)):
        backward[prev] = _normalise_rows(
            (backward[curr] * forward[curr]) @ exp_transitions.T
        )
    for prev, curr in iter_step_slices(range(1, len(batch_sizes))):
        forward[curr] = _normalise_rows(
            (forward[prev] @ exp_transitions) * forward[curr]
        )
    forward = forward.take(packed_indices, axis=0)
    return forward, backward.take(packed_indices, axis=0)


def _compute_potentials(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return _normalise_rows(np.exp(shifted, out=shifted))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.einsum("ij->i", matrix)[:, None]
    return matrix

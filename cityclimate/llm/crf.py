"""Batched forward-backward for linear-chain conditional random fields over variable-length sequences."""

import numpy as np

from cityclimate.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)

_BLOCK_STEPS = 64


def _forward_messages(
    potentials: np.ndarray, lengths: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward message into each position from all earlier positions in its sequence.

    Sequences are split into blocks that are processed together, so a long sequence takes no more NumPy
    calls than a short one. Each block is recomputed until its incoming message converges.
    """
    num_states = len(transition_potentials)
    block_offsets = lengths_to_offsets(-(-lengths // _BLOCK_STEPS))
    num_blocks = block_offsets[-1]
    padded_indices = concat_ranges(block_offsets[:-1] * _BLOCK_STEPS, lengths)
    padded_potentials = np.ones(
        (num_blocks, _BLOCK_STEPS, num_states), potentials.dtype
    )
    padded_potentials.reshape(-1, num_states)[padded_indices] = potentials
    is_continuation = np.ones(num_blocks + 1, bool)
    is_continuation[block_offsets] = False

    messages = np.empty_like(padded_potentials)
    incoming = np.full((num_states, num_blocks), 1 / num_states, potentials.dtype)
    stale_blocks = np.arange(num_blocks)
    while len(stale_blocks):
        message = incoming[:, stale_blocks]
        steps = padded_potentials[stale_blocks].transpose(1, 2, 0).copy()
        for step in steps:
            step[:], message = message, transition_potentials.T @ (message * step)
            message /= message.sum(axis=0)
        messages[stale_blocks] = steps.transpose(2, 0, 1)
        has_next = is_continuation[stale_blocks + 1]
        next_blocks = stale_blocks[has_next] + 1
        message = message[:, has_next]
        changed = (
            abs(incoming[:, next_blocks] - message)
            > 100 * np.finfo(message.dtype).eps * message
        ).any(axis=0)
        stale_blocks = next_blocks[changed]
        incoming[:, stale_blocks] = message[:, changed]
    return messages.reshape(-1, num_states).take(padded_indices, axis=0)


class Posterior:
    """Posterior over the labels of concatenated sequences, given emission and transition log-scores."""

    def __init__(
        self, emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ):
        lengths = np.diff(offsets)
        self._offsets = offsets
        self._moves = np.exp(transitions - transitions.max()).astype(emissions.dtype)
        self._potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        self._forward = (
            _forward_messages(self._potentials, lengths, self._moves) * self._potentials
        )
        self._backward = _forward_messages(
            self._potentials[::-1], lengths[::-1], self._moves.T
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each state at each position."""
        joint = self._forward * self._backward
        return joint / np.einsum("ij->i", joint)[:, None]

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of states, summed over all sequences."""
        next_positions = np.flatnonzero(~run_start_mask(parent_indices(self._offsets)))
        left = self._forward[next_positions - 1]
        right = (self._potentials * self._backward)[next_positions]
        return (
            (left.T / np.einsum("ij,ij->i", left @ self._moves, right))
            @ right
            * self._moves
        )

"""Batched forward-backward algorithm for a linear-chain conditional random field (Lafferty et al., 2001)."""

from __future__ import annotations

import numpy as np

from stridelake.llm.arrays import counts_to_offsets, ragged_indices


class Lattice:
    """The distribution over label assignments for a batch of sequences.

    ``potentials`` is a ragged array with one positive number per position and label, and
    ``transitions[a, b]`` is the score of the transition from label ``a`` to label ``b``.
    """

    def __init__(
        self, potentials: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
    ):
        # Pack positions in time-major order, longest sequence first, so each time step is a contiguous slice.
        lengths = np.diff(bounds)
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        seq_idx, step_idx = ragged_indices(lengths)
        batch_sizes = np.bincount(step_idx)
        offsets = counts_to_offsets(batch_sizes)
        self._places = offsets[step_idx] + length_rank[seq_idx]
        self._follows = step_idx > 0
        self._factors = np.exp(transitions - transitions.max()).astype(potentials.dtype)

        order = np.empty_like(self._places)
        order[self._places] = np.arange(len(order))
        emissions = potentials.take(order, axis=0)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        ones = np.ones_like(self._factors)
        steps = list(
            zip(offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist())
        )
        for prev_start, start, size in steps:
            message = forward[prev_start : prev_start + size].dot(self._factors)
            forward[start : start + size] *= message / message.dot(ones)
        transposed_factors = self._factors.T.copy()
        for prev_start, start, size in reversed(steps):
            message = (
                emissions[start : start + size] * backward[start : start + size]
            ).dot(transposed_factors)
            backward[prev_start : prev_start + size] = message / message.dot(ones)
        self._local = emissions
        self._forward = forward
        self._backward = backward

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward
        joint /= joint.dot(np.ones_like(self._factors))
        return joint.take(self._places, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        target_positions = np.flatnonzero(self._follows)
        prev_forward = self._forward[self._places[target_positions - 1]]
        weighted_backward = (self._local * self._backward)[
            self._places[target_positions]
        ]
        normalizers = (prev_forward.dot(self._factors) * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return self._factors * (prev_forward / normalizers).T.dot(weighted_backward)

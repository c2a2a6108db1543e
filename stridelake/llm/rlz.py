"""Relative Lempel-Ziv parsing (Kuruppu et al., 2010) of word sequences against a reference block.

A block is a batch of passages, indexed by a suffix array over their words. Each passage is factored
against the whole block, excluding self-matches at the same position.
"""

from __future__ import annotations

import numpy as np


class ReferenceBlock:
    """Suffix array index over passages, given as a ragged array of zero-based word ids."""

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray):
        passage_ids = np.arange(len(offsets) - 1)
        # End each passage with a unique sentinel so that matches cannot cross passage boundaries.
        symbols = np.insert(
            word_ids.astype(np.int32),
            offsets[1:],
            word_ids.max(initial=0) + 1 + passage_ids,
        )
        self._starts = offsets[:-1] + passage_ids
        self._ends = offsets[1:] + passage_ids
        self._ranks = [symbols]
        self._sort_suffixes()

    def long_factors(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage ids, offsets and lengths of factors covering all repeats of ``min_length`` words.

        All passages are parsed in lockstep, each taking the longest match at its cursor and then advancing.
        A repeat may start inside that factor and extend past it, so parsing resumes ``min_length - 1`` words
        before the end of the factor.
        """
        passage_ids = np.flatnonzero(self._starts + min_length <= self._ends)
        cursors = self._starts[passage_ids]
        factors = [np.zeros((3, 0), np.int64)]
        while len(passage_ids):
            lengths = self._longest_matches(cursors)
            factors.append(
                np.stack([passage_ids, cursors - self._starts[passage_ids], lengths])[
                    :, lengths >= min_length
                ]
            )
            cursors = cursors + np.maximum(lengths - min_length + 1, 1)
            active = cursors + min_length <= self._ends[passage_ids]
            passage_ids = passage_ids[active]
            cursors = cursors[active]
        return tuple(np.concatenate(factors, axis=1))

    def _sort_suffixes(self) -> None:
        """Build the suffix array by prefix doubling.

        Two suffixes share a rank at level ``j`` if their first ``2 ** j`` symbols are equal.
        """
        size = len(self._ranks[0])
        while True:
            prev_ranks = self._ranks[-1]
            prefix_length = 1 << len(self._ranks) - 1
            keys = prev_ranks.astype(np.int64) << 32
            keys[:-prefix_length] |= prev_ranks[prefix_length:]
            self._order = np.argsort(keys)
            ranks = np.empty(size, np.int32)
            ranks[self._order] = (
                np.cumsum(np.diff(keys[self._order], prepend=-1) != 0) - 1
            )
            self._ranks.append(ranks)
            if ranks[self._order[-1]] == size - 1:
                return

    def _longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return each suffix's longest match length. Only its two neighbours in the suffix array need checking."""
        predecessors, successors = (
            self._order.take(self._ranks[-1][positions] + step, mode="wrap")
            for step in (-1, 1)
        )
        return np.maximum(
            self._common_lengths(positions, predecessors),
            self._common_lengths(positions, successors),
        )

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks[:-1]))):
            lengths += (ranks[left + lengths] == ranks[right + lengths]) * (1 << level)
        return lengths

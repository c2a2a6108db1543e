"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Every element has one exponentially distributed value per register. A register stores the minimum over
a set's elements, quantized to powers of ``BASE``. The probability that two sets match on a register
approximates their Jaccard similarity, and the sketch of a union is the element-wise maximum of the sketches.
"""

from __future__ import annotations

import numpy as np

from stridelake.llm.arrays import GOLDEN_RATIO_64, mix64

NUM_REGISTERS = 256

# With this base and rate, 16-bit registers are sufficient for sets of any size.
BASE, RATE = 1.001, 20
REGISTER_TYPE = np.dtype("<u2")

# Maximum probability of missing a pair at the threshold because it shares no LSH band.
MAX_BAND_MISS_RATE = 1e-5

# Reject a similarity whose log-likelihood is this far below the maximum (five standard deviations).
_REJECTION_LOG_RATIO = 12.5

_ELEMENTS_PER_BLOCK = 2**15
_SIMILARITY_GRID = np.linspace(0, 1, 26)


def compute_sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set in a ragged array of 64-bit hashes. Empty sets get all zeros."""
    registers = np.zeros((len(offsets) - 1, NUM_REGISTERS), REGISTER_TYPE)
    set_ids = np.repeat(np.arange(len(registers)), np.diff(offsets))
    for start in range(0, len(elements), _ELEMENTS_PER_BLOCK):
        block = slice(start, start + _ELEMENTS_PER_BLOCK)
        rows = slice(set_ids[start], set_ids[block][-1] + 1)
        registers[rows] = merge(
            registers[rows], _sketch_block(elements[block], set_ids[block] - rows.start)
        )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two batches of sketches row by row, giving the sketch of each union."""
    return np.maximum(left, right)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width, in registers, with a miss rate below ``MAX_BAND_MISS_RATE`` at the threshold."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (NUM_REGISTERS // width) < MAX_BAND_MISS_RATE
    )
    return max(valid_widths, default=1)


def has_matching_band(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Check whether each pair of rows matches on every register of some band. Rows must contain whole bands."""
    matches = left == right
    return np.logical_and.reduce(
        [matches[:, register::width] for register in range(width)]
    ).any(axis=1)


def log_likelihoods(
    num_greater: np.ndarray,
    num_less: np.ndarray,
    size_fraction: np.ndarray,
    similarity: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood of ``similarity`` given the register comparison counts.

    ``num_greater`` and ``num_less`` count the first set's registers that are above and below the second's.
    ``size_fraction`` is the first set's size divided by the sum of both sizes.
    """

    def exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
        return np.maximum(
            -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-12
        )

    p_greater = exceedance_probability(size_fraction - (1 - size_fraction) * similarity)
    p_less = exceedance_probability(1 - size_fraction - size_fraction * similarity)
    p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
    return (
        num_greater * np.log(p_greater)
        + num_less * np.log(p_less)
        + (NUM_REGISTERS - num_greater - num_less) * np.log(p_equal)
    )


def may_reach_threshold(
    left: np.ndarray,
    right: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Use a likelihood-ratio test to check whether each pair's similarity could reach ``threshold``.

    Both sketches in a pair must come from non-empty sets.
    """
    num_greater, num_less = (
        np.count_nonzero(mask, axis=1)[:, None] for mask in (left > right, left < right)
    )
    size_fraction = (left_size / (left_size + right_size))[:, None]
    max_similarity = np.minimum(left_size, right_size) / np.maximum(
        left_size, right_size
    )
    grid_loglik = log_likelihoods(
        num_greater, num_less, size_fraction, max_similarity[:, None] * _SIMILARITY_GRID
    )
    estimate = max_similarity * _SIMILARITY_GRID[grid_loglik.argmax(axis=1)]
    threshold_loglik = log_likelihoods(
        num_greater,
        num_less,
        size_fraction,
        np.minimum(max_similarity, threshold)[:, None],
    )[:, 0]
    return (max_similarity >= threshold) & (
        (estimate >= threshold)
        | (grid_loglik.max(axis=1) - threshold_loglik < _REJECTION_LOG_RATIO)
    )


def _sketch_block(elements: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for one block of elements.

    Each element generates ascending values with exponentially distributed gaps, each for a random register.
    It stops once it cannot lower any of its set's minima, so large sets cost about one draw per element.
    """
    minima = np.full((set_ids[-1] + 1, NUM_REGISTERS), np.inf)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws, num_draws + max(1, num_draws // 2), dtype=np.uint64
        )
        draws = mix64((draw_indices * GOLDEN_RATIO_64)[:, None] + elements)
        uniform = ((draws >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52
        values = last_values - np.log(uniform).cumsum(axis=0)
        register_indices = set_ids * NUM_REGISTERS + (
            draws.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), values.ravel())
        active = values[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        num_draws += len(draw_indices)
    levels = np.floor(1 - np.log(minima / (NUM_REGISTERS * RATE)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)

"""SetSketch (Ertl, 2021): MinHash minima quantized to exponentially spaced 16-bit levels."""

from __future__ import annotations

import numpy as np

from paystar.llm.arrays import GOLDEN_GAMMA, mix64

REGISTER_DTYPE = np.dtype("<u2")

# The ratio between adjacent levels, and the exponential rate of an element's value per register.
# These values let 16-bit registers cover cardinalities from 1 to 10^18.
_BASE = 1.001
_RATE = 20.0


def sketch(elements: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute the sketch registers for a set of 64-bit hashes. The empty set gives all zeros.

    Each element seeds an increasing sequence of points with exponential gaps, and each point is
    assigned to a random register. A register stores the level of its minimum point. Sampling stops
    once an element exceeds every register's minimum, so in a large set most draw only one point.
    Two sets match in a register with a probability of at least their Jaccard similarity.
    """
    minima = np.full(num_registers, np.inf)
    last_points = np.zeros(len(elements))
    total_draws = 0
    batch_size = 1 + 4 * num_registers // (len(elements) + 1)
    while len(elements):
        seed_offsets = (
            np.arange(total_draws + 1, total_draws + batch_size + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        random_bits = mix64(seed_offsets[:, None] + elements)
        points = last_points - np.log(
            ((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40
        ).cumsum(axis=0)
        register_indices = ((random_bits & 0xFFFFFF) * num_registers >> 24).view(
            np.int64
        )
        np.minimum.at(minima, register_indices.ravel(), points.ravel())
        may_improve = points[-1] < minima.max()
        elements = elements[may_improve]
        last_points = points[-1][may_improve]
        total_draws = total_draws + batch_size
        batch_size = 2 * batch_size + 1
    levels = np.floor(1 - np.log(minima / (num_registers * _RATE)) / np.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    registers: np.ndarray,
    cardinality: int,
    other_registers: np.ndarray,
    other_cardinalities: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of several others by maximum likelihood.

    With cardinalities normalized so that ``u + v = 1``, a register is greater with probability
    ``u - vJ`` and less with ``v - uJ``; at this base, quantization shifts either by under 0.0002.
    The likelihood of the greater, less and equal counts peaks at a root of a quadratic. Using all
    three is more precise than counting equal registers alone, especially when cardinalities differ.
    """
    num_registers = len(registers)
    num_greater = np.count_nonzero(registers > other_registers, axis=1)
    num_less = np.count_nonzero(registers < other_registers, axis=1)
    u = cardinality / (cardinality + other_cardinalities)
    v = 1 - u
    u_term = u * u * (num_registers - num_greater)
    v_term = v * v * (num_registers - num_less)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * num_greater * num_less * (u * v) ** 2
    )
    return (u_term + v_term - sqrt_discriminant) / (2 * num_registers * u * v)

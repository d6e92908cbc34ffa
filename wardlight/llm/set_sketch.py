"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Every element has an exponentially distributed value for each register. A register stores the set's
minimum value, quantized to an integer power of ``BASE``, in two bytes. As in MinHash, the register
collision probability approximates Jaccard similarity. As in HyperLogLog, sketches are mergeable.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wardlight.llm.batches import GOLDEN_GAMMA, mix64

# The paper's settings for two-byte registers, which cover sets of up to 10 ** 18 elements.
BASE = 1.001
RATE = 20.0
MAX_REGISTER = 2**16 - 1

_REGISTER_BITS = np.uint64(22)
_REGISTER_MASK = (np.uint64(1) << _REGISTER_BITS) - np.uint64(1)


def sketch(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of registers per set of unsigned 64-bit hashes, all zeros for an empty set.

    Each element's values are generated in ascending order as Poisson arrival times and assigned to
    random registers. Generation stops once they reach the set's largest register minimum, so a
    large set needs only a few draws per element rather than one per register.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    rng_states = np.concatenate(sets)
    last_arrivals = np.zeros(len(set_indices))
    num_draws = 1
    while len(rng_states):
        increments = np.arange(1, num_draws + 1, dtype=np.uint64) * GOLDEN_GAMMA
        bits = mix64(rng_states + increments[:, None])
        uniform = (bits >> _REGISTER_BITS).view(np.int64) + 0.5
        arrival_times = np.log(2.0 ** (64 - int(_REGISTER_BITS))) - np.log(uniform)
        for arrival in arrival_times:
            arrival += last_arrivals
            last_arrivals = arrival
        register_indices = (
            (bits & _REGISTER_MASK) * np.uint64(num_registers) >> _REGISTER_BITS
        ).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (register_indices + set_indices * num_registers).ravel(),
            arrival_times.ravel(),
        )
        active = np.flatnonzero(last_arrivals < minima.max(axis=1)[set_indices])
        rng_states = rng_states[active] + increments[-1]
        last_arrivals = last_arrivals[active]
        set_indices = set_indices[active]
        num_draws += 1 + num_draws // 3
    exponents = np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE))
    return exponents.clip(0, MAX_REGISTER).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(a, b)


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash the registers in ``num_bands`` equal-sized LSH bands, with a different seed per band."""
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(sketches), 1)
    )
    for values in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def estimate_jaccard(
    query_sketch: np.ndarray,
    query_size: int,
    candidate_sketches: np.ndarray,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate a set's Jaccard similarity to each candidate by maximum likelihood, given set sizes.

    Let u and v be the two sizes as fractions of their sum. A query register is higher with
    probability u - vJ, lower with probability v - uJ, and equal otherwise. This holds as ``BASE``
    approaches 1, where the joint likelihood of the three counts peaks at the root of a quadratic.
    """
    frac_higher = np.count_nonzero(query_sketch > candidate_sketches, axis=1) / len(
        query_sketch
    )
    frac_lower = np.count_nonzero(query_sketch < candidate_sketches, axis=1) / len(
        query_sketch
    )
    u = query_size / (query_size + candidate_sizes)
    v = candidate_sizes / (query_size + candidate_sizes)
    u_term = u * u * (1 - frac_higher)
    v_term = v * v * (1 - frac_lower)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * frac_higher * frac_lower * (u * v) ** 2
    )
    return (u_term + v_term - sqrt_discriminant) / (2 * u * v)

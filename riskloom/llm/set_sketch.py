"""SetSketch signatures for sets of word shingles.

Each set element draws an exponentially distributed value per register, and the register stores the
negated logarithm of the minimum, quantized to 16 bits. Equal sets have equal sketches, the sketch
of a union is the element-wise maximum, and the probability that two sets match in a register
approximates their Jaccard similarity.
"""

import math
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from riskloom.llm.arrays import mixed, lengths_to_offsets, offsets_to_segment_ids

# The LSH false negative rate (no shared band) is 6e-9 at similarity 0.85 and 5e-6 at 0.8.
BANDS = 40
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
REGISTER_TYPE = np.dtype("<u2")

_BASE = 1.001
_RATE = 20.0
_VALUES_PER_BATCH = 2**19
# Reject a pair when the log-likelihood ratio of its estimate to the threshold is this many nats.
_LOG_RATIO_THRESHOLD = 20.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of ``size``-word shingles, ignoring ASCII case.

    A text with fewer than ``size`` words produces one shingle; a text with no words produces none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    words += [b""] * (size - len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.sort(
        np.correlate(hashes, _HASH_MULTIPLIER ** np.arange(size, dtype=np.uint64))
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def compute_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set produces all zeros.

    Each element draws ascending values with exponential spacings and assigns each to a random
    register. It stops once its value exceeds all of its set's minima, usually within two draws.
    """
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    set_ids = offsets_to_segment_ids(
        lengths_to_offsets(np.array([len(hashes) for hashes in sets], np.int64))
    )
    minima = np.full((len(sets), REGISTERS), np.inf)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        extra_draws = min(num_draws // 2, _VALUES_PER_BATCH // len(elements))
        draw_idx = np.arange(num_draws, num_draws + 1 + extra_draws, dtype=np.uint64)
        random_bits = mixed(mixed(draw_idx)[:, None] ^ elements)
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
        spacings = -np.log(uniform)
        spacings[0] += last_values
        values = np.cumsum(spacings, axis=0)
        register_idx = (random_bits.view(np.int64) & 0xFFFFFF) * REGISTERS >> 24
        flat_idx = set_ids * np.int64(REGISTERS) + register_idx
        np.minimum.at(minima.ravel(), flat_idx.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        num_draws += len(draw_idx)
    levels = 1 - np.log(minima / (_RATE * REGISTERS)) / math.log(_BASE)
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Return one hash per LSH band for each sketch."""
    weights = mixed(np.arange(BAND_REGISTERS, dtype=np.uint64))
    return registers.reshape(-1, BANDS, BAND_REGISTERS) @ weights


class JointLikelihood:
    """Jaccard similarity estimator for one set against others, from their sketches and sizes."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        sizes: np.ndarray,
    ):
        self._higher = np.count_nonzero(registers > other_registers, axis=-1)
        self._lower = np.count_nonzero(registers < other_registers, axis=-1)
        self._equal = REGISTERS - self._higher - self._lower
        self._own_share = size / (size + sizes)
        self._other_share = sizes / (size + sizes)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood Jaccard estimate, in closed form for a base near 1."""
        own_term = self._own_share**2 * (self._equal + self._lower)
        other_term = self._other_share**2 * (self._equal + self._higher)
        product = self._own_share * self._other_share
        root = np.sqrt(
            (own_term - other_term) ** 2 + 4 * self._higher * self._lower * product**2
        )
        return (own_term + other_term - root) / (2 * REGISTERS * product)

    def allows(self, threshold: float) -> np.ndarray:
        """Test by likelihood ratio whether the true similarity could reach ``threshold``."""
        estimate = self.estimate()
        log_ratio = self._log_likelihood(estimate) - self._log_likelihood(threshold)
        return (estimate >= threshold) | (log_ratio < _LOG_RATIO_THRESHOLD)

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_higher = _higher_register_probability(
            self._own_share - self._other_share * similarity
        )
        p_lower = _higher_register_probability(
            self._other_share - self._own_share * similarity
        )
        log_probs = np.log(
            np.maximum([p_higher, p_lower, 1 - p_higher - p_lower], 1e-300)
        )
        return (
            self._higher * log_probs[0]
            + self._lower * log_probs[1]
            + self._equal * log_probs[2]
        )


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability a set's register is higher, given its exclusive share of the union."""
    return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(_BASE)

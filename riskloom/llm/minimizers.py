"""Minimizers: position-independent anchors for matching identical substrings.

A window's anchor is the minimum hash over its substrings of about half the window length. It depends
only on the window's bytes, and adjacent windows usually share the same anchor.
"""

import numpy as np

from riskloom.llm.arrays import mixed, run_starts, sliding_uint64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHE_BLOCK_SIZE = 2**15


def windows_per_anchor(window_size: int) -> int:
    """Return how many consecutive ``window_size``-byte windows contain a given anchor occurrence."""
    return window_size - max(1, window_size // 2 - 1) + 1


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of windows with the same anchor.

    ``data`` holds the concatenated texts. Windows never cross a text boundary.
    """
    minima = _window_minima(data, window_size)
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.append(run_starts(minima), True)
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    in_bounds = starts < np.repeat(
        start_limits, np.diff(np.searchsorted(starts, offsets))
    )
    return (
        starts[in_bounds],
        np.diff(boundaries)[in_bounds],
        mixed(minima[starts[in_bounds]]),
    )


def hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = hashes * _HASH_MULTIPLIER + data[starts + offset]
    return mixed(hashes)


def _window_minima(data: np.ndarray, window_size: int) -> np.ndarray:
    hashes_per_window = windows_per_anchor(window_size)
    ngram_length = window_size - hashes_per_window + 1
    packed_bytes = sliding_uint64(np.append(data, np.zeros(window_size, np.uint8)))
    minima = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _CACHE_BLOCK_SIZE):
        end = min(start + _CACHE_BLOCK_SIZE, len(data))
        hashes = np.zeros(end - start + hashes_per_window - 1, np.uint64)
        for offset in range(0, ngram_length, 8):
            excess_bits = np.uint64(8 * max(0, offset + 8 - ngram_length))
            hashes ^= hashes >> np.uint64(32)
            hashes += packed_bytes[start + offset :][: len(hashes)] << excess_bits
            hashes *= _HASH_MULTIPLIER
        n_covered = 1
        while n_covered < hashes_per_window:
            step = min(n_covered, hashes_per_window - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered += step
        minima[start:end] = hashes
    return minima

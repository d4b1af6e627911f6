"""Suffix array construction and duplicate substring search within one partition of a corpus."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_starts,
    batch_ranges,
    sliding_uint64,
)

# Small enough for two ranks and a position to fit in one 64-bit sort key.
SHARD_BYTES = 2**20
_SEED_BYTES = 5
_RANKS_PAST_END = 8


@dataclass(frozen=True)
class _Shard:
    """A shard's sorted distinct strings, their minimum owners, and each window's string index."""

    strings: np.ndarray
    earliest: np.ndarray
    string_of_window: np.ndarray


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes with the same first ``depth`` bytes form a group and share a rank. Each pass sorts only
    the unresolved groups, by the rank of the suffix ``depth`` bytes ahead, which doubles the
    depth.
    """
    size = len(text)
    if size > SHARD_BYTES:
        raise ValueError(f"A shard holds at most {SHARD_BYTES} bytes")
    bits = (size + _RANKS_PAST_END).bit_length()
    suffix_array = np.empty(size, np.int64)
    # Sentinel ranks decrease past the end, so a suffix sorts before longer ones that it prefixes.
    rank = np.empty(size + _RANKS_PAST_END, np.int32)
    rank[size:] = np.arange(_RANKS_PAST_END)[::-1]
    sa_idx = suffixes = np.arange(size)
    keys = (sliding_uint64(text).byteswap() >> np.uint64(64 - 8 * _SEED_BYTES)).view(
        np.int64
    )
    depth = _SEED_BYTES
    while len(sa_idx):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffix_array[sa_idx] = suffixes = keys & ((1 << bits) - 1)
        is_group_start = run_starts(keys >> bits)
        group_ranks = np.maximum.accumulate(sa_idx * is_group_start) + _RANKS_PAST_END
        rank[suffixes] = group_ranks
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        sa_idx = sa_idx[unresolved]
        suffixes = suffixes[unresolved]
        keys = group_ranks[unresolved] << bits | rank[depth:][suffixes]
        depth *= 2
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    As in Kasai's algorithm, suffixes are visited in text order and reuse the previous match: while
    their predecessors are also consecutive, the LCP just decreases by one. Bytes are compared only
    where that chain breaks, vectorized over all such positions.
    """
    size = len(text)
    if size == 0:
        return np.zeros(0, np.int64)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size, suffix_array[:-1])
    is_chain_start = np.ones(size, bool)
    is_chain_start[1:] = predecessor[1:] != predecessor[:-1] + 1
    # The first suffix starting with a given byte has no match for the next position to reuse.
    is_chain_start[(suffix_array[run_starts(text[suffix_array])] + 1) % size] = True
    chain_starts = np.flatnonzero(is_chain_start)
    match_ends = chain_starts + _match_lengths(
        text, chain_starts, predecessor[chain_starts]
    )
    return (
        np.repeat(match_ends, np.diff(chain_starts, append=size))[suffix_array]
        - suffix_array
    )


def min_owner_per_window(
    text: np.ndarray,
    offsets: np.ndarray,
    owners: np.ndarray,
    length: int,
    shard_bytes: int,
) -> np.ndarray:
    """Return, for each ``length``-byte window, the minimum owner id among identical windows.

    ``text`` holds concatenated chunks, each with an owner and at least one window. The chunks are
    batched into shards with one suffix array each, and the shards are merged by binary search.
    """
    shards = [
        _index_shard(text, offsets[start : end + 1], owners[start:end], length)
        for start, end in batch_ranges(np.diff(offsets), shard_bytes)
    ]
    for left, right in combinations(shards, 2):
        left_idx = np.searchsorted(left.strings, right.strings).clip(
            max=len(left.strings) - 1
        )
        matches = np.flatnonzero(left.strings[left_idx] == right.strings)
        min_owners = np.minimum(
            left.earliest[left_idx[matches]], right.earliest[matches]
        )
        left.earliest[left_idx[matches]] = right.earliest[matches] = min_owners
    return np.concatenate(
        [owners[:0], *(shard.earliest[shard.string_of_window] for shard in shards)]
    )


def _index_shard(
    text: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int
) -> _Shard:
    """Group identical windows, which are adjacent in the suffix array with LCP >= ``length``."""
    text = text[offsets[0] : offsets[-1]]
    window_counts = np.diff(offsets) - length + 1
    position_to_window = np.full(len(text), -1, np.int32)
    position_to_window[expand_ranges(offsets[:-1] - offsets[0], window_counts)] = (
        np.arange(window_counts.sum())
    )

    suffix_array = build_suffix_array(text)
    group_ids = lengths_to_offsets(build_lcp_array(text, suffix_array) < length)[1:]
    window_ids = position_to_window[suffix_array]
    sa_idx = np.flatnonzero(window_ids >= 0)
    window_ids = window_ids[sa_idx]
    is_group_start = run_starts(group_ids[sa_idx])
    string_of_window = np.empty(len(window_ids), np.int32)
    string_of_window[window_ids] = np.cumsum(is_group_start) - 1
    strings = sliding_window_view(text, length)[suffix_array[sa_idx[is_group_start]]]
    min_owners = np.minimum.reduceat(
        np.repeat(owners, window_counts)[window_ids], np.flatnonzero(is_group_start)
    )
    return _Shard(strings.view(f"S{length}").ravel(), min_owners, string_of_window)


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    words = sliding_uint64(np.append(text, np.uint8(0)))
    max_lengths = len(text) - np.maximum(left, right)
    lengths = _count_matching_bytes(words[left], words[right])
    active = np.flatnonzero((lengths == 8) & (max_lengths > 8))
    while len(active):
        offsets = lengths[active]
        matched_bytes = _count_matching_bytes(
            words[left[active] + offsets], words[right[active] + offsets]
        )
        lengths[active] += matched_bytes
        active = active[(matched_bytes == 8) & (offsets + 8 < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff_bits = left ^ right
    return (np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3).astype(
        np.int64
    )

"""Byte-level BPE encoding and decoding, vectorized over batches of documents.

Each task deduplicates the words in a block and builds an inverted index from adjacent token pairs
to their positions. Merges are applied in rank order, each at all of its positions at once, and
only the two pairs adjacent to a merge are reindexed. Words are encoded independently, so the
result does not depend on block boundaries and no shuffle is required.
"""

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_runs,
    run_offsets,
    run_starts,
    batch_ranges,
)
from riskloom.llm.blocks import map_blocks
from riskloom.llm.documents import text_bytes

# Pre-tokenization regex. Splits text into words that are encoded separately: English contractions,
# letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MERGE_BATCH_BYTES = 8 * 2**20
_DECODE_BATCH_TOKENS = 2**18
_NO_MERGE = -1
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by ID, with their merge rules. A token's ID is its merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary by deriving merges from ``ranks``, which must cover all 256 bytes."""
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = [None] * (max(ranks.values()) + 1)
        # A max-value sentinel key keeps binary search results in bounds.
        merges = {np.iinfo(np.int64).max: _NO_MERGE}
        for token, rank in ranks.items():
            tokens[rank] = token
            if pair := _find_merge_pair(token, ranks):
                if any(len(part) > 1 and ranks[part] > rank for part in pair):
                    raise ValueError(
                        f"Token {token!r} ranks before a token that it is made of"
                    )
                merges[ranks[pair[0]] << 32 | ranks[pair[1]]] = rank
        keys = sorted(merges)
        return cls(
            pa.array(tokens, pa.large_binary()),
            np.array([ranks[bytes([value])] for value in range(256)], np.int32),
            np.array(keys, np.int64),
            np.array([merges[key] for key in keys], np.int32),
            pattern,
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full text without special tokens, returning ``doc_id`` and ``token_ids``.

    Null or empty text produces no tokens. Rows are encoded independently, so duplicate rows and
    null IDs are preserved. Other columns are ignored; empty input produces an empty result.
    """
    return map_blocks(
        _texts(docs),
        lambda block: [block["doc_id"], encode_texts(block["text"], vocabulary)],
        _ENCODED_SCHEMA,
        block_size=_MERGE_BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's tokens, returning ``doc_id``, ``token_ids`` and the ``decoded`` bytes.

    A null list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """
    return map_blocks(
        encoded_df.select(
            F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
        ),
        lambda block: [
            *block.columns,
            decode_token_ids(block["token_ids"], vocabulary),
        ],
        _DECODED_SCHEMA,
        sized_by="token_ids",
        block_size=_DECODE_BATCH_TOKENS,
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode each document, using one Python worker per task instead of two."""

    def encode_and_decode(block: pa.RecordBatch) -> list[pa.Array]:
        token_ids = encode_texts(block["text"], vocabulary)
        ranges = batch_ranges(
            token_ids.value_lengths().to_numpy(), _DECODE_BATCH_TOKENS
        )
        decoded = [
            decode_token_ids(token_ids[start:end], vocabulary) for start, end in ranges
        ]
        return [block["doc_id"], token_ids, pa.concat_arrays(decoded)]

    return map_blocks(
        _texts(docs), encode_and_decode, _DECODED_SCHEMA, block_size=_MERGE_BATCH_BYTES
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode a block of UTF-8 texts as token IDs. Each distinct word is encoded only once."""
    pretokenize = regex.compile(vocabulary.pattern).findall
    word_to_id = defaultdict(count().__next__)
    word_ids, text_offsets = array("i"), [0]
    for text in texts:
        word_ids.extend(
            map(
                word_to_id.__getitem__,
                pretokenize(text.as_py().decode(errors="replace")),
            )
        )
        text_offsets.append(len(word_ids))
    unique_encodings = apply_merges(
        pa.array(list(word_to_id), pa.large_string()), vocabulary
    )
    word_encodings = unique_encodings.take(np.frombuffer(word_ids, np.int32))
    return list_array(
        word_encodings.values, word_encodings.offsets.to_numpy()[text_offsets]
    )


def decode_token_ids(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode a block of token ID lists to bytes."""
    list_offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    data, token_offsets = flatten_bytes(tokens)
    unknown_positions = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    has_unknown = np.diff(np.searchsorted(unknown_positions, list_offsets)) > 0
    decoded = binary_array(data, token_offsets[list_offsets])
    return decoded.take(pa.array(np.arange(len(decoded)), mask=has_unknown))


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply BPE merges in rank order and return the token IDs of each word.

    All words share one doubly linked list, with an unmergeable sentinel before and after each word.
    """
    data, offsets = flatten_bytes(words)
    sentinel = len(vocabulary.tokens)
    positions = np.arange(1, len(data) + 1, dtype=np.int32) + offsets_to_segment_ids(
        offsets
    )
    tokens = np.full(len(data) + len(offsets), sentinel, np.int32)
    tokens[positions] = vocabulary.byte_ids[data]
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos = next_pos - 2

    index = _PairIndex(len(tokens))
    index.post(
        positions, vocabulary.merge_ranks(tokens[positions], tokens[positions + 1])
    )
    while index:
        rank, left = index.pop()
        # Pairs overlap in a run such as "aaaaa", so merge only every other pair.
        is_run_start = np.ones(len(left), bool)
        is_run_start[1:] = next_pos[left[:-1]] != left[1:]
        if not is_run_start.all():
            left = left[positions_in_runs(is_run_start) % 2 == 0]
        right = next_pos[left]
        tokens[left], tokens[right] = rank, sentinel
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        index.withdraw(right)
        predecessors = prev_pos[left]
        affected = np.concatenate([predecessors[tokens[predecessors] != rank], left])
        index.post(
            affected,
            vocabulary.merge_ranks(tokens[affected], tokens[next_pos[affected]]),
        )

    token_positions = np.flatnonzero(tokens != sentinel)
    word_boundaries = offsets + np.arange(len(offsets))
    return list_array(
        tokens[token_positions], np.searchsorted(token_positions, word_boundaries)
    )


class _PairIndex:
    """Inverted index from each token pair, keyed by merge rank, to its start positions."""

    def __init__(self, size: int):
        self._rank_at = np.full(size, _NO_MERGE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs starting at these positions, lazily invalidating earlier postings."""
        self._rank_at[positions] = ranks
        is_mergeable = ranks != _NO_MERGE
        entries = np.sort(
            ranks[is_mergeable].astype(np.int64) << 32 | positions[is_mergeable]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(run_starts(ranks))
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._postings:
                heapq.heappush(self._ranks, rank)
            self._postings.setdefault(rank, []).append(positions[start:end])

    def withdraw(self, positions: np.ndarray) -> None:
        """Invalidate the pairs starting at these positions."""
        self._rank_at[positions] = _NO_MERGE

    def pop(self) -> tuple[int, np.ndarray]:
        """Pop the lowest rank and return it with its still-valid positions in ascending order."""
        rank = heapq.heappop(self._ranks)
        positions = np.concatenate(self._postings.pop(rank))
        return rank, np.sort(positions[self._rank_at[positions] == rank])


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Run BPE on the bytes of ``token`` to find the unique pair that merges into it, if any."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        merged_pairs = [left + right for left, right in pairwise(parts)]
        candidates = [
            (ranks[pair], i) for i, pair in enumerate(merged_pairs) if pair in ranks
        ]
        if not candidates:
            return None
        _, i = min(candidates)
        parts[i : i + 2] = [merged_pairs[i]]
    return parts if len(parts) == 2 else None

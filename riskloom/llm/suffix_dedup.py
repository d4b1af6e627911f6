"""Exact substring deduplication across documents, using suffix arrays.

Suffix arrays over arbitrary partitions of a corpus would need an all-pairs comparison, so the data
is partitioned by content instead. Each byte window has an anchor (minimizer) shared by identical
windows, and all windows with the same anchor go to the same task:

1. Documents are hash-partitioned once into blocks, and anchors are counted across all blocks. A
   window whose anchor occurs only once in the corpus cannot be a duplicate and is skipped.
2. The remaining windows are shuffled by anchor, in overlapping chunks. Each task builds suffix
   arrays to find the first document that contains each window.
3. The results are shuffled back to the blocks, which remove the duplicate bytes from their texts.

Identical chunks are deduplicated within a block before the shuffle. Windows with a hot anchor are
partitioned by a hash of their full content, so that frequent passages do not cause skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    binary_array,
    distinct,
    expand_ranges,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    run_starts,
    segment_sums,
)
from riskloom.llm.blocks import BLOCK_SIZE
from riskloom.llm.documents import DOCUMENT_KEY, MAX_DOC_ID, select_keyed_texts
from riskloom.llm.minimizers import (
    find_anchor_runs,
    hash_substrings,
    windows_per_anchor,
)
from riskloom.llm.parcels import PACKED_SCHEMA, pack_records, unpack_records
from riskloom.llm.suffix_arrays import SHARD_BYTES, min_owner_per_window
from riskloom.runtime import task_count

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_ROW_BYTES = 16
# Anchor bits beyond the bit length of the corpus size. Collisions only affect performance.
_EXTRA_ANCHOR_BITS = 6

_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "i8"), ("block", "i4"), ("uses", "i4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "i8"), ("hot", "?")])
# Duplicate status of a run of consecutive windows in a block. ``origin`` is either the offset of
# identical windows in the same document, whose status the run inherits, or a sentinel below.
_WINDOW_RUN_FIELDS = [("start", "i4"), ("windows", "i4"), ("origin", "i4")]
_WINDOW_RUN_DTYPE = np.dtype(_WINDOW_RUN_FIELDS)
_REPEATED, _UNDECIDED = -1, -2


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Each output row has the ``doc_id``, the original UTF-8 length ``n_bytes``, the maximal
    ``removed`` byte ranges and the ``kept`` bytes, which may end mid-character. Substrings are
    matched against the original input, may overlap and never span documents. The result is exact
    for any ``block_bytes`` and ``shard_bytes``, which only bound per-task memory.

    Null texts are treated as empty. Null ids sort last. Rows with the same id are not deduplicated
    against each other, and each produces an output row. Other columns are ignored. Empty input
    returns no rows.
    """
    if length < 1:
        raise ValueError("The strings must be at least one byte long")
    texts = select_keyed_texts(docs)
    total_bytes = (
        texts.agg(F.sum(F.length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    search = _DuplicateSearch(
        length=length,
        blocks=max(task_count(docs.sparkSession), math.ceil(total_bytes / block_bytes)),
        anchor_bits=total_bytes.bit_length() + _EXTRA_ANCHOR_BITS,
        hot_uses=block_bytes // (2 * length),
        shard_bytes=shard_bytes,
    )
    block_id = F.pmod(F.xxhash64(*DOCUMENT_KEY), search.blocks).cast("int")
    # All three steps reuse this exchange.
    blocks = texts.withColumn("block", block_id).repartition("block").groupBy("block")

    anchor_counts = blocks.applyInArrow(
        lambda rows: search.tally_anchors(rows), PACKED_SCHEMA
    )
    shared_anchors = anchor_counts.groupBy("address").applyInArrow(
        lambda packed: search.find_shared(packed), PACKED_SCHEMA
    )
    chunks = blocks.cogroup(shared_anchors.groupBy("address")).applyInArrow(
        lambda rows, packed: search.send_pieces(rows, packed), PACKED_SCHEMA
    )
    window_runs = chunks.groupBy("address").applyInArrow(
        lambda packed: search.judge(packed), PACKED_SCHEMA
    )
    return blocks.cogroup(window_runs.groupBy("address")).applyInArrow(
        lambda rows, packed: search.cut(rows, packed), _RESULT_SCHEMA
    )


class _Block:
    """A block's texts, concatenated in a deterministic order regardless of input row order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        self.number = rows["block"][0].as_py()
        self.data, self.offsets = flatten_bytes(self.rows["text"])
        self.ids = self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, positions, "right") - 1]


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side steps of the search. The number of anchor partitions equals ``blocks``."""

    length: int
    blocks: int
    anchor_bits: int
    hot_uses: int
    shard_bytes: int

    @property
    def _piece_bytes(self) -> int:
        return self.length + windows_per_anchor(self.length) - 1

    @property
    def _piece_type(self) -> np.dtype:
        payload_fields = [
            ("block", "i4"),
            ("doc_id", "i8"),
            ("text", "u1", (self._piece_bytes,)),
        ]
        return np.dtype(_WINDOW_RUN_FIELDS + payload_fields)

    def tally_anchors(self, rows: pa.Table) -> pa.Table:
        """Count the anchors in a block and route each count to its anchor's partition."""
        block = _Block(rows)
        anchors, counts = np.unique(self._runs(block)[2], return_counts=True)
        anchor_counts = _build_records(
            _ANCHOR_COUNT_DTYPE, anchor=anchors, block=block.number, uses=counts
        )
        return pack_records(self._task_of(anchors), anchor_counts)

    def find_shared(self, packed_counts: pa.Table) -> pa.Table:
        """Route anchors that occur more than once back to their blocks, flagging the hot ones."""
        anchor_counts = unpack_records(packed_counts, _ANCHOR_COUNT_DTYPE)
        anchor_counts = anchor_counts.take(np.argsort(anchor_counts["anchor"]))
        group_offsets = run_offsets(run_starts(anchor_counts["anchor"]))
        totals = np.repeat(
            segment_sums(anchor_counts["uses"], group_offsets), np.diff(group_offsets)
        )
        shared = anchor_counts.compress(totals > 1)
        is_hot = totals[totals > 1] > self.hot_uses
        return pack_records(
            shared["block"],
            _build_records(_SHARED_ANCHOR_DTYPE, anchor=shared["anchor"], hot=is_hot),
        )

    def send_pieces(self, rows: pa.Table, packed_anchors: pa.Table) -> pa.Table:
        """Emit the chunks around shared anchors, plus status records for in-block duplicates."""
        block = _Block(rows)
        shared = unpack_records(packed_anchors, _SHARED_ANCHOR_DTYPE)
        starts, window_counts, anchors = self._runs(block)
        # The shared anchors are distinct and come first, so their codes are also their indices.
        anchor_codes = distinct(pa.array(np.append(shared["anchor"], anchors)))[1][
            len(shared) :
        ]
        run_idx = np.flatnonzero(anchor_codes < len(shared))
        chunks, source_idx = _split_runs(
            starts[run_idx], window_counts[run_idx], windows_per_anchor(self.length)
        )
        chunks = self._filled(block, chunks)
        run_idx = run_idx[source_idx]

        is_hot = shared["hot"][anchor_codes[run_idx]] & (chunks["origin"] == _UNDECIDED)
        hot_windows = self._filled(
            block, _split_runs(chunks["start"][is_hot], chunks["windows"][is_hot], 1)[0]
        )
        window_hashes = self._shortened(
            hash_substrings(block.data, hot_windows["start"], self.length)
        )
        chunks = np.concatenate([chunks.compress(~is_hot), hot_windows])
        partition_ids = self._task_of(
            np.append(anchors[run_idx[~is_hot]], window_hashes)
        )
        return pack_records(
            np.where(chunks["origin"] == _UNDECIDED, partition_ids, block.number),
            chunks,
        )

    def judge(self, packed_chunks: pa.Table) -> pa.Table:
        """Find windows that occur in an earlier document and route the results to their blocks."""
        chunks = unpack_records(packed_chunks, self._piece_type)
        is_undecided = chunks["origin"] == _UNDECIDED
        candidates = chunks.compress(is_undecided)
        resolved = chunks.compress(~is_undecided)
        starts, window_counts, chunk_idx = self._repeated_runs(candidates)
        window_runs = [
            _build_records(
                _WINDOW_RUN_DTYPE, start=starts, windows=window_counts, origin=_REPEATED
            ),
            _build_records(
                _WINDOW_RUN_DTYPE,
                **{name: resolved[name] for name in _WINDOW_RUN_DTYPE.names}
            ),
        ]
        return pack_records(
            np.append(candidates["block"][chunk_idx], resolved["block"]),
            np.concatenate(window_runs),
        )

    def cut(self, rows: pa.Table, packed_runs: pa.Table) -> pa.Table:
        """Remove the bytes of all duplicate windows from a block's texts."""
        block = _Block(rows)
        duplicate_starts = np.flatnonzero(
            _mark_repeated_windows(
                len(block.data), unpack_records(packed_runs, _WINDOW_RUN_DTYPE)
            )
        )
        is_range_start = run_starts(
            offsets_to_segment_ids(np.searchsorted(duplicate_starts, block.offsets))
        )
        is_range_start[1:] |= np.diff(duplicate_starts) > self.length
        run_bounds = run_offsets(is_range_start)
        starts = duplicate_starts[run_bounds[:-1]]
        ends = duplicate_starts[run_bounds[1:] - 1] + self.length

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
        )
        kept_bytes = block.data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        range_offsets = np.searchsorted(starts, block.offsets)
        kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[range_offsets]
        doc_starts = np.repeat(block.offsets[:-1], np.diff(range_offsets))
        removed_ranges = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_bytes": np.diff(block.offsets),
                "removed": list_array(removed_ranges, range_offsets),
                "kept": binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
            }
        )

    def _runs(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, window_counts, anchors = find_anchor_runs(
            block.data, block.offsets, self.length
        )
        return starts, window_counts, self._shortened(anchors)

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.anchor_bits)).astype(np.int64)

    def _task_of(self, anchors: np.ndarray) -> np.ndarray:
        return anchors // math.ceil(2**self.anchor_bits / self.blocks)

    def _texts(self, chunks: np.ndarray) -> pa.Array:
        sizes = chunks["windows"] + self.length - 1
        byte_mask = np.arange(self._piece_bytes, dtype=np.int32) < sizes[:, None]
        return binary_array(chunks["text"][byte_mask], lengths_to_offsets(sizes))

    def _filled(self, block: _Block, window_runs: np.ndarray) -> np.ndarray:
        """Build chunk records. Only each first occurrence stays undecided and keeps its bytes."""
        starts = window_runs["start"]
        window_counts = window_runs["windows"]
        doc_ids = block.ids_at(window_runs["start"])
        chunks = _build_records(
            self._piece_type, start=starts, windows=window_counts, block=block.number
        )
        padded = np.append(block.data, np.zeros(self._piece_bytes, np.uint8))
        chunks["text"] = sliding_window_view(padded, self._piece_bytes)[starts]
        text_codes = distinct(self._texts(chunks))[1]
        first_idx = np.flatnonzero(run_starts(np.maximum.accumulate(text_codes)))[
            text_codes
        ]
        is_first = first_idx == np.arange(len(first_idx))
        duplicate_origins = np.where(
            doc_ids[first_idx] < doc_ids, _REPEATED, starts[first_idx]
        )
        chunks["origin"] = np.where(is_first, _UNDECIDED, duplicate_origins)
        chunks["doc_id"] = doc_ids * is_first
        sizes = (window_counts + self.length - 1) * is_first
        chunks["text"] *= np.arange(self._piece_bytes, dtype=np.int32) < sizes[:, None]
        return chunks

    def _repeated_runs(
        self, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and chunk index of window runs found in an earlier document."""
        unique_texts, text_codes = distinct(self._texts(chunks))
        owners = np.full(len(unique_texts), MAX_DOC_ID)
        np.minimum.at(owners, text_codes, chunks["doc_id"])
        data, offsets = flatten_bytes(unique_texts)
        min_doc_ids = min_owner_per_window(
            data, offsets, owners, self.length, self.shard_bytes
        )

        first_windows = lengths_to_offsets(np.diff(offsets) - self.length + 1)[
            text_codes
        ]
        window_offsets = lengths_to_offsets(chunks["windows"])
        chunk_idx = offsets_to_segment_ids(window_offsets)
        doc_ids = np.repeat(chunks["doc_id"], chunks["windows"])
        is_duplicate = (
            min_doc_ids[expand_ranges(first_windows, chunks["windows"])] < doc_ids
        )
        run_bounds = run_offsets(run_starts(is_duplicate, chunk_idx))
        is_duplicate_run = is_duplicate[run_bounds[:-1]]
        start_idx = run_bounds[:-1][is_duplicate_run]
        chunk_idx = chunk_idx[start_idx]
        return (
            chunks["start"][chunk_idx] + start_idx - window_offsets[chunk_idx],
            np.diff(run_bounds)[is_duplicate_run],
            chunk_idx,
        )


def _build_records(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array with the length of the first field. Omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _split_runs(
    starts: np.ndarray, window_counts: np.ndarray, max_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into records of at most ``max_windows`` windows, with their source run indices."""
    chunk_offsets = lengths_to_offsets(-(-window_counts // max_windows))
    run_idx = offsets_to_segment_ids(chunk_offsets)
    offsets_in_run = (
        np.arange(chunk_offsets[-1]) - chunk_offsets[run_idx]
    ) * max_windows
    counts = np.minimum(window_counts[run_idx] - offsets_in_run, max_windows)
    return (
        _build_records(
            _WINDOW_RUN_DTYPE, start=starts[run_idx] + offsets_in_run, windows=counts
        ),
        run_idx,
    )


def _mark_repeated_windows(size: int, window_runs: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the block positions where a duplicate window starts."""
    is_duplicate = np.zeros(size, bool)
    duplicates = window_runs.compress(window_runs["origin"] < 0)
    back_refs = window_runs.compress(window_runs["origin"] >= 0)
    is_duplicate[expand_ranges(duplicates["start"], duplicates["windows"])] = True
    ref_positions = expand_ranges(back_refs["start"], back_refs["windows"])
    origin_positions = expand_ranges(back_refs["origin"], back_refs["windows"])
    # Two passes: a chunk can reference a hot chunk whose windows are themselves back-references.
    for _ in range(2):
        is_duplicate[ref_positions] = is_duplicate[origin_positions]
    return is_duplicate

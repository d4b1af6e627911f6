"""Split documents into shards of near-equal byte size using histogram sort.

Documents are ordered by a 128-bit key: the text hash followed by the id hash. Each pass scans a
narrow table of keys and sizes, counts the exact bytes between candidate boundaries (probes), and
adds probes where a splitter is still too far from its target. The documents are then shuffled once.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import unique_column_name, text_bytes, text_key
from riskloom.llm.expressions import array_literal
from riskloom.runtime import cached, task_count
from riskloom.sources.tables import write_table

_ID_BITS = 64
_KEY_BITS = 128
_INITIAL_PROBES_PER_PARTITION = 16
_PROBES_PER_REFINEMENT = 64


@dataclass(frozen=True)
class _KeyRange:
    """Histogram bucket summarizing the documents between two adjacent probes."""

    low: int
    high: int
    rows: int
    size: int
    largest: int

    @property
    def holds_one_text(self) -> bool:
        return self.low >> _ID_BITS == self.high >> _ID_BITS


@dataclass(frozen=True)
class _Partition:
    """The key range processed by one task, contained in a single shard."""

    low: int
    shard: int
    first_slot: int


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (its contiguous index in the shard).

    The size is the text's UTF-8 byte length plus one. A shard's total differs from the mean by at
    most ``tolerance`` times the mean or the largest document size, whichever is greater. Identical
    texts get adjacent slots, and are split up only if the group is too large for that bound or for
    one task. Large shards are split across several tasks.

    A null text has size 1 and a null id is treated like any other id. Rows with the same id and
    text get separate slots in the same shard. Other columns pass through, unless they share a name
    with one of the three new columns. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = (F.octet_length(text_bytes()) + 1).cast("long")
    sort_key = F.concat(
        _to_padded_hex(text_key()), _to_padded_hex(F.xxhash64("doc_id"))
    )
    partitions_per_shard = math.ceil(task_count(docs.sparkSession) / num_shards)
    with cached(docs.select(sort_key.alias("key"), size.alias("size"))) as key_sizes:
        ranges = _refine_histogram(
            key_sizes, num_shards, num_shards * partitions_per_shard, tolerance
        )
    partitions = list(_assign_partitions(ranges, num_shards, partitions_per_shard)) or [
        _Partition(0, 0, 0)
    ]

    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    partitioned = (
        docs.withColumns({key_col: sort_key, "size": size})
        .withColumn(
            partition_col,
            _bisect_probes([p.low for p in partitions[1:]], F.col(key_col)),
        )
        .repartitionById(len(partitions), partition_col)
        .withColumn(
            "shard",
            array_literal([p.shard for p in partitions], "int")[F.col(partition_col)],
        )
    )
    first_slot = array_literal([p.first_slot for p in partitions], "long")[
        F.col(partition_col)
    ]
    row_number = F.row_number().over(
        Window.partitionBy("shard", partition_col).orderBy(key_col)
    )
    return partitioned.withColumn("slot", first_slot + row_number - 1).drop(
        key_col, partition_col
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Write the documents as Parquet partitioned by shard, and return the written table."""
    return write_table(shard_documents(docs, num_shards, tolerance), path, ["shard"])


def _refine_histogram(
    key_sizes: DataFrame, num_shards: int, num_partitions: int, tolerance: float
) -> list[_KeyRange]:
    """Refine the histogram until every splitter is within tolerance and no range is oversized."""
    probes = _evenly_spaced_probes(
        0, 2**_KEY_BITS - 1, _INITIAL_PROBES_PER_PARTITION * num_partitions
    )
    while True:
        ranges = _build_histogram(key_sizes, probes)
        ranges_to_refine = list(
            _find_ranges_to_refine(ranges, num_shards, num_partitions, tolerance)
        )
        if not ranges_to_refine:
            return ranges
        probes = {key_range.low for key_range in ranges}
        for key_range in ranges_to_refine:
            probes |= _evenly_spaced_probes(
                key_range.low, key_range.high, _PROBES_PER_REFINEMENT
            )


def _build_histogram(key_sizes: DataFrame, probes: set[int]) -> list[_KeyRange]:
    """Return the non-empty ranges in key order. Collects at most ``len(probes) + 1`` rows."""
    range_stats = key_sizes.groupBy(
        _bisect_probes(sorted(probes), F.col("key")).alias("range")
    ).agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size"))
    return [
        _KeyRange(int(low, 16), int(high, 16), *stats)
        for _, low, high, *stats in sorted(range_stats.collect())
    ]


def _find_ranges_to_refine(
    ranges: Sequence[_KeyRange], num_shards: int, num_partitions: int, tolerance: float
) -> Iterator[_KeyRange]:
    """Yield ranges too coarse around a splitter's target, or over half the mean partition size."""
    total_size = sum(key_range.size for key_range in ranges)
    max_doc_size = max((key_range.largest for key_range in ranges), default=0)
    shard_size = total_size / num_shards
    offset = 0
    for key_range in ranges:
        margin = (
            max(tolerance * shard_size, max_doc_size if key_range.holds_one_text else 0)
            / 2
        )
        next_target = (math.floor((offset + margin) / shard_size) + 1) * shard_size
        offset += key_range.size
        if key_range.low < key_range.high and (
            next_target < offset - margin
            or 2 * key_range.size > total_size / num_partitions
        ):
            yield key_range


def _evenly_spaced_probes(low: int, high: int, count: int) -> set[int]:
    """Return evenly spaced keys in ``(low, high]``, aligned to text hash boundaries if possible."""
    shift = 0 if low >> _ID_BITS == high >> _ID_BITS else _ID_BITS
    width = (high >> shift) - (low >> shift)
    return {((high >> shift) - width * step // count) << shift for step in range(count)}


def _assign_partitions(
    ranges: Sequence[_KeyRange], num_shards: int, partitions_per_shard: int
) -> Iterator[_Partition]:
    """Assign each range to a partition by its byte midpoint, and yield the non-empty partitions."""
    total_size = sum(key_range.size for key_range in ranges)
    shard_row_counts = [0] * num_shards
    offset, prev_partition_id = 0, None
    for key_range in ranges:
        partition_id = (
            (2 * offset + key_range.size)
            * num_shards
            * partitions_per_shard
            // (2 * total_size)
        )
        shard = partition_id // partitions_per_shard
        if partition_id != prev_partition_id:
            yield _Partition(key_range.low, shard, shard_row_counts[shard])
        shard_row_counts[shard] += key_range.rows
        offset = offset + key_range.size
        prev_partition_id = partition_id


def _bisect_probes(probes: Sequence[int], key: Column) -> Column:
    """Count the sorted ``probes`` less than or equal to ``key`` using binary search."""
    if not probes:
        return F.lit(0)
    hex_probes = array_literal(
        [f"{probe:0{_KEY_BITS // 4}X}" for probe in probes], "string"
    )
    strides = array_literal(
        [2**bit for bit in reversed(range(len(probes).bit_length()))], "int"
    )

    def advance(position: Column, stride: Column) -> Column:
        candidate = position + stride
        return F.when(
            F.try_element_at(hex_probes, candidate) <= key, candidate
        ).otherwise(position)

    return F.aggregate(strides, F.lit(0), advance)


def _to_padded_hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")

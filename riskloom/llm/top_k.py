"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into ``m`` slices, and each slice produces a list of partial scores that
sum to the inner product. Queries and candidates are cogrouped into tiles of bounded size.

1. Select the top ``k`` entries of each list in each tile. The ``k``-th highest total among them is
   the cutoff, a lower bound on the true top ``k`` scores.
2. Send the cutoff to all tiles. A total can only reach it if a partial score reaches the uniform
   threshold ``cutoff / m``, so entries below that threshold in every list can be pruned.
3. Sum the partial scores of the remaining entries and emit only totals that reach the cutoff.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import positions_in_runs, run_starts
from riskloom.operators.joins import lookup_join
from riskloom.runtime import checkpoint_to_shared_folder

_LONG = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE = 2**53
_SCORES_PER_BATCH = 2**20
_TILE_KEY = ["query_block", "candidate_block"]
_ENTRY_DDL = "query_id long, vec_id long, score long"
_ENTRY_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


@dataclass(frozen=True)
class _ScoreLists:
    """Score lists for a query batch in one tile. Array axes are (slices,) queries, candidates."""

    partial_scores: np.ndarray
    eligible: np.ndarray
    cutoffs: np.ndarray


def quantize(embeddings: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, mapping each component x to ``floor(scale * x)``.

    Rows are dropped if their vector is null or contains a null, NaN or infinite component.
    """
    components = F.col(column).cast("array<double>")
    finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(components, lambda x: F.floor(scale * x))
    return embeddings.filter(finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_slices: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Self-matches by id are excluded, and a
    query with fewer than ``k`` other candidates returns them all. Ties are broken by ascending id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded, and scores are clamped to the range of a
    long. Other columns are ignored; an empty input returns no rows.
    """
    if min(k, n_slices, block_rows) < 1:
        raise ValueError("k, slices and block_rows must be positive")
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    block_counts = [
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    ]
    candidate_tiles = _replicate_to_tiles(
        candidates, "candidate_block", block_counts
    ).groupBy(*_TILE_KEY)

    def find_top_entries(
        query_df: DataFrame, mask_fn: Callable[[_ScoreLists], np.ndarray]
    ) -> DataFrame:
        def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            batches = _search_tile(tile_queries, tile_candidates, mask_fn, k, n_slices)
            return pa.Table.from_batches(batches, _ENTRY_ARROW_SCHEMA)

        tiles = (
            _replicate_to_tiles(query_df, "query_block", block_counts)
            .groupBy(*_TILE_KEY)
            .cogroup(candidate_tiles)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = tiles.applyInArrow(search, _ENTRY_DDL).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return ranked.filter(F.col("rank") <= k)

    no_cutoff = queries.withColumn("cutoff", F.lit(None).cast("long"))
    initial_top_k = find_top_entries(no_cutoff, partial(_top_k_mask, k=k))
    cutoffs = initial_top_k.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")
    )
    with_cutoff = lookup_join(
        queries, checkpoint_to_shared_folder(cutoffs), ["vec_id"], "left"
    )
    return find_top_entries(with_cutoff, _threshold_mask).select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_k_mask(lists: _ScoreLists, k: int) -> np.ndarray:
    """Return a mask of each list's top ``k`` entries, plus one to allow for a self-match."""
    n_top = min(k + 1, lists.eligible.shape[1])
    mask = np.zeros_like(lists.eligible)
    for scores in lists.partial_scores:
        np.put_along_axis(
            mask, np.argpartition(scores, -n_top)[:, -n_top:], True, axis=1
        )
    return mask


def _threshold_mask(lists: _ScoreLists) -> np.ndarray:
    """Return a mask of the candidates that reach the uniform threshold in at least one list."""
    thresholds = lists.cutoffs // len(lists.partial_scores)
    meets_threshold = (lists.partial_scores >= thresholds[:, None]).any(axis=0)
    return meets_threshold | (lists.cutoffs == _LONG.min)[:, None]


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    mask_fn: Callable[[_ScoreLists], np.ndarray],
    k: int,
    n_slices: int,
) -> Iterator[pa.RecordBatch]:
    """Score the selected entries exactly and yield each query's top ``k`` that reach its cutoff."""
    if not (len(queries) and len(candidates)):
        return
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    cutoffs = queries["cutoff"].fill_null(_LONG.min).to_numpy()
    query_matrix, candidate_matrix = _to_padded_matrices(
        queries["vector"], candidates["vector"]
    )
    slice_pairs = list(
        zip(
            np.array_split(query_matrix, n_slices, 1),
            np.array_split(candidate_matrix, n_slices, 1),
        )
    )
    batch_size = max(1, _SCORES_PER_BATCH // len(candidates))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        lists = _ScoreLists(
            np.stack([left[batch] @ right.T for left, right in slice_pairs]),
            query_ids[batch, None] != candidate_ids,
            cutoffs[batch],
        )
        row, column = np.nonzero(mask_fn(lists) & lists.eligible)
        totals = lists.partial_scores[:, row, column].sum(axis=0)
        scores = totals.clip(_LONG.min, _LONG.max).astype(np.int64)
        selected = np.flatnonzero(scores >= lists.cutoffs[row])
        selected = selected[
            np.lexsort(
                (candidate_ids[column[selected]], ~scores[selected], row[selected])
            )
        ]
        selected = selected[positions_in_runs(run_starts(row[selected])) < k]
        entries = [
            query_ids[batch][row[selected]],
            candidate_ids[column[selected]],
            scores[selected],
        ]
        yield pa.record_batch(entries, schema=_ENTRY_ARROW_SCHEMA)


def _to_padded_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width, in a dtype that multiplies without rounding."""
    vectors = [column.combine_chunks() for column in vector_columns]
    lengths = [column.value_lengths().to_numpy() for column in vectors]
    width = max(1, *(int(length.max()) for length in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in vectors]
    for matrix, column, length in zip(matrices, vectors, lengths):
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    score_bound = width * math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    exact_dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE else object
    return [matrix.astype(exact_dtype) for matrix in matrices]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    is_complete = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull()
    )
    deduplicated = (
        typed.filter(is_complete).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    return checkpoint_to_shared_folder(deduplicated)


def _replicate_to_tiles(
    vectors: DataFrame, hash_axis: str, block_counts: list[int]
) -> DataFrame:
    """Hash each vector to one block of ``hash_axis`` and replicate it across the other axis."""
    for axis, count in zip(_TILE_KEY, block_counts):
        hashed_block = F.pmod(F.xxhash64("vec_id"), count).cast("int")
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        vectors = vectors.withColumn(
            axis, hashed_block if axis == hash_axis else all_blocks
        )
    return vectors

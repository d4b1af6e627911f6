"""Compare documents within a tile by LSH bands, sketch likelihood, then exact Jaccard similarity.

A tile holds either one chunk, where all pairs are considered, or two chunks, where only cross-chunk
pairs are. Tasks emit just enough edges to connect each component, rather than every matching pair.
"""

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    segment_sums,
)
from riskloom.llm.set_sketch import (
    REGISTER_TYPE,
    JointLikelihood,
    band_keys,
    shingle_set,
)


class _Tile:
    def __init__(self, rows: pa.Table, percent: int):
        self.percent = percent
        self.sizes = rows["n_shingles"].to_numpy()
        self.components = rows["component"].to_numpy().copy()
        register_bytes, _ = flatten_bytes(rows["registers"])
        self._registers = register_bytes.view(REGISTER_TYPE).reshape(len(rows), -1)
        self._bands = band_keys(self._registers)
        has_two_chunks = rows["low"][0].as_py() != rows["high"][0].as_py()
        self._sides = (
            rows["chunk"].to_numpy() if has_two_chunks else np.arange(len(rows))
        )

    def unconnected(self, row: int) -> np.ndarray:
        """Return the indices of later rows that still need to be compared with ``row``."""
        later = slice(row + 1, None)
        in_other_component = self.components[later] != self.components[row]
        return (
            np.flatnonzero(
                in_other_component & (self._sides[later] != self._sides[row])
            )
            + row
            + 1
        )

    def plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that share a band with ``row`` and pass the likelihood test."""
        candidates = candidates[
            (self._bands[candidates] == self._bands[row]).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        likelihood = JointLikelihood(
            self._registers[row],
            self.sizes[row],
            self._registers[candidates],
            self.sizes[candidates],
        )
        return candidates[likelihood.allows(self.percent / 100)]


def filter_tile_candidates(rows: pa.Table, percent: int) -> pa.Table:
    """Keep rows with at least one candidate match, so that only their texts need fetching."""
    tile = _Tile(rows, percent)
    has_match = np.zeros(len(rows), bool)
    for row in range(len(rows) - 1):
        candidates = tile.unconnected(row)
        matches = tile.plausible(
            row, candidates[~has_match[candidates]] if has_match[row] else candidates
        )
        has_match[matches] = True
        has_match[row] |= len(matches) > 0
    return rows.filter(has_match)


def link_tile(rows: pa.Table, percent: int, shingle_size: int) -> pa.Table:
    """Return a spanning forest of ``node``/``root`` edges verified by exact Jaccard similarity."""
    rows = rows.sort_by("doc_id")
    tile = _Tile(rows, percent)
    doc_ids = rows["doc_id"].to_numpy()
    hashes = np.concatenate(
        [shingle_set(text, shingle_size) for text in rows["text"].to_pylist()]
    )
    shingles, shingle_ids = distinct(pa.array(hashes))
    shingle_sets = np.split(shingle_ids, lengths_to_offsets(tile.sizes)[1:-1])
    in_current_doc = np.zeros(len(shingles), bool)
    nodes, roots = [], []
    for row in range(len(rows) - 1):
        candidates = tile.plausible(row, tile.unconnected(row))
        if not len(candidates):
            continue
        in_current_doc[shingle_sets[row]] = True
        is_shared = in_current_doc[
            np.concatenate([shingle_sets[i] for i in candidates.tolist()])
        ]
        in_current_doc[shingle_sets[row]] = False
        overlap = segment_sums(is_shared, lengths_to_offsets(tile.sizes[candidates]))
        matches = candidates[
            100 * overlap
            >= percent * (tile.sizes[row] + tile.sizes[candidates] - overlap)
        ]
        if len(matches):
            matched_components, first_indices = np.unique(
                tile.components[matches], return_index=True
            )
            tile.components[np.isin(tile.components, matched_components)] = (
                tile.components[row]
            )
            nodes += doc_ids[matches[first_indices]].tolist()
            roots += [doc_ids[row]] * len(matched_components)
    return pa.table(
        {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
    )

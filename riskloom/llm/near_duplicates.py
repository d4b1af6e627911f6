"""Cluster near-duplicate documents using SetSketch LSH banding with exact verification.

Documents with identical shingle sets are reduced to one representative. Representatives are
partitioned into tiles (see ``neighbourhoods``) and prefiltered using only their sketches. Texts are
fetched only for the remaining candidates, which are compared on their full shingle sets. The
verified links are then merged into connected components.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskloom.llm.blocks import map_blocks
from riskloom.llm.components import connected_components
from riskloom.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
    unique_column_name,
)
from riskloom.llm.near_links import link_tile, filter_tile_candidates
from riskloom.llm.neighbourhoods import (
    band_neighbourhoods,
    cross_chunk_tiles,
    find_oversized_hubs,
    intra_chunk_tiles,
    split_oversized_neighbourhoods,
    rare_shingles,
    with_component,
)
from riskloom.llm.set_sketch import shingle_set, compute_sketches
from riskloom.operators.joins import lookup_join
from riskloom.runtime import checkpoint_to_shared_folder

CHUNK_ROWS = 1024
_SKETCH_BLOCK_BYTES = 2**19
_SKETCH_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, digest binary, registers binary"
)
_TILE_KEY = ["hub", "low", "high"]


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``.
    Each connected component is identified by its smallest id, and that document is kept. The LSH
    bands are tuned for thresholds of 80 percent and above; ``chunk_rows`` only bounds task memory.

    Text that is null or has no words is never linked. Rows with a null id are not matched: they
    have no component and are kept. Rows that share an id are treated as one document with the links
    of all their texts. Other columns are ignored; empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("The threshold must be a percentage above 0")
    sketches = checkpoint_to_shared_folder(_compute_sketches(docs, shingle_words))
    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    representative = F.min(F.struct(*DOCUMENT_KEY, "n_shingles", "registers")).alias(
        "first"
    )
    classes = eligible.groupBy("digest").agg(representative, F.count("*").alias("rows"))
    classes = checkpoint_to_shared_folder(classes.select("first.*", "digest", "rows"))
    duplicate_roots = classes.filter(F.col("rows") > 1).select(
        "digest", F.col("doc_id").alias("root")
    )
    exact_links = lookup_join(eligible, duplicate_roots, ["digest"]).selectExpr(
        "doc_id AS node", "root"
    )

    def find_links(tiles: DataFrame) -> DataFrame:
        return _confirmed_links(tiles, classes, docs, percent, shingle_words)

    members = checkpoint_to_shared_folder(band_neighbourhoods(classes))
    oversized_hubs = checkpoint_to_shared_folder(
        find_oversized_hubs(members, chunk_rows)
    )
    roots = connected_components(
        find_links(intra_chunk_tiles(members, oversized_hubs)).union(exact_links)
    )
    if not oversized_hubs.isEmpty():
        hub_docs = lookup_join(
            members.select("hub", "doc_id"), oversized_hubs.select("hub"), ["hub"]
        )
        hub_docs = checkpoint_to_shared_folder(
            hub_docs.join(classes.select(*DOCUMENT_KEY, "n_shingles"), "doc_id")
        )
        shingles = rare_shingles(
            _lookup_texts(hub_docs, docs), shingle_words, chunk_rows // 2
        )
        cross_tiles = cross_chunk_tiles(
            split_oversized_neighbourhoods(hub_docs, shingles, percent),
            roots,
            chunk_rows,
        )
        roots = connected_components(find_links(cross_tiles).union(roots))

    return with_component(sketches, roots).select(
        *DOCUMENT_KEY,
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return the original rows that ``near_duplicate_groups`` keeps, deduplicated by id and text."""
    groups = near_duplicate_groups(docs, percent, shingle_words)
    keep_col = unique_column_name(docs, "stays")
    decisions = groups.groupBy(*DOCUMENT_KEY, F.col("kept").alias(keep_col)).count()
    decisions = checkpoint_to_shared_folder(
        decisions.filter(~F.col(keep_col) | (F.col("count") > 1))
    )
    flagged = join_document_results(docs, decisions, keep_col)
    deduplicated = flagged.filter(F.col(keep_col).isNull())
    if not decisions.filter(keep_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(keep_col).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(keep_col)


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> list:
        shingle_sets = [
            shingle_set(text, shingle_words) for text in block["text"].to_pylist()
        ]
        return [
            block["doc_id"],
            block["text_key"],
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [registers.tobytes() for registers in compute_sketches(shingle_sets)],
        ]

    return map_blocks(
        select_keyed_texts(docs),
        sketch_block,
        _SKETCH_SCHEMA,
        block_size=_SKETCH_BLOCK_BYTES,
    )


def _confirmed_links(
    tiles: DataFrame,
    classes: DataFrame,
    docs: DataFrame,
    percent: int,
    shingle_words: int,
) -> DataFrame:
    """Prefilter each tile by its sketches, then fetch the candidates' texts and verify the links."""
    assignments = tiles.select(*_TILE_KEY, "chunk", "component", "doc_id")
    tile_sketches = assignments.join(classes.drop("digest", "rows"), "doc_id")
    prefiltered = tile_sketches.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: filter_tile_candidates(tile, percent), tile_sketches.schema
    )
    candidates = checkpoint_to_shared_folder(prefiltered)
    tiles_with_text = candidates.join(
        _lookup_texts(candidates, docs), DOCUMENT_KEY
    ).groupBy(*_TILE_KEY)
    return tiles_with_text.applyInArrow(
        lambda tile: link_tile(tile, percent, shingle_words), "node long, root long"
    )


def _lookup_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    keys = checkpoint_to_shared_folder(candidates.select(*DOCUMENT_KEY).distinct())
    return lookup_join(select_keyed_texts(docs), keys, DOCUMENT_KEY)

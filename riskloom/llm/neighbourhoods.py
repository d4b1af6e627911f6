"""Group near-duplicate candidates by LSH bucket and partition them into tasks of bounded size.

Documents that match on a band of registers share a bucket. Buckets with the same minimum id, their
``hub``, are merged into one neighbourhood to avoid comparing a pair again in every band. Each task
processes a tile: the members of chunks ``low`` and ``high`` of one neighbourhood.

Most neighbourhoods fit in a single chunk. Oversized ones are first linked within each chunk, which
connects nearly all close duplicates in linear time. They are then split by rare shingles, and only
members outside the largest component are compared across chunks. Every pair in a bucket is thus
compared, connected or proven to be below the similarity threshold, and no bucket is truncated.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.blocks import map_blocks
from riskloom.llm.documents import DOCUMENT_KEY
from riskloom.llm.set_sketch import BAND_REGISTERS, BANDS, REGISTER_TYPE, shingle_set
from riskloom.operators.joins import lookup_join
from riskloom.runtime import checkpoint_to_shared_folder

# A document with more shingles than this counts as multiple rows when sizing chunks.
_SHINGLES_PER_ROW = 1024
_MEMBER_COLUMNS = ["hub", "doc_id", "n_shingles"]


def band_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return one row per document and bucket ``hub``, ignoring single-document buckets."""
    band_bytes = BAND_REGISTERS * REGISTER_TYPE.itemsize
    band = F.col("band")
    entries = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    ).select(
        F.xxhash64(
            band, F.substring("registers", band * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "doc_id",
        "n_shingles",
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("n")
    )
    shared_buckets = checkpoint_to_shared_folder(
        buckets.filter(F.col("n") > 1).drop("n")
    )
    return lookup_join(entries, shared_buckets, ["bucket"]).drop("bucket").distinct()


def find_oversized_hubs(members: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Return each ``hub`` whose neighbourhood needs multiple chunks, with its ``chunks`` count."""
    sizes = members.groupBy("hub").agg(
        _chunk_count(F.lit(True), rows_per_chunk).alias("chunks")
    )
    return sizes.filter(F.col("chunks") > 1)


def _chunk_count(condition: Column, rows_per_chunk: int) -> Column:
    """Count the chunks needed for the neighbourhood members that satisfy ``condition``."""
    weight = F.greatest(F.lit(1.0), F.col("n_shingles") / _SHINGLES_PER_ROW)
    return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / rows_per_chunk).cast(
        "int"
    )


def _assign_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("hub", "doc_id"), n_chunks).cast("int")


def intra_chunk_tiles(members: DataFrame, oversized_hubs: DataFrame) -> DataFrame:
    """Build one tile per chunk, replicating the hub to each to connect its near-duplicates."""
    n_chunks = F.coalesce("chunks", F.lit(1))
    hub_chunks = F.when(
        F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), n_chunks - 1)
    )
    chunked = lookup_join(members, oversized_hubs, ["hub"], "left").withColumn(
        "chunk", F.explode(hub_chunks.otherwise(F.array(_assign_chunk(n_chunks))))
    )
    chunk = F.col("chunk")
    return chunked.withColumns(
        {"low": chunk, "high": chunk, "component": F.col("doc_id")}
    )


def rare_shingles(texts: DataFrame, shingle_size: int, max_doc_freq: int) -> DataFrame:
    """Return one row per text and ``shingle``, for shingles in at most ``max_doc_freq`` texts."""

    def extract_shingles(batch: pa.RecordBatch) -> list:
        shingle_sets = [
            shingle_set(text, shingle_size) for text in batch["text"].to_pylist()
        ]
        return [
            batch["doc_id"],
            batch["text_key"],
            [hashes.view("i8") for hashes in shingle_sets],
        ]

    shingled = map_blocks(
        texts, extract_shingles, "doc_id long, text_key long, shingles array<long>"
    )
    shingles = shingled.selectExpr(
        *DOCUMENT_KEY, "size(shingles) AS n_shingles", "explode(shingles) AS shingle"
    )
    frequent = shingles.groupBy("shingle").count().filter(F.col("count") > max_doc_freq)
    with_counts = lookup_join(
        shingles, checkpoint_to_shared_folder(frequent), ["shingle"], "left"
    )
    return checkpoint_to_shared_folder(
        with_counts.filter(F.col("count").isNull()).drop("count").distinct()
    )


def split_oversized_neighbourhoods(
    members: DataFrame, rare_postings: DataFrame, percent: int
) -> DataFrame:
    """Split oversized neighbourhoods without losing any pair that could meet the threshold.

    A pair that shares a rare shingle is grouped with the few texts containing it. For any other
    pair, the rare shingles of both texts lower the similarity bound, which prunes most members.
    """
    shingle_window = Window.partitionBy("shingle")
    by_shingle = rare_postings.withColumns(
        {
            "hub": F.min("doc_id").over(shingle_window),
            "texts": F.count("*").over(shingle_window),
        }
    ).filter(F.col("texts") > 1)

    rare_counts = rare_postings.groupBy(*DOCUMENT_KEY).agg(F.count("*").alias("n_rare"))
    with_counts = members.join(rare_counts, DOCUMENT_KEY, "left").fillna(0, ["n_rare"])
    min_rare_counts = with_counts.groupBy("hub").agg(F.min("n_rare").alias("fewest"))
    n_shingles = F.col("n_shingles")
    by_frequent = lookup_join(
        with_counts, checkpoint_to_shared_folder(min_rare_counts), ["hub"]
    ).filter(
        100 * (n_shingles - F.col("n_rare")) >= percent * (n_shingles + F.col("fewest"))
    )
    return (
        by_shingle.select(*_MEMBER_COLUMNS)
        .union(by_frequent.select(*_MEMBER_COLUMNS))
        .distinct()
    )


def cross_chunk_tiles(
    members: DataFrame, roots: DataFrame, rows_per_chunk: int
) -> DataFrame:
    """Build tiles pairing each chunk outside the largest component with itself and all others."""
    labelled = checkpoint_to_shared_folder(with_component(members, roots))
    main_component = F.max(F.struct("count", "component")).component.alias("main")
    main_by_hub = (
        labelled.groupBy("hub", "component").count().groupBy("hub").agg(main_component)
    )
    with_main = lookup_join(labelled, checkpoint_to_shared_folder(main_by_hub), ["hub"])
    outside_main = F.col("component") != F.col("main")
    chunk_counts = with_main.groupBy("hub").agg(
        _chunk_count(outside_main, rows_per_chunk).alias("outer"),
        _chunk_count(~outside_main, rows_per_chunk).alias("inner"),
    )
    n_outer, n_inner = F.col("outer"), F.col("inner")
    chunk = F.when(outside_main, _assign_chunk(n_outer)).otherwise(
        n_outer + _assign_chunk(n_inner)
    )
    last_partner = F.when(outside_main, n_outer + n_inner).otherwise(n_outer) - 1
    return (
        lookup_join(
            with_main,
            checkpoint_to_shared_folder(chunk_counts.filter(n_outer > 0)),
            ["hub"],
        )
        .withColumn("chunk", chunk)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
    )


def with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = lookup_join(
        df, roots.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return with_roots.withColumn("component", F.coalesce("root", "doc_id")).drop("root")

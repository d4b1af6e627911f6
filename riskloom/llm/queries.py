"""Predefined jobs that each apply one operator to a whole table and return per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import byte_pairs
from riskloom.llm.context_trees import ContextTreeModel
from riskloom.llm.decontamination import benchmark_overlap
from riskloom.llm.documents import DOCUMENT_KEY, text_bytes
from riskloom.llm.expressions import total
from riskloom.llm.language_id import LanguageModel
from riskloom.llm.near_duplicates import near_duplicate_groups
from riskloom.llm.secret_scanner import SecretScanner
from riskloom.llm.sentence_dedup import remove_repeated_sentences
from riskloom.llm.sharding import shard_documents
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.top_k import quantize, top_k
from riskloom.llm.unigrams import UnigramModel
from riskloom.runtime import repartition_small_scan
from riskloom.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def histogram_sharding(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document to one of ``n_shards`` shards of roughly equal byte size.

    ``law`` names the balanced quantity. Adding a shard changes every byte-balanced shard, so
    ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_bytes())
    )
    return shard_documents(docs, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    docs = _load_documents(spark, data_dir)
    vocabulary = load_vocabulary(tokenizer_dir)
    return byte_pairs.round_trip(docs, vocabulary).select("doc_id", *token_digests())


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's candidate credentials and locate those classified as secrets."""
    docs = _load_documents(spark, data_dir)
    results = SecretScanner.for_corpus(docs).scan(docs)
    return results.withColumn("n_secrets", F.size("secrets").cast("long"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 13-grams that also occur in the benchmark."""
    docs = _load_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from the documents, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_sentences(docs).select("doc_id", "text", *_removal_counts())


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and hash the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", *_removal_counts(), digest)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def context_tree_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-tree model and a unigram baseline.

    Both are trained on six sevenths of the documents. Scores are log10 probabilities.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    train_docs = docs.filter(~held_out)
    unigram_model = UnigramModel.fit(train_docs)
    join_key = F.struct(*DOCUMENT_KEY).alias("key")
    baseline = unigram_model.score(docs).select(
        join_key, "n_tokens", "n_known", F.col("log10_probability").alias("base_score")
    )
    scores = ContextTreeModel.fit(train_docs).score(docs).select("*", join_key)
    return scores.join(baseline, "key").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def threshold_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbours of every 50th embedding by integer inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k)


def near_dedup(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group documents that share ``percent``% of their five-word shingles, keeping the first."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), percent
    ).drop("text_key")


def load_vocabulary(tokenizer_dir: str | None = None) -> byte_pairs.Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return byte_pairs.Vocabulary.load(os.path.join(directory, RANK_FILE))


def token_digests() -> list[Column]:
    """Return columns for the token count and SHA-256 digests of ``token_ids`` and ``decoded``."""
    serialized_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs so CPU-heavy work runs in parallel."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _removal_counts() -> list[Column]:
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return [
        total(lengths).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold (fold 2). Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)

"""Corpus preprocessing pipeline for ``riskloom.llm``: converts raw documents to token IDs.

Each stage is materialized as Parquet and read back by the next, so losing an executor only
recomputes its partitions of one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.byte_pairs import round_trip
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.language_id import LanguageModel
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.queries import load_vocabulary, token_digests
from riskloom.llm.secret_scanner import SecretScanner
from riskloom.runtime import resolve_output_folder
from riskloom.sources.tables import read_table, write_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half their text in one of the languages labelled in ``lang``.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from
    training, but if the table has no labels, no language can be identified and all rows are dropped.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest ID per cluster.

    Rows with the same ID and text are deduplicated. Null IDs and texts without words are not
    clustered.
    """
    return drop_near_duplicates(docs, percent=80, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. All rows are kept, including null texts."""
    return SecretScanner.for_corpus(docs).redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the IDs and decoded bytes.

    Null text produces no tokens.
    """
    return round_trip(docs, load_vocabulary()).select(
        "doc_id", "token_ids", *token_digests()
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each under ``out_dir``, and return the final output.

    An empty table runs through every stage and produces an empty result.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs

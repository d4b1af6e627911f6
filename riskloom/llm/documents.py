"""Schema conventions for document DataFrames, and helpers for applying per-document results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.runtime import checkpoint_to_shared_folder

# Composite key: rows are the same document only if both their id and their text match.
DOCUMENT_KEY = ["doc_id", "text_key"]
# Sentinel that replaces a null id when ordering documents.
MAX_DOC_ID = 2**63 - 1


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def text_key() -> Column:
    """Return the text hash used as the second part of ``DOCUMENT_KEY``."""
    return F.xxhash64(text_bytes())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``DOCUMENT_KEY`` and ``text`` (as bytes) to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        text_bytes().alias("text"),
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn("n_chars", F.length("text").cast("long"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, name: str, may_be_few: bool = True
) -> DataFrame:
    """Left join the column ``name`` from ``results`` onto ``docs`` by ``DOCUMENT_KEY``.

    The join is null-safe. If ``may_be_few`` is set, ``results`` is measured first and broadcast
    when small enough, which avoids shuffling the texts.
    """
    lookup = results.select(F.struct(*DOCUMENT_KEY).alias("key"), name)
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")
    )
    keyed_docs = docs.drop(name).select(
        F.struct("*").alias("row"), join_key.alias("key")
    )
    if may_be_few:
        return lookup_join(
            keyed_docs, checkpoint_to_shared_folder(lookup), ["key"], "left"
        ).select("row.*", name)
    return keyed_docs.join(lookup.hint("merge"), "key", "left").select("row.*", name)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is not in ``rejected``."""
    flag_col = unique_column_name(docs, "rejected")
    flagged = join_document_results(
        docs, rejected.withColumn(flag_col, F.lit(True)), flag_col
    )
    return flagged.filter(F.col(flag_col).isNull()).drop(flag_col)

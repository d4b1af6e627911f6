"""Count the units of a corpus, such as words, and sum their lookup table values per document.

The lookup table grows with the corpus and stays distributed. Only a fixed number of its most
frequent units are sent to every task. They cover most occurrences and include all hot keys, so the
rest can be joined without skew, and the texts are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import list_array, lengths_to_offsets, segment_sums
from riskloom.llm.blocks import map_blocks
from riskloom.llm.documents import DOCUMENT_KEY, select_keyed_texts, text_bytes
from riskloom.operators.joins import lookup_join
from riskloom.runtime import checkpoint_to_shared_folder

MAX_FREQUENT_UNITS = 2**18


@dataclass(frozen=True)
class UnitTokenizer:
    """A function that splits each text in a batch into a list of units, and the units' SQL type."""

    cut: Callable[[pa.Array], pa.ListArray]
    sql_type: str


def count_units(docs: DataFrame, tokenizer: UnitTokenizer) -> DataFrame:
    """Return each distinct ``unit`` and its ``count``, checkpointed to the shared folder."""

    def count_block_units(block: pa.RecordBatch) -> list[pa.Array]:
        return pc.value_counts(tokenizer.cut(block["text"]).values).flatten()

    texts = docs.select(text_bytes().alias("text"))
    partial_counts = map_blocks(
        texts, count_block_units, f"unit {tokenizer.sql_type}, count long"
    )
    return checkpoint_to_shared_folder(
        partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))
    )


def sum_unit_values(
    docs: DataFrame,
    tokenizer: UnitTokenizer,
    frequent_units: pa.Table,
    lookup_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``n_units``, ``n_valued`` (units with a value) and their ``total`` per ``DOCUMENT_KEY``.

    ``frequent_units`` holds a ``unit`` and ``value`` for the common units. ``lookup_values`` takes
    the remaining distinct units and returns the same two columns for those that have a value.
    """

    def sum_frequent_values(block: pa.RecordBatch) -> list:
        unit_lists = tokenizer.cut(block["text"])
        offsets = unit_lists.offsets.to_numpy()
        indices = pc.index_in(unit_lists.values, frequent_units["unit"])
        values = frequent_units["value"].combine_chunks().take(indices)
        is_rare = values.is_null()
        rare_offsets = lengths_to_offsets(
            segment_sums(is_rare.to_numpy(zero_copy_only=False), offsets)
        )
        return [
            block["doc_id"],
            block["text_key"],
            unit_lists.value_lengths(),
            segment_sums(values.fill_null(0.0).to_numpy(), offsets, float),
            list_array(unit_lists.values.filter(is_rare), rare_offsets),
        ]

    schema = f"doc_id long, text_key long, n_units long, value double, rare array<{tokenizer.sql_type}>"
    partial_sums = checkpoint_to_shared_folder(
        map_blocks(select_keyed_texts(docs), sum_frequent_values, schema)
    )
    rare_units = partial_sums.select(*DOCUMENT_KEY, F.explode("rare").alias("unit"))
    rare_values = lookup_join(
        rare_units, lookup_values(rare_units.select("unit").distinct()), ["unit"]
    )
    terms = partial_sums.select(
        *DOCUMENT_KEY,
        "value",
        (F.col("n_units") - F.size("rare")).alias("n_valued"),
        "n_units",
    ).unionByName(
        rare_values.select(*DOCUMENT_KEY, "value", F.lit(1).alias("n_valued")), True
    )
    # Duplicate rows (same id and text) each contribute the same terms, so divide by their count.
    n_copies = F.count("n_units")
    return terms.groupBy(*DOCUMENT_KEY).agg(
        F.max("n_units").alias("n_units"),
        (F.sum("n_valued") / n_copies).cast("long").alias("n_valued"),
        (F.sum("value") / n_copies).alias("total"),
    )

"""Tokenization for text scoring, and a baseline unigram model with add-one smoothing."""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import DOCUMENT_KEY
from riskloom.llm.expressions import frequency_threshold
from riskloom.llm.unit_tables import (
    MAX_FREQUENT_UNITS,
    UnitTokenizer,
    count_units,
    sum_unit_values,
)

# End-of-text token. It is whitespace, so no word can equal or contain it.
END_TOKEN = b"\n"
_MAX_FREQUENT_TOKEN_LENGTH = 64


def token_streams(texts: pa.Array, lead: bytes = b"") -> pa.Array:
    """Join each text's ASCII-lowercased words and a final ``END_TOKEN`` with single spaces."""
    streams = [
        lead + b" ".join([*text.lower().split(), END_TOKEN])
        for text in texts.to_pylist()
    ]
    return pa.array(streams, pa.binary())


_WORD_TOKENIZER = UnitTokenizer(
    lambda texts: pc.split_pattern(token_streams(texts), " "), "binary"
)


@dataclass(frozen=True)
class UnigramModel:
    """Token frequencies in the training corpus, with the total and distinct token counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens in all rows. Null text is treated as empty and has only the end token."""
        counts = count_units(docs, _WORD_TOKENIZER)
        n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct)

    def score(
        self, docs: DataFrame, max_frequent_units: int = MAX_FREQUENT_UNITS
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (in vocabulary) and ``log10_probability`` per document.

        Uses add-one smoothing, with all out-of-vocabulary tokens treated as one extra token. Rows
        with the same id and text, including nulls, are one document. Empty input returns no rows.
        """
        weights = self.counts.withColumn("value", F.log10(F.col("count") + 1))
        short_tokens = weights.filter(F.length("unit") <= _MAX_FREQUENT_TOKEN_LENGTH)
        frequent_tokens = short_tokens.filter(
            F.col("count") > frequency_threshold(short_tokens, max_frequent_units)
        )
        sums = sum_unit_values(
            docs,
            _WORD_TOKENIZER,
            frequent_tokens.drop("count").toArrow(),
            lambda _: weights.drop("count"),
        )
        normalizer = math.log10(self.n_tokens + self.n_distinct + 1)
        return sums.select(
            *DOCUMENT_KEY,
            F.col("n_units").alias("n_tokens"),
            F.col("n_valued").alias("n_known"),
            (F.col("total") - normalizer * F.col("n_units")).alias("log10_probability"),
        )

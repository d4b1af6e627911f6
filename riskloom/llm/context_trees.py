"""Byte-level language model based on context-tree weighting (CTW).

Bytes are predicted bit by bit. Each bit prefix has a context tree over the preceding bytes, with a
Krichevsky-Trofimov (KT) estimator at every node. A node weights its own estimate against its
children's by their likelihood on the training data, giving a mixture over all context depths.

The model is fully determined by n-gram counts (``depth`` context bytes plus the next byte). The
counts stay distributed, partitioned by the last two context bytes so each task holds complete
subtrees. Only a summary for the top two levels (at most 65,536 rows) is collected to the driver.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.llm.arrays import flatten_bytes, list_array, sliding_uint64
from riskloom.llm.documents import DOCUMENT_KEY
from riskloom.llm.expressions import frequency_threshold
from riskloom.llm.unigrams import END_TOKEN, token_streams
from riskloom.llm.unit_tables import (
    MAX_FREQUENT_UNITS,
    UnitTokenizer,
    count_units,
    sum_unit_values,
)
from riskloom.runtime import checkpoint_to_shared_folder, task_count

_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6
_NGRAMS_PER_TASK = 2**17
_EVIDENCE_COLUMNS = [f"evidence_{bit}" for bit in range(8)]
_SUMMARY_SCHEMA = ", ".join(
    ["unit long", "count long", *(f"{name} double" for name in _EVIDENCE_COLUMNS)]
)


@dataclass(frozen=True)
class ContextTreeModel:
    """CTW model holding the training n-gram counts and a subtree summary for the top levels."""

    depth: int
    counts: DataFrame
    groups: int
    summary: pa.Table

    @classmethod
    def fit(cls, docs: DataFrame, depth: int = 4) -> "ContextTreeModel":
        """Fit the model on each row's token stream, using contexts of up to ``depth`` bytes.

        The subtrees for one pair of context bytes hold at most ``256 ** (depth - 1)`` n-grams,
        regardless of corpus size. Null text is treated as empty, and rows are not deduplicated.
        """
        if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
            raise ValueError(
                f"The depth must lie between {_SUBTREE_DEPTH} and {_MAX_DEPTH}"
            )
        counts = count_units(docs, _ngram_tokenizer(depth))
        n_groups = max(
            task_count(docs.sparkSession), math.ceil(counts.count() / _NGRAMS_PER_TASK)
        )
        subtrees = _group_by_subtree(counts, depth, n_groups)
        summaries = subtrees.applyInArrow(
            lambda group: _summarize_subtrees(group, depth), _SUMMARY_SCHEMA
        )
        sum_exprs = [F.sum(name).alias(name) for name in ["count", *_EVIDENCE_COLUMNS]]
        return cls(
            depth, counts, n_groups, summaries.groupBy("unit").agg(*sum_exprs).toArrow()
        )

    def score(
        self, docs: DataFrame, frequent_units: int = MAX_FREQUENT_UNITS
    ) -> DataFrame:
        """Return ``n_bytes``, ``log10_probability`` and ``bits_per_byte`` for each document.

        Scores are computed on the token stream: lowercased words separated by single spaces, plus
        an end token. Null or empty text yields only the end token. Scoring does not update the
        model, and an untrained model gives eight bits per byte. Rows with the same id and text
        (including nulls) are one document. Other columns are ignored; empty input returns no rows.
        """
        is_frequent = F.col("count") > frequency_threshold(self.counts, frequent_units)
        frequent_scores = self._predict(
            self.counts.withColumn("asked", is_frequent)
        ).toArrow()

        def predict_rare(ngrams: DataFrame) -> DataFrame:
            requested = ngrams.withColumns({"count": F.lit(0), "asked": F.lit(True)})
            training_counts = self.counts.withColumn("asked", F.lit(False))
            return checkpoint_to_shared_folder(
                self._predict(training_counts.unionByName(requested))
            )

        return sum_unit_values(
            docs, _ngram_tokenizer(self.depth), frequent_scores, predict_rare
        ).select(
            *DOCUMENT_KEY,
            F.col("n_units").alias("n_bytes"),
            F.col("total").alias("log10_probability"),
            (-F.col("total") / math.log10(2) / F.col("n_units")).alias("bits_per_byte"),
        )

    def _predict(self, ngrams: DataFrame) -> DataFrame:
        """Return the log10 probability (``value``) of the last byte of each ``asked`` n-gram."""
        depth, summary = self.depth, self.summary
        return _group_by_subtree(ngrams, depth, self.groups).applyInArrow(
            lambda group: _predict_requested_ngrams(group, summary, depth),
            "unit long, value double",
        )


def _ngram_tokenizer(depth: int) -> UnitTokenizer:
    return UnitTokenizer(partial(_extract_ngrams, depth=depth), "long")


def _extract_ngrams(texts: pa.Array, depth: int) -> pa.Array:
    """Extract one n-gram per token stream byte, packed as a little-endian integer."""
    data, offsets = flatten_bytes(token_streams(texts, lead=END_TOKEN * depth))
    is_complete = np.ones(len(data), bool)
    is_complete[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = sliding_uint64(data)[is_complete].view(np.int64)
    ngrams &= 256 ** (depth + 1) - 1
    return list_array(ngrams, offsets - depth * np.arange(len(offsets)))


def _group_by_subtree(ngrams: DataFrame, depth: int, n_groups: int) -> GroupedData:
    subtree_key = (
        F.shiftright("unit", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
    )
    return ngrams.withColumn(
        "group", F.pmod(F.xxhash64(subtree_key), n_groups)
    ).groupBy("group")


def _summarize_subtrees(group: pa.Table, depth: int) -> pa.Table:
    """Aggregate subtree counts and log evidence by the n-gram suffix used in the top levels."""
    ngrams = group["unit"].to_numpy()
    counts = group["count"].to_numpy()
    log_evidence, _ = _weight_subtrees(ngrams, counts, depth)
    unused_bits = 8 * (depth - _SUBTREE_DEPTH + 1)
    columns = ["count", *_EVIDENCE_COLUMNS]
    table = pa.table(
        [ngrams >> unused_bits << unused_bits, counts, *log_evidence],
        ["unit", *columns],
    )
    sums = table.group_by("unit", use_threads=False).aggregate(
        [(name, "sum") for name in columns]
    )
    return sums.rename_columns(
        [name.removesuffix("_sum") for name in sums.column_names]
    )


def _predict_requested_ngrams(
    group: pa.Table, summary: pa.Table, depth: int
) -> pa.Table:
    """Score ``asked`` n-grams by weighting the subtrees, then the top levels using ``summary``."""
    ngrams = group["unit"].to_numpy()
    is_requested = group["asked"].to_numpy()
    bit_probs = _weight_subtrees(ngrams, group["count"].to_numpy(), depth)[1][
        :, is_requested
    ]
    n_requested = bit_probs.shape[1]
    summary_stats = np.array(
        [summary[name].to_numpy() for name in ["count", *_EVIDENCE_COLUMNS]], float
    )
    stats = np.pad(summary_stats, [(0, 0), (n_requested, 0)])
    bit_probs = np.pad(bit_probs, [(0, 0), (0, len(summary))])
    all_ngrams = np.append(ngrams[is_requested], summary["unit"].to_numpy())
    _weight_levels(
        all_ngrams,
        stats[0],
        stats[1:],
        bit_probs,
        reversed(range(_SUBTREE_DEPTH)),
        depth,
    )
    return pa.table(
        {
            "unit": ngrams[is_requested],
            "value": np.log10(bit_probs[:, :n_requested]).sum(axis=0),
        }
    )


def _weight_subtrees(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    log_evidence, bit_probs = np.zeros((2, 8, len(ngrams)))
    _weight_levels(
        ngrams,
        counts,
        log_evidence,
        bit_probs,
        range(depth, _SUBTREE_DEPTH - 1, -1),
        depth,
    )
    return log_evidence, bit_probs


def _weight_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    log_evidence: np.ndarray,
    bit_probs: np.ndarray,
    levels: Iterable[int],
    depth: int,
) -> None:
    """Propagate ``log_evidence`` and ``bit_probs`` up through the given tree levels, in place.

    Both arrays have one row per bit. ``bit_probs`` holds the mixture probability of each bit of an
    n-gram's last byte. ``log_evidence`` stores each node's weighted log-probability of the training
    bits on just one of its n-grams, so summing over a parent's n-grams gives the log of the product
    over its children.
    """
    symbols = ngrams >> 8 * depth
    contexts = ngrams % 256**depth
    for level in levels:
        keys = contexts >> 8 * (depth - level) << 8 | symbols
        for bit in range(8):
            _, first_indices, node_ids = np.unique(
                keys >> 8 - bit, return_index=True, return_inverse=True
            )
            outcomes = 2 * node_ids + (symbols >> 7 - bit & 1)
            outcome_counts = np.bincount(outcomes, counts, 2 * len(first_indices))
            n_zeros = outcome_counts[::2]
            n_ones = outcome_counts[1::2]
            kt_log_prob = _kt_log_probability(n_zeros, n_ones)
            if level == depth:
                weighted_log_prob, kt_weight = kt_log_prob, 1.0
            else:
                log_sum = np.logaddexp(
                    kt_log_prob, np.bincount(node_ids, log_evidence[bit])
                )
                weighted_log_prob = log_sum - math.log(2)
                kt_weight = np.exp(kt_log_prob - log_sum)[node_ids]
            kt_estimate = (outcome_counts[outcomes] + 0.5) / (
                (n_zeros + n_ones)[node_ids] + 1
            )
            bit_probs[bit] = kt_weight * kt_estimate + (1 - kt_weight) * bit_probs[bit]
            log_evidence[bit] = 0
            log_evidence[bit, first_indices] = weighted_log_prob


def _kt_log_probability(n_zeros: np.ndarray, n_ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log-probability of a sequence with the given bit counts."""
    values, inverse = np.unique(
        [n_zeros + 0.5, n_ones + 0.5, n_zeros + n_ones + 1], return_inverse=True
    )
    terms = np.array([math.lgamma(value) for value in values.tolist()])[inverse]
    return terms[0] + terms[1] - terms[2] - 2 * math.lgamma(0.5)

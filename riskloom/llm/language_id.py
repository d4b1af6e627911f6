"""Span-level language identification for mixed-language text.

A word's candidate languages are those that use its script. Each candidate is scored with character
n-grams, and the Viterbi algorithm finds the best language sequence, applying a penalty for every
language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import list_array, lengths_to_offsets, offsets_to_segment_ids
from riskloom.llm.blocks import map_blocks
from riskloom.llm.documents import select_keyed_texts, text_bytes, exclude_documents
from riskloom.llm.scripts import SCRIPT_COUNT, Words, split_words

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 0.1
# N-grams are hashed into buckets. More languages get fewer buckets each, to bound the model size.
_MAX_BUCKET_BITS = 17
_MAX_WEIGHTS = 2**23
# A block holds one score per word and language, so its size is reduced above this many languages.
_LANGUAGES_PER_FULL_BLOCK = 8
_BLOCK_BYTES = 2 * 2**20
# A language uses a script if more than this fraction of its words are in that script.
_MIN_SCRIPT_SHARE = 0.01
# Per-word penalties in nats: the cap for candidate languages, and the cost for excluded ones.
_MAX_WORD_PENALTY = 6.0
_EXCLUSION_PENALTY = 1000.0

_RESULT_SCHEMA = """doc_id long, text_key long, lang_pred string, score double,
    spans array<struct<start: int, end: int, lang: string, confidence: double>>"""


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and scripts for each language, most frequent language first."""

    languages: list[str]
    gram_weights: np.ndarray
    written_in: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit on the full ``text`` of every row with a non-null ``lang``, without deduplicating."""
        labelled = docs.select(
            F.col("lang").cast("string"), text_bytes().alias("text")
        ).dropna()
        doc_counts = labelled.groupBy("lang").count().collect()
        languages = [
            name for name, _ in sorted(doc_counts, key=lambda row: (-row[1], row[0]))
        ]
        bucket_bits = min(
            _MAX_BUCKET_BITS, (_MAX_WEIGHTS // max(1, len(languages))).bit_length() - 1
        )
        partial_counts = map_blocks(
            labelled,
            lambda block: _count_features(block, languages, bucket_bits),
            "cell int, count double",
            block_size=_BLOCK_BYTES,
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(languages), 2**bucket_bits + SCRIPT_COUNT))
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

        ngram_counts = counts[:, : 2**bucket_bits]
        script_counts = counts[:, 2**bucket_bits :]
        smoothed = ngram_counts + _SMOOTHING
        # Zero out n-grams unseen in every language, which would otherwise favour low-resource ones.
        weights = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        ) * ngram_counts.any(axis=0)
        written_in = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )
        return cls(languages, weights.astype(np.float32), written_in)

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Return ``doc_id``, ``text_key``, ``lang_pred``, ``score`` and ``spans`` for each row.

        Each span is a zero-based character range ``[start, end)``. ``lang_pred`` is the language
        whose spans cover the most letters, and ``score`` is the fraction of letters they cover,
        with each span weighted by its confidence. ``switch_penalty`` is in nats.

        Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
        model has no languages. Words in an unknown script count towards no language, and ties go
        to the more frequent language. Predictions depend only on the text, so duplicate rows and
        null ids are preserved. Empty input returns no rows.
        """
        block_divisor = max(1, len(self.languages) // _LANGUAGES_PER_FULL_BLOCK)

        def label_block(block: pa.RecordBatch) -> list:
            return [
                block["doc_id"],
                block["text_key"],
                *self._label(block["text"], switch_penalty),
            ]

        return map_blocks(
            select_keyed_texts(docs),
            label_block,
            _RESULT_SCHEMA,
            block_size=_BLOCK_BYTES // block_divisor,
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows identified as a known language with a score of at least ``min_score``."""
        is_unidentified = (F.col("lang_pred") == UNDETERMINED) | (
            F.col("score") < min_score
        )
        return exclude_documents(docs, self.identify(docs).filter(is_unidentified))

    def _label(self, texts: pa.Array, switch_penalty: float) -> list:
        words = split_words(texts)
        if not (self.languages and len(words.forms)):
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        scores = self._form_scores(words).take(words.forms, axis=1)
        first_words, language_ids = viterbi_spans(
            scores, words.text_offsets, switch_penalty
        )
        span_offsets = np.searchsorted(first_words, words.text_offsets)

        span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=np.float64)
        likelihoods = np.exp(span_scores - span_scores.max(axis=0))
        confidence = likelihoods[
            language_ids, np.arange(len(first_words))
        ] / likelihoods.sum(axis=0)

        word_lengths = words.ends - words.starts
        has_known_script = self.written_in.any(axis=0)[words.form_scripts][words.forms]
        text_ids = offsets_to_segment_ids(span_offsets)
        language_weights = np.zeros((len(texts), len(self.languages)))
        span_weights = confidence * np.add.reduceat(
            word_lengths * has_known_script, first_words
        )
        np.add.at(language_weights, (text_ids, language_ids), span_weights)
        letter_counts = np.bincount(
            text_ids, np.add.reduceat(word_lengths, first_words), len(texts)
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        last_words = np.append(first_words[1:], len(word_lengths)) - 1
        spans = pa.StructArray.from_arrays(
            [
                words.starts[first_words],
                words.ends[last_words],
                labels.take(language_ids),
                confidence,
            ],
            ["start", "end", "lang", "confidence"],
        )
        return [
            labels.take(
                np.where(
                    letter_counts > 0,
                    language_weights.argmax(axis=1),
                    len(self.languages),
                )
            ),
            language_weights.max(axis=1) / np.maximum(letter_counts, 1),
            list_array(spans, span_offsets),
        ]

    def _form_scores(self, words: Words) -> np.ndarray:
        """Score each distinct word in each language, relative to the word's best language."""
        bucket_bits = self.gram_weights.shape[1].bit_length() - 1
        scores = np.zeros((len(self.languages), len(words.form_scripts)))
        for form_ids, buckets in _hash_ngrams(words, bucket_bits):
            for language_scores, weights in zip(scores, self.gram_weights):
                language_scores += np.bincount(
                    form_ids, weights[buckets], len(language_scores)
                )
        is_candidate = self.written_in[:, words.form_scripts]
        best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        # Scale down to offset overcounting: each character appears in n-grams of every length.
        penalties = np.minimum(
            (best_scores - scores) / _MAX_NGRAM_LENGTH, _MAX_WORD_PENALTY
        )
        exclusion_penalties = _EXCLUSION_PENALTY * is_candidate.any(axis=0)
        return -np.where(is_candidate, penalties, exclusion_penalties).astype(
            np.float32
        )


def viterbi_spans(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and language of each span on the Viterbi paths, in word order.

    ``scores`` has one row per language and one column per word across all texts.
    """
    path_scores = _forward_pass(scores, text_offsets, penalty)
    # When backtracking, a span starts at the latest word where switching language scored better.
    word_numbers = np.arange(1, scores.shape[1] + 1, dtype=np.int32)
    backpointers = np.maximum.accumulate(
        (path_scores < -penalty) * word_numbers, axis=1
    )
    text_starts = text_offsets[:-1]
    ends = text_offsets[1:]
    first_words, language_ids = [], []
    while (is_active := ends > text_starts).any():
        text_starts = text_starts[is_active]
        last_words = ends[is_active] - 1
        language_ids.append(path_scores[:, last_words].argmax(axis=0))
        ends = np.maximum(backpointers[language_ids[-1], last_words], text_starts)
        first_words.append(ends)
    order = np.argsort(np.concatenate(first_words))
    return np.concatenate(first_words)[order], np.concatenate(language_ids)[order]


def _forward_pass(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Score the best path ending in each language at each word, relative to the best overall.

    The pass is vectorized across texts: words are ordered by position within their text, longest
    text first, so each step operates on one contiguous slice.
    """
    lengths = np.diff(text_offsets)
    length_ranks = np.argsort(np.argsort(-lengths))
    steps = np.arange(text_offsets[-1]) - np.repeat(text_offsets[:-1], lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(length_ranks, lengths)
    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()):
        current = path_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return path_scores.take(packed_indices, axis=1)


def _hash_ngrams(
    words: Words, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word form ids and hash buckets of all n-grams, one n-gram length at a time.

    Words are padded with a space on each side to distinguish prefixes and suffixes from infixes.
    """
    form_ids = offsets_to_segment_ids(
        words.form_offsets + 2 * np.arange(len(words.form_offsets))
    ).astype(np.intp)
    code_points = np.full(len(form_ids), ord(" "), np.uint32)
    char_indices = (
        np.arange(len(words.form_points))
        + 2 * offsets_to_segment_ids(words.form_offsets)
        + 1
    )
    code_points[char_indices] = words.form_points
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _NGRAM_HASH_MULTIPLIER
        in_word = form_ids[: len(hashes)] == form_ids[offset:]
        yield form_ids[offset:][in_word], (
            hashes[in_word] >> np.uint32(32 - bucket_bits)
        ).astype(np.intp)


def _count_features(
    block: pa.RecordBatch, languages: list[str], bucket_bits: int
) -> list[np.ndarray]:
    """Count n-gram buckets and scripts per language, returning flat indices and nonzero counts."""
    words = split_words(block["text"])
    text_languages = pc.index_in(block["lang"], pa.array(languages)).to_numpy()
    word_languages = np.repeat(text_languages, np.diff(words.text_offsets))
    features = [
        *_hash_ngrams(words, bucket_bits),
        (
            np.arange(len(words.form_scripts)),
            words.form_scripts.astype(np.intp) + 2**bucket_bits,
        ),
    ]
    n_features = 2**bucket_bits + SCRIPT_COUNT
    flat_indices, counts = [], []
    for language_id in np.unique(text_languages).tolist():
        form_counts = np.bincount(
            words.forms[word_languages == language_id], None, len(words.form_scripts)
        )
        form_counts = form_counts.astype(np.float64)
        row = sum(
            np.bincount(buckets, form_counts[form_ids], n_features)
            for form_ids, buckets in features
        )
        flat_indices.append(language_id * n_features + np.flatnonzero(row))
        counts.append(row[row > 0])
    return [np.concatenate(flat_indices), np.concatenate(counts)]

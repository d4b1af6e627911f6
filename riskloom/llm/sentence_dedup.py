"""Remove repeated passages by hashing sliding spans of sentences.

Each span of consecutive sentences gets a 128-bit hash. A single shuffle groups spans by hash; the
first occurrence is kept and the sentences of later occurrences are removed from their documents.
The input is read twice, and again on task retries, so it should be a materialized table.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from riskloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    run_starts,
)
from riskloom.llm.blocks import map_blocks
from riskloom.llm.documents import (
    DOCUMENT_KEY,
    MAX_DOC_ID,
    join_document_results,
    select_keyed_texts,
    text_bytes,
    with_text,
)
from riskloom.llm.expressions import let

# Sentence boundaries: terminal punctuation plus whitespace, a newline, or a full-width terminator.
_SENTENCE_END = re.compile(r"""[.!?]["')\]]{0,3}\s+|\n\s*|(?:。|！|？)\s*""".encode())
_SPACE_DELIMITED_WORD = re.compile(rb"\s*\S+\s*")
# In scripts without spaces, a word is roughly a syllable. One starts at each Chinese or Japanese
# character, and at each Thai, Lao, Khmer or Burmese letter after a vowel or tone mark.
_SYLLABLE = r"[\p{Han}\p{Hiragana}\p{Katakana}]|(?<=\p{M})(?=\p{Line_Break=SA})\p{L}"
_MULTISCRIPT_WORD = regex.compile(
    rf"[ \t-\r]*[^ \t-\r](?:(?!{_SYLLABLE})[^ \t-\r])*+[ \t-\r]*"
)
# Characters in those scripts all take three or four bytes in UTF-8.
_WIDE_CHARACTER = re.compile(rb"[\xe0-\xf4]")
# Two copies of a passage split into identical clauses except for up to 21 words at the edges, so a
# 51-word passage always contains a matching 30-word span.
CLAUSE_WORDS = 11
_DIGEST_BYTES = 16
_SPAN_SCHEMA = "doc_id long, text_key long, high long, low long, start int, end int, repeat boolean"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a span of sentences is unlikely to repeat by chance.

    A span needs at least ``sentences`` sentences and ``words`` words, or ``long_words`` words in
    fewer sentences. The shortest qualifying spans starting or ending at each sentence are used, so
    together they cover every passage that meets the rule.

    Sentences longer than ``run_on_words`` words are split into clauses that count as sentences.
    With the defaults, any duplicate of over 50 words is removed except for at most 21 words at its
    edges, regardless of sentence alignment. Increasing ``run_on_words`` voids that guarantee.

    Words are delimited by whitespace. In scripts without spaces, each Chinese or Japanese character
    counts as a word, as does roughly each Thai, Lao, Khmer or Burmese syllable.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 30
    run_on_words: int = CLAUSE_WORDS


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove sentences in spans that occurred earlier, and add the ``removed`` byte ranges.

    Occurrences are ordered by ``doc_id``, then by offset within the text. Spans are always matched
    against the original input, ignoring whitespace and ASCII case. A sentence is removed with its
    trailing whitespace. Every row is returned, with ``text`` and ``n_chars`` updated.

    Null and empty texts are unchanged. Null ids sort last. Rows with the same id and text count as
    one document, not as duplicates of each other. Other columns pass through, except an existing
    ``removed`` column. Empty input returns no rows.
    """
    if min(rule.sentences, rule.words, rule.long_words) < 1:
        raise ValueError("A span needs at least one sentence and one word")
    spans = map_blocks(
        select_keyed_texts(docs), lambda block: _hash_spans(block, rule), _SPAN_SCHEMA
    )
    sort_cols = [F.asc_nulls_last("doc_id"), "text_key", "start"]
    occurrence_rank = F.rank().over(
        Window.partitionBy("high", "low").orderBy(*sort_cols)
    )
    flagged_spans = spans.withColumn("repeat", F.col("repeat") | (occurrence_rank > 1))
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    removals = (
        flagged_spans.filter("repeat")
        .groupBy(*DOCUMENT_KEY)
        .agg(let(sorted_spans, _merge_spans).alias("removed"))
    )
    # Boilerplate affects a large fraction of any corpus, so the removals grow with corpus size.
    joined = join_document_results(docs, removals, "removed", may_be_few=False)
    joined = joined.withColumn("removed", F.coalesce("removed", F.array()))
    deduped_text = let(
        text_bytes(), lambda text: _remove_byte_ranges(text, F.col("removed"))
    )
    return with_text(
        joined, F.when(F.size("removed") > 0, deduped_text).otherwise(F.col("text"))
    )


def _hash_spans(block: pa.RecordBatch, rule: SpanRule) -> list:
    """Hash a block's spans. Only the first occurrence keeps its hash, which avoids hot keys."""
    digests, sentences, sentence_counts = bytearray(), [], []
    for text in block["text"].to_pylist():
        prev_count = len(sentences)
        for start, end, words in _split_sentences(
            text.lower(), max(rule.run_on_words, CLAUSE_WORDS)
        ):
            digests += xxh3_128_digest(b" ".join(words))
            sentences.append((start, end, len(words)))
        sentence_counts.append(len(sentences) - prev_count)
    starts, ends, word_counts = np.array(sentences, np.int64).reshape(-1, 3).T
    sentence_rows = offsets_to_segment_ids(
        lengths_to_offsets(np.array(sentence_counts))
    )
    span_starts, span_ends = _find_minimal_spans(word_counts, sentence_rows, rule)
    digest_ranges = zip(
        (span_starts * _DIGEST_BYTES).tolist(), (span_ends * _DIGEST_BYTES).tolist()
    )
    hashes = b"".join(
        xxh3_128_digest(digests[start:end]) for start, end in digest_ranges
    )
    high, low = np.frombuffer(hashes, np.int64).reshape(-1, 2).T

    span_rows = sentence_rows[span_starts]
    starts = starts[span_starts]
    ends = ends[span_ends - 1]
    doc_ids = block["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[span_rows]
    text_keys = block["text_key"].to_numpy()[span_rows]
    order = np.lexsort((starts, text_keys, doc_ids, low, high))
    group_offsets = run_offsets(run_starts(high[order], low[order]))
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(order[group_offsets[:-1]], np.diff(group_offsets))
    is_duplicate = (
        (doc_ids != doc_ids[first_idx])
        | (text_keys != text_keys[first_idx])
        | (starts != starts[first_idx])
    )
    high = np.where(is_duplicate, doc_ids, high)
    low = np.where(is_duplicate, text_keys, low)
    return [
        block["doc_id"].take(span_rows),
        text_keys,
        high,
        low,
        starts,
        ends,
        is_duplicate,
    ]


def _split_sentences(
    text: bytes, max_words: int
) -> Iterator[tuple[int, int, list[bytes]]]:
    """Yield each sentence's byte range and words, splitting into clauses above ``max_words``."""
    boundaries = map(re.Match.end, _SENTENCE_END.finditer(text))
    for start, end in pairwise([0, *boundaries, len(text)]):
        sentence = text[start:end]
        words, raw_tokens = sentence.split(), None
        if not sentence.isascii() and _WIDE_CHARACTER.search(sentence):
            raw_tokens = _split_multiscript_words(sentence)
            words = [token.strip() for token in raw_tokens]
        if len(words) > max_words:
            lengths = map(len, raw_tokens or _SPACE_DELIMITED_WORD.findall(sentence))
            offsets = list(accumulate(lengths, initial=start))
            for clause_start, clause_end in pairwise(
                [0, *_clause_breaks(words), len(words)]
            ):
                yield offsets[clause_start], offsets[clause_end], words[
                    clause_start:clause_end
                ]
        elif words:
            yield start, end, words


def _split_multiscript_words(sentence: bytes) -> list[bytes]:
    """Split a sentence into words, keeping whitespace so they concatenate back to the input."""
    words = _MULTISCRIPT_WORD.findall(sentence.decode(errors="surrogateescape"))
    return [word.encode(errors="surrogateescape") for word in words]


def _clause_breaks(words: list[bytes]) -> list[int]:
    """Return a boundary after each word with the minimum hash in a ``CLAUSE_WORDS``-word window.

    Unlike fixed-size boundaries, these do not shift when the words before a passage change.
    """
    # Most sentences are too short to justify NumPy's per-call overhead.
    hashes = list(map(xxh3_64_intdigest, words))
    boundaries, min_hash = [0], 0
    for end in range(CLAUSE_WORDS, len(words) + 1):
        start = end - CLAUSE_WORDS
        if boundaries[-1] <= start:
            min_hash = min(hashes[start:end])
            boundaries += [i + 1 for i in range(start, end) if hashes[i] == min_hash]
        elif hashes[end - 1] <= min_hash:
            min_hash = hashes[end - 1]
            boundaries.append(end)
    return [i for i in boundaries if 0 < i < len(words)]


def _find_minimal_spans(
    word_counts: np.ndarray, sentence_rows: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, end) sentence indices of each minimal span within a single document."""
    word_offsets = lengths_to_offsets(word_counts)
    sentence_idx = np.arange(len(word_counts))

    def find_ends(min_words: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets[:-1] + min_words)

    def find_starts(min_words: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1

    ends = np.maximum(sentence_idx + rule.sentences, find_ends(rule.words))
    starts = np.minimum(sentence_idx + 1 - rule.sentences, find_starts(rule.words))
    ends = np.minimum(ends, find_ends(rule.long_words))
    starts = np.maximum(starts, find_starts(rule.long_words))
    forward_mask = ends <= len(sentence_idx)
    backward_mask = (starts >= 0) & (ends[starts] != sentence_idx + 1)
    span_starts = np.concatenate([sentence_idx[forward_mask], starts[backward_mask]])
    span_ends = np.concatenate([ends[forward_mask], sentence_idx[backward_mask] + 1])
    is_same_doc = sentence_rows[span_starts] == sentence_rows[span_ends - 1]
    return span_starts[is_same_doc], span_ends[is_same_doc]


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. Spans are minimal, so their ends are sorted too."""

    def is_followed_by_gap(i: Column) -> Column:
        has_gap = F.get(spans, i)["end"] < F.get(spans, i + 1)["start"]
        return F.coalesce(has_gap, F.lit(True))

    starts = F.filter(spans, lambda _, i: is_followed_by_gap(i - 1))
    ends = F.filter(spans, lambda _, i: is_followed_by_gap(i))
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Remove the given byte ranges from the text. The ranges must be sorted and disjoint."""
    starts = F.concat(F.array(F.lit(0)), ranges["end"])
    ends = F.concat(ranges["start"], F.array(F.length(text)))
    segments = F.zip_with(
        starts, ends, lambda a, b: F.substring(text, a + 1, b - a).cast("string")
    )
    return F.array_join(segments, "")

"""Detect benchmark contamination in training documents by winnowing, using built-in Spark functions.

Documents and benchmark items are fingerprinted by hashing every word ``k``-gram and keeping the
minimum of each ``w`` consecutive hashes. Texts that share ``k + w - 1`` consecutive words must share
a fingerprint within that span, so joining on fingerprints has no false negatives. Each match is
extended word by word in both directions, which also filters out hash collisions.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import DOCUMENT_KEY, text_key, exclude_documents
from riskloom.llm.expressions import indices, let
from riskloom.operators.joins import lookup_join
from riskloom.runtime import checkpoint_to_shared_folder

# A word is a sequence of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_NGRAM_LENGTH = 4
# The word position is packed into a fingerprint's low bits, so the minimum hash keeps its position.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1
# The prefilter stores benchmark hashes modulo this value, which bounds its broadcast size.
_PREFILTER_SLOTS = 2**24


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure each document's overlap with the benchmark items.

    Matching is case-insensitive for A-Z only. A window is ``window`` consecutive words of an item,
    or the whole item if it is shorter. The result has ``doc_id``, ``text_key`` and:

    - ``n_words`` and ``n_hit``: the word count and the number of words in any matching window;
    - ``spans``: the zero-based ranges of matched words, which may overlap;
    - ``item_ids``: the items with a matching window;
    - ``contaminated``: true if there is a match and at least ``min_percent`` of the words match.

    Null text has no words, and items without words never match. An item with a null id can match
    but is omitted from ``item_ids``. Rows with the same id and text (including nulls) produce one
    result. Other columns are ignored. Empty ``docs`` returns no rows; an empty benchmark matches
    nothing.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = checkpoint_to_shared_folder(_item_fingerprints(benchmark, window))
    thresholds = [
        row.guarantee for row in items.select("guarantee").distinct().collect()
    ]
    probes = checkpoint_to_shared_folder(
        _prefilter_fingerprints(docs, items, thresholds, window)
    )

    candidates = lookup_join(probes.filter("passed"), items.drop("guarantee"), ["hash"])
    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = F.col("position") + _common_prefix_length("onward", "item_onward")
    matches = candidates.withColumn(
        "span", F.struct(start.alias("start"), end.alias("end"))
    ).filter(F.col("span.end") - F.col("span.start") >= F.col("needed"))
    word_counts = probes.filter("leading").select(*DOCUMENT_KEY, "n_words")
    counts_and_matches = word_counts.unionByName(
        matches.select(*DOCUMENT_KEY, "span", "item_id"), True
    )
    overlap = counts_and_matches.groupBy(*DOCUMENT_KEY).agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.col("n_hit")
    return overlap.withColumn("n_hit", _count_covered_words(F.col("spans"))).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop rows that ``benchmark_overlap`` flags as contaminated, leaving the rest unchanged."""
    overlap = benchmark_overlap(docs, benchmark, window, min_percent)
    return exclude_documents(docs, overlap.filter("contaminated"))


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing only A-Z."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def winnow(words: Column, guarantee_threshold: int) -> Column:
    """Select fingerprints so texts with a common run of ``guarantee_threshold`` words share one."""
    ngram_length = min(
        guarantee_threshold, max(_MIN_NGRAM_LENGTH, (guarantee_threshold + 1) // 2)
    )
    hashes_per_window = guarantee_threshold - ngram_length + 1

    def hash_ngrams(word_hashes: Column) -> Column:
        def fingerprint_at(position: Column) -> Column:
            digest = F.xxhash64(F.slice(word_hashes, position + 1, ngram_length))
            return digest.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)

        return F.transform(
            indices(F.size(word_hashes) - ngram_length + 1), fingerprint_at
        )

    def select_window_minima(hashes: Column) -> Column:
        starts = indices(F.size(hashes) - hashes_per_window + 1)
        return F.transform(
            starts,
            lambda start: F.array_min(F.slice(hashes, start + 1, hashes_per_window)),
        )

    hashed_words = F.transform(words, lambda word: F.xxhash64(word))
    return F.array_distinct(let(let(hashed_words, hash_ngrams), select_window_minima))


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per item fingerprint. Short items use a lower guarantee threshold."""
    items = benchmark.select(
        "item_id", tokenize_words(F.col("text")).alias("words")
    ).distinct()
    n_words = F.size("words")
    thresholds = [window >> shift for shift in range(window.bit_length())]
    fingerprints = [F.when(n_words >= t, winnow(F.col("words"), t)) for t in thresholds]
    return items.withColumn("fingerprint", F.explode(F.coalesce(*fingerprints))).select(
        "item_id",
        F.coalesce(*[F.when(n_words >= t, t) for t in thresholds]).alias("guarantee"),
        F.least(n_words, F.lit(window)).alias("needed"),
        _fingerprint_hash().alias("hash"),
        _words_before(window).alias("item_before"),
        _words_from_position(window).alias("item_onward"),
    )


def _prefilter_fingerprints(
    docs: DataFrame, items: DataFrame, guarantee_thresholds: Sequence[int], window: int
) -> DataFrame:
    """Return the fingerprints that ``passed`` the prefilter, plus a ``leading`` row per document.

    This is the only scan of the texts. Nearly all fingerprints are dropped here, before any shuffle.
    """
    prefilter = items.select(F.pmod("hash", _PREFILTER_SLOTS).alias("slot")).distinct()
    fingerprints = [winnow(F.col("words"), t) for t in guarantee_thresholds]
    tokenized = docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        tokenize_words(F.col("text")).alias("words"),
    ).withColumn("fingerprints", F.concat(F.array().cast("array<long>"), *fingerprints))
    probes = (
        tokenized.select(
            "*", F.posexplode_outer("fingerprints").alias("number", "fingerprint")
        )
        .join(
            F.broadcast(prefilter),
            F.pmod(_fingerprint_hash(), _PREFILTER_SLOTS) == F.col("slot"),
            "left",
        )
        .withColumn("passed", F.col("slot").isNotNull())
        .withColumn("leading", F.coalesce("number", F.lit(0)) == 0)
    )
    return probes.filter(F.col("passed") | F.col("leading")).select(
        *DOCUMENT_KEY,
        "passed",
        "leading",
        F.size("words").cast("long").alias("n_words"),
        _fingerprint_hash().alias("hash"),
        _fingerprint_position().alias("position"),
        F.when(F.col("passed"), _words_before(window)).alias("before"),
        F.when(F.col("passed"), _words_from_position(window)).alias("onward"),
    )


def _fingerprint_hash() -> Column:
    return F.shiftrightunsigned("fingerprint", _POSITION_BITS)


def _fingerprint_position() -> Column:
    return F.col("fingerprint").bitwiseAND(_POSITION_MASK).cast("int")


def _words_before(window: int) -> Column:
    """Return up to ``window - 1`` words preceding the fingerprint, nearest first."""
    count = F.least(_fingerprint_position(), F.lit(window - 1))
    return F.reverse(F.slice("words", _fingerprint_position() - count + 1, count))


def _words_from_position(window: int) -> Column:
    return F.slice("words", _fingerprint_position() + 1, window)


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.concat(is_equal, F.array(F.lit(False))), False) - 1


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["covered"] + newly_covered).alias("covered"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("covered"), zero.alias("reach")), merge_span
    )["covered"]

"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

from xxhash import xxh3_64_intdigest

from riskloom.llm.sentence_dedup import CLAUSE_WORDS


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def find_true_ranges(flags):
    """Return the half-open (start, end) range of each maximal run of true values."""
    ranges, start = [], 0
    for value, run in groupby(flags):
        end = start + len(list(run))
        if value:
            ranges.append((start, end))
        start = end
    return ranges


def benchmark_overlap(texts, items, ngram_size=13):
    """Return each document's word count, matched word count and matching benchmark item ids."""

    def tokenize_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        size = min(ngram_size, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    result = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_ids - {None}),
        )
    return result


def repeated_bytes(texts, length=50):
    """Return each document's duplicate byte ranges and the bytes left after removing them."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        result[doc_id] = (
            find_true_ranges(removal_mask),
            bytes(b for b, removed in zip(data, removal_mask) if not removed),
        )
    return result


def split_words_with_whitespace(text):
    """Split into words, keeping whitespace. Each Chinese or Japanese character starts a new word."""
    return re.findall(r"\s*\S[^\sぁ-ゖァ-ヺ一-鿿]*\s*", text, re.ASCII)


def split_clauses(sentence, rule):
    """Split a run-on sentence after each word with a locally minimal hash; leave others intact."""
    words = split_words_with_whitespace(sentence)
    if len(words) <= max(rule.run_on_words, CLAUSE_WORDS):
        return [sentence]
    hashes = [xxh3_64_intdigest(word.encode().lower().strip()) for word in words]
    boundaries = {0, len(words)}
    for start in range(len(words) - CLAUSE_WORDS + 1):
        window = hashes[start : start + CLAUSE_WORDS]
        boundaries |= {
            start + offset + 1
            for offset, word_hash in enumerate(window)
            if word_hash == min(window)
        }
    return ["".join(words[start:end]) for start, end in pairwise(sorted(boundaries))]


def repeated_sentences(texts, rule):
    """Return each document's text without previously seen sentence runs that meet ``rule``."""

    def meets_rule(run):
        num_words = sum(map(len, run))
        return num_words >= rule.long_words or (
            len(run) >= rule.sentences and num_words >= rule.words
        )

    seen, result = set(), {}
    for doc_id in sorted(texts):
        sentence_pattern = r""".*?(?:[.!?]["')\]]{0,3}\s+|\n\s*|[。！？]\s*|\Z)"""
        raw_sentences = re.findall(
            sentence_pattern, texts[doc_id] or "", re.ASCII | re.DOTALL
        )
        segments = [
            segment
            for sentence in raw_sentences
            for segment in split_clauses(sentence, rule)
        ]
        nonblank_indices = [
            i for i, segment in enumerate(segments) if segment.encode().split()
        ]
        sentences = [
            tuple(
                word.encode().lower().strip()
                for word in split_words_with_whitespace(segments[i])
            )
            for i in nonblank_indices
        ]
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(
                start + 1, min(start + rule.long_words + 1, len(sentences)) + 1
            ):
                run = tuple(sentences[start:end])
                if meets_rule(run) and not (
                    meets_rule(run[1:]) and meets_rule(run[:-1])
                ):
                    if run in seen:
                        duplicate_indices.update(nonblank_indices[start:end])
                    seen.add(run)
        deduplicated = "".join(
            segment for i, segment in enumerate(segments) if i not in duplicate_indices
        )
        result[doc_id] = None if texts[doc_id] is None else deduplicated
    return result


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def unigram_scores(training_texts, texts):
    """Return each document's token count, in-vocabulary count and add-one log10 probability."""
    counts = Counter(token for text in training_texts for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    return {
        doc_id: (
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(
                math.log10((counts[token] + 1) / denominator) for token in tokens(text)
            ),
        )
        for doc_id, text in texts.items()
    }


class ContextTreeWeighting:
    """Reference implementation of context-tree weighting that updates its estimates bit by bit."""

    def __init__(self, training_texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimates = defaultdict(float)
        self.children = defaultdict(set)
        self.known = {}
        for text in training_texts:
            for prefix, context, bit in self.events(text):
                for level in range(depth + 1):
                    node = (prefix, context[:level])
                    self.estimates[node] += self.step(node, bit)
                    self.counts[node][bit] += 1
                    if level:
                        self.children[prefix, context[: level - 1]].add(node)

    def events(self, text):
        stream = b"\n" * self.depth + b" ".join(tokens(text))
        for offset in range(self.depth, len(stream)):
            bits = f"{stream[offset]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], stream[offset - self.depth : offset][::-1], int(
                    bits[bit_index]
                )

    def step(self, node, bit):
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    def mix(self, node_logp, children_logp):
        max_logp = max(node_logp, children_logp)
        return max_logp + math.log(
            (math.exp(node_logp - max_logp) + math.exp(children_logp - max_logp)) / 2
        )

    def weighted(self, node):
        if node not in self.known:
            node_logp = self.estimates[node]
            children_logp = sum(map(self.weighted, self.children[node]))
            self.known[node] = (
                node_logp
                if len(node[1]) == self.depth
                else self.mix(node_logp, children_logp)
            )
        return self.known[node]

    def weighted_after(self, prefix, context, bit, level=0):
        """Return the node's weighted log-probability if ``bit`` were observed next in this context."""
        node = (prefix, context[:level])
        child = (prefix, context[: level + 1])
        node_logp = self.estimates[node] + self.step(node, bit)
        if level == self.depth:
            return node_logp
        siblings_logp = sum(map(self.weighted, self.children[node] - {child}))
        return self.mix(
            node_logp,
            siblings_logp + self.weighted_after(prefix, context, bit, level + 1),
        )

    def log10_probability(self, text):
        event_logps = (
            count
            * (self.weighted_after(prefix, context, bit) - self.weighted((prefix, b"")))
            for (prefix, context, bit), count in Counter(self.events(text)).items()
        )
        return sum(event_logps) / math.log(10)


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - size + 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def near_duplicate_groups(texts, threshold_percent):
    """Return each document's shingle count and the smallest id in its connected component."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted([components[left], components[right]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return {doc_id: (len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts}


def top_k(queries, candidates, k):
    """Return each query's top k matches by dot product as (query id, rank, candidate id, score)."""
    rows = []
    for query_id, query in queries.items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scored[:k], start=1)
        ]
    return sorted(rows)

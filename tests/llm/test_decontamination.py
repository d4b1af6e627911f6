"""Tests for winnowing-based decontamination against a brute-force n-gram search."""

import random

import pytest

from riskloom.llm.decontamination import benchmark_overlap, drop_contaminated
from riskloom.operators.joins import BROADCAST_LIMIT_SETTING
from riskloom.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def assert_matches_brute_force(spark, texts, items, ngram_size=13):
    actual = benchmark_overlap(
        documents(spark, texts), benchmark(spark, items), ngram_size
    )
    expected = brute_force.benchmark_overlap(texts, items, ngram_size)
    assert collect_by_id(actual, "n_words", "n_hit", "item_ids") == expected


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_varied_item_lengths_with_small_vocabulary(spark, configure, broadcast_limit):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(3)

    def random_text(num_words):
        return " ".join(rng.choices(["a", "B", "é", "7"], [8, 8, 1, 1], k=num_words))

    items = [(length, random_text(length)) for length in range(5, 40)] + [
        (2, "7 é"),
        (4, "é a é a"),
    ]
    texts = {doc_id: random_text(rng.randrange(200)) for doc_id in range(80)}
    assert_matches_brute_force(spark, texts, items)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_edge_case_texts_in_documents_and_benchmark(spark, window):
    passage = generate_text(1, 30)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"{generate_text(2, 60_000)} {passage.upper()} {generate_text(3, 9)}",
            ]
        )
    )
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (20, "12"),
        (None, "spaces end"),
    ]
    assert_matches_brute_force(spark, texts, items, window)


def test_contamination_requires_13_gram_match_and_5_percent_overlap(spark):
    words = [f"w{i}" for i in range(20)]

    def build_text(num_shared, num_filler):
        return " ".join(words[3 : 3 + num_shared] + ["filler"] * num_filler)

    pairs = [
        (1, build_text(12, 0)),
        (2, build_text(13, 247)),
        (3, build_text(13, 248)),
        (3, build_text(13, 248)),
    ]
    pairs += [(None, build_text(13, 0)), (None, None), (1, build_text(17, 0))]
    docs = with_conflicting_columns(documents(spark, pairs))
    clean_docs = drop_contaminated(
        docs, with_conflicting_columns(benchmark(spark, [(1, "-".join(words))]))
    )
    assert clean_docs.columns == docs.columns
    assert [row[:2] for row in clean_docs.collect()] == [
        pairs[0],
        pairs[2],
        pairs[3],
        pairs[5],
    ]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, {}, [(1, "some words")])
    assert_matches_brute_force(spark, {1: "some words", 2: None}, [])

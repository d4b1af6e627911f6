"""Tests for threshold-based top-k search against a brute-force sort of all scores."""

import math
import random

import pytest

from riskloom.llm.top_k import quantize, top_k
from riskloom.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns


def create_vectors_df(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize(
    "k, slices, block_rows", [(5, 2, 40), (1, 7, 25), (200, 3, 4096)]
)
def test_handles_ties_duplicates_and_negative_scores(spark, k, slices, block_rows):
    rng = random.Random(k)
    vectors = {
        vec_id: [rng.randint(1, 4) for _ in range(5)] for vec_id in range(-20, 70)
    }
    vectors |= dict.fromkeys(range(100, 145), [4, 1, 4, 1, 4])
    vectors |= {0: [0] * 5, 2: [-3, -1, -2, -1, -1]}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 2 == 0}
    queries_df = create_vectors_df(spark, queries.items())
    candidates_df = create_vectors_df(spark, vectors.items())
    top_k_df = top_k(queries_df, candidates_df, k, slices, block_rows)
    assert sorted(top_k_df.collect()) == brute_force.top_k(queries, vectors, k)


def test_handles_edge_case_vectors(spark):
    large = 2**30 + 1
    valid_vectors = {
        1: [large, large],
        2: [large, large - 1],
        3: [large - 1, large],
        4: [],
        5: [1, 2, 3],
        6: [7],
    }
    ignored_rows = [(None, [9, 9]), (7, None), (8, [1, None]), (6, [8]), (5, [1, 2, 3])]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, [*valid_vectors.items(), *ignored_rows])
    )
    assert sorted(top_k(vectors_df, vectors_df, 3).collect()) == brute_force.top_k(
        valid_vectors, valid_vectors, 3
    )
    assert top_k(vectors_df.limit(0), vectors_df, 3).collect() == []
    assert top_k(vectors_df, vectors_df.limit(0), 3).collect() == []


def test_clamps_scores_to_long_range(spark):
    vectors_df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40]), (3, [-(2**40)])])
    top_k_df = top_k(vectors_df.filter("vec_id = 1"), vectors_df, 2)
    assert sorted(top_k_df.collect()) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]


def test_only_finite_vectors_are_quantized(spark):
    values = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    embeddings_df = create_small_dataframe(
        spark, enumerate(values), "vec_id long, embedding array<float>"
    )
    assert quantize(embeddings_df, 256).collect() == [(0, [128, -1]), (5, [])]

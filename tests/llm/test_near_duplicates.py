"""Tests for SetSketch, connected components, and near-duplicate grouping against brute force."""

import random

import numpy as np
import pytest

from riskloom.llm import near_duplicates
from riskloom.llm.components import connected_components
from riskloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from riskloom.llm.set_sketch import JointLikelihood, band_keys, merge, compute_sketches
from riskloom.operators.joins import BROADCAST_LIMIT_SETTING
from riskloom.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    hashes = random_hashes(1, 3000)
    left, right, union, singleton, empty = compute_sketches(
        [hashes[:2000], hashes[1500:], hashes, hashes[:1], hashes[:0]]
    )
    assert np.array_equal(merge(left, right), union)
    assert np.array_equal(merge(singleton, union), union)
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    "shared, left, right", [(17, 2, 1), (850, 150, 0), (400, 100, 500), (0, 9, 9)]
)
def test_joint_likelihood_estimates_jaccard_similarity(shared, left, right):
    similarity = shared / (shared + left + right)
    estimates, allowed, band_matches = [], [], []
    for seed in range(100):
        union = random_hashes(seed, shared + left + right)
        sketches = compute_sketches([union[: left + shared], union[left:]])
        likelihood = JointLikelihood(
            sketches[0], shared + left, sketches[1:], np.array([shared + right])
        )
        estimates += likelihood.estimate().tolist()
        allowed += likelihood.allows(0.85).tolist()
        band_matches.append(np.equal(*band_keys(sketches)).any())
    assert (
        np.mean(estimates) == pytest.approx(similarity, abs=0.01)
        and np.std(estimates) < 0.035
    )
    assert set(allowed) == {similarity >= 0.85}
    assert all(band_matches) == (similarity >= 0.85)


def test_connected_components_of_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(-30, 30), 60)
    star = [(1000, leaf) for leaf in range(500, 700)]
    pairs = [*zip(path, path[1:]), *star, *star, (7000, 7000)]
    edges = create_small_dataframe(spark, pairs, "node long, root long")
    expected = dict.fromkeys(range(-29, 30), -30) | dict.fromkeys(
        [*range(501, 700), 1000], 500
    )
    assert sorted(connected_components(edges).collect()) == sorted(expected.items())


@pytest.mark.parametrize("chunk_rows, broadcast_limit", [(1024, "1000000"), (8, "0")])
def test_groups_near_threshold_match_brute_force(
    spark, configure, chunk_rows, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    base = generate_text("base", 110)
    words = [f"w{i}" for i in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two \n WORDS",
        "two words more",
        *[base] * 40,
    ]
    texts += [replace_random_words(base, seed, 1 + seed % 3) for seed in range(90)]
    texts += [
        replace_random_words(replace_random_words(base, seed // 2, 3), -seed, seed % 2)
        for seed in range(200, 240)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 60, 5)]
    texts += [" ".join(words[170 : 170 + count]) for count in (24, 21, 17)]
    texts = dict(zip(random.Random(2).sample(range(-500, 500), len(texts)), texts))
    groups = near_duplicate_groups(documents(spark, texts), 85, chunk_rows=chunk_rows)
    expected = brute_force.near_duplicate_groups(texts, 85)
    assert collect_by_id(groups, "n_shingles", "component_id") == expected


def test_avoids_all_pairs_comparison_of_templated_documents(spark, monkeypatch):
    def spy_confirmed_links(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_confirmed_links(tiles, *args)

    tile_row_counts = []
    original_confirmed_links = near_duplicates._confirmed_links
    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    template = " {0} ".join(generate_text(seed, 30) for seed in range(4))
    texts = {
        doc_id: template.format(f"name{doc_id % 590}") + f" {doc_id}"
        for doc_id in range(600)
    }
    groups = near_duplicate_groups(documents(spark, texts), 85, chunk_rows=16)
    assert collect_by_id(groups, "component_id") == {
        doc_id: (doc_id % 590,) for doc_id in texts
    }
    assert tile_row_counts[1] <= 20 * 20


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = generate_text(1, 80_000)
    short_text = generate_text(2, 30)
    retained_rows = [
        (None, long_text),
        (1, long_text),
        (3, short_text),
        (5, None),
        (6, None),
        (7, ""),
    ]
    duplicate_rows = [
        (2, replace_random_words(long_text, 1, 9)),
        (3, short_text),
        (4, short_text),
    ]
    docs = with_conflicting_columns(documents(spark, retained_rows + duplicate_rows))
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.orderBy("doc_id").collect() == docs.collect()[: len(retained_rows)]
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []

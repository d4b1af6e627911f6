"""Tests for suffix arrays and the byte-level deduplication built on them."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.suffix_arrays import (
    build_lcp_array,
    min_owner_per_window,
    build_suffix_array,
)
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 6, b"\xff"])
).map(b"".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(st.binary() | REPETITIVE_BYTES)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [b"", *(data[start:] for start in suffix_array)]
    expected = [len(commonprefix(pair)) for pair in pairwise(suffixes)]
    assert build_lcp_array(text, suffix_array).tolist() == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(REPETITIVE_BYTES, st.integers(-5, 5)), max_size=8),
    st.integers(1, 60),
)
def test_min_owner_per_window_is_independent_of_shard_size(samples, shard_bytes):
    segments = [(data + b"a\0\0", owner) for data, owner in samples]
    windows = [
        (data[i : i + 3], owner)
        for data, owner in segments
        for i in range(len(data) - 2)
    ]
    min_owners = dict(sorted(windows, reverse=True))
    text = np.frombuffer(b"".join(data for data, _ in segments), np.uint8)
    offsets = lengths_to_offsets(np.array([len(data) for data, _ in segments], int))
    owners = np.array([owner for _, owner in segments], int)
    actual = min_owner_per_window(text, offsets, owners, 3, shard_bytes)
    assert actual.tolist() == [min_owners[window] for window, _ in windows]


@pytest.mark.parametrize(
    "length, block_bytes", [(50, 2**22), (50, 1500), (11, 1500), (1, 1500), (80, 4000)]
)
def test_dedup_matches_brute_force_with_hot_anchors_and_many_shards(
    spark, length, block_bytes
):
    rng = random.Random(length)
    passage = generate_text("shared", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "q" + "ab " * 40,
        passage * 3,
    ]
    texts += [
        generate_text(n, 8)
        + replace_random_words(passage, n, n % 3) * 2
        + generate_text(n + 99, 8)
        for n in range(40)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(20)]
    texts += [passage[:60], passage[60:110]]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduped_df = remove_repeated_bytes(
        documents(spark, texts), length, block_bytes, shard_bytes=400
    )
    assert collect_by_id(deduped_df, "removed", "kept") == brute_force.repeated_bytes(
        texts, length
    )


def test_keeps_text_of_lowest_doc_id_and_shuffles_text_once(spark):
    text = generate_text(1, 100_000)
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text), (7, text), (5, text), (5, text)])
    )
    deduped_df = remove_repeated_bytes(docs_df)
    assert get_physical_plan(deduped_df).count("ReusedExchange") == 2
    actual = sorted(
        (str(row.doc_id), row.n_bytes, len(row.kept)) for row in deduped_df.collect()
    )
    size = len(text)
    assert actual == [
        ("5", size, size),
        ("5", size, size),
        ("7", size, 0),
        ("None", size, 0),
    ]
    assert remove_repeated_bytes(docs_df.limit(0)).collect() == []

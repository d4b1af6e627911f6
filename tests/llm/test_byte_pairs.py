"""Tests for BPE encoding against tiktoken and for the encode/decode round trip."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_texts,
    round_trip,
)
from riskloom.llm.queries import bpe_round_trip, load_vocabulary
from riskloom.runtime import create_small_dataframe
from riskloom.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SINGLE_BYTE_VOCABULARY = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_with_vocabulary(texts, vocabulary):
    return encode_texts(
        pa.array([text.encode() for text in texts]), vocabulary
    ).to_pylist()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aelst' \n.0=é", max_size=60), min_size=1))
def test_arbitrary_texts_match_tiktoken(vocabulary, expected_ids, texts):
    assert encode_with_vocabulary(texts, vocabulary) == [
        expected_ids(text) for text in texts
    ]


def test_single_and_repeated_tokens_match_tiktoken(vocabulary, expected_ids):
    words = [token.decode(errors="ignore") for token in vocabulary.tokens.to_pylist()]
    texts = words + [word * 3 for word in words]
    assert encode_with_vocabulary(texts, vocabulary) == [
        expected_ids(text) for text in texts
    ]


def test_round_trips_edge_case_rows(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000, "bb"), "=" * 5001]
    pairs = [*enumerate(texts), (3, "x"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, pairs))
    decoded = decode(encode(docs, vocabulary), vocabulary)
    assert decoded.collect() == [
        (k, expected_ids(t or ""), (t or "").encode()) for k, t in pairs
    ]
    assert round_trip(docs, vocabulary).collect() == decoded.collect()
    assert "Exchange" not in get_physical_plan(decoded)
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).collect() == []


def test_encodes_million_byte_word(vocabulary, expected_ids):
    assert encode_with_vocabulary(["a" * 10**6], vocabulary) == [
        expected_ids("aaaa") * 250_000
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [64, 65], [64, -1], [None], [10**6]]
    encoded = create_small_dataframe(
        spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = [row.decoded for row in decode(encoded, vocabulary).collect()]
    assert decoded == [b"", b"", b"ab", None, None, None]


def test_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of({b"a": 0})
    with pytest.raises(ValueError, match="ranks before"):
        Vocabulary.of(SINGLE_BYTE_VOCABULARY | {b"abc": 256, b"ab": 257})


def test_job_hashes_token_ids_and_decoded_bytes(spark, small_data, expected_ids):
    def build_expected_row(text):
        ids = expected_ids(text)
        parts = (" ".join(map(str, ids)), text)
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    texts = collect_by_id(read_table(spark, small_data, "documents"), "text")
    actual = collect_by_id(
        bpe_round_trip(spark, small_data), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == {
        doc_id: build_expected_row(text) for doc_id, (text,) in texts.items()
    }

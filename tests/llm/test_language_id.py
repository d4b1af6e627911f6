"""Tests for language identification: accuracy on unseen texts, spans and Viterbi decoding."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.language_id import LanguageModel, viterbi_spans
from riskloom.llm.queries import language_id
from riskloom.runtime import create_small_dataframe
from riskloom.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [
        (None, "aa"),
        ("", "aa"),
        (generate_text(0, 900, "bb"), None),
        ("123", "no letters"),
    ]
    return LanguageModel.fit(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


@pytest.mark.parametrize("penalty", [0.0, 1.5, 4.0])
def test_viterbi_path_is_optimal(penalty):
    def score_path(path, scores):
        switches = sum(a != b for a, b in pairwise(path))
        return scores[list(path), np.arange(len(path))].sum() - penalty * switches

    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(rng.integers(0, 8, 40))
    scores = -rng.integers(0, 6, (3, offsets[-1])).astype(np.float32)
    span_starts, languages = viterbi_spans(scores, offsets, penalty)
    path = np.repeat(languages, np.diff(span_starts, append=offsets[-1]))
    for start, end in pairwise(offsets):
        doc_scores = scores[:, start:end]
        best_score = max(
            score_path(candidate, doc_scores)
            for candidate in product(range(3), repeat=end - start)
        )
        assert score_path(path[start:end], doc_scores) == best_score


def test_unseen_texts_are_identified(spark, model):
    labels = dict(enumerate(list(SYLLABLES) * 25, start=100))
    docs = documents(
        spark,
        {doc_id: generate_text(doc_id, 12, lang) for doc_id, lang in labels.items()},
        "wrong",
    )
    assert collect_by_id(model.identify(docs), "lang_pred") == {
        doc_id: (labels[doc_id],) for doc_id in labels
    }


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        generate_text(50, 30, "bb"),
        generate_text(51, 90, "cc"),
        generate_text(52, 1, "dd"),
        generate_text(53, 20, "aa"),
    ]
    text = " ".join(parts)
    actual = (
        model.identify(documents(spark, {1: "", 2: text})).filter("doc_id = 2").first()
    )
    assert [span.lang for span in actual.spans] == ["bb", "cc", "dd", "aa"]
    starts = [text.index(part) for part in parts]
    assert [span.start for span in actual.spans] == pytest.approx(starts, abs=15)
    assert text[actual.spans[2].start : actual.spans[2].end] == parts[2].rstrip(".")
    assert actual.lang_pred == "cc"
    assert actual.score == pytest.approx(len(parts[1]) / len(text), abs=0.05)


def test_edge_case_texts_and_unknown_scripts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́́", "漢字だけ", generate_text(1, 50_000, "cc").upper()]
    actual = collect_by_id(
        model.identify(documents(spark, list(enumerate(texts)))), "lang_pred", "score"
    )
    for doc_id, text in enumerate(texts):
        assert (actual[doc_id][0] == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= actual[doc_id][1] <= 1
    assert actual[len(texts) - 2] == ("aa", 0.0)
    assert actual[len(texts) - 1][0] == "cc"


def test_filter_returns_identified_rows_unchanged(spark, model):
    mixed_text = " ".join(generate_text(1, 40, lang) for lang in SYLLABLES)
    identifiable = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30, "dd")),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*identifiable, (1, "42"), (None, None), (4, mixed_text)])
    )
    assert model.keep_identified(docs).collect() == docs.collect()[:3]


def test_empty_input_and_empty_training_set(spark, model):
    empty_docs = documents(spark, [])
    assert model.identify(empty_docs).collect() == []
    actual = LanguageModel.fit(empty_docs).identify(documents(spark, {1: "words"}))
    assert collect_by_id(actual, "lang_pred", "score", "spans") == {1: ("und", 0.0, [])}


def test_job_is_accurate_on_held_out_split(spark, medium_data):
    labels = collect_by_id(read_table(spark, medium_data, "documents"), "lang")
    rows = language_id(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == len(labels)
    assert (
        np.mean(
            [labels[row.doc_id] == (row.lang_pred,) for row in rows if row.held_out]
        )
        > 0.98
    )

"""Tests for context-tree weighting and the unigram baseline against reference implementations."""

import math
import zlib

import pytest

from riskloom.llm.context_trees import ContextTreeModel
from riskloom.llm.queries import context_tree_scoring
from riskloom.llm.unigrams import UnigramModel
from riskloom.operators.joins import BROADCAST_LIMIT_SETTING
from riskloom.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 60) for seed in range(8)),
    generate_text(0, 60),
]
TEXTS_TO_SCORE = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 60),
            generate_text(90, 60).upper(),
            generate_text(91, 30, "dd"),
        ]
    )
)


@pytest.fixture(scope="module")
def training(spark):
    return documents(spark, [(None, text) for text in TRAINING_TEXTS])


@pytest.mark.parametrize("depth, frequent_units", [(2, 10**6), (4, 50), (6, 0)])
def test_context_tree_scores_match_brute_force(spark, training, depth, frequent_units):
    reference = brute_force.ContextTreeWeighting(TRAINING_TEXTS, depth)
    scores = ContextTreeModel.fit(training, depth).score(
        documents(spark, TEXTS_TO_SCORE), frequent_units
    )
    assert dict(
        scores.select("doc_id", "log10_probability").collect()
    ) == pytest.approx(
        {
            doc_id: reference.log10_probability(text)
            for doc_id, text in TEXTS_TO_SCORE.items()
        }
    )


@pytest.mark.parametrize(
    "frequent_units, broadcast_limit", [(10**6, "1000000"), (5, "0")]
)
def test_unigram_scores_match_brute_force(
    spark, configure, training, frequent_units, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    texts = TEXTS_TO_SCORE | {None: generate_text(5, 50_000)}
    docs = with_conflicting_columns(documents(spark, [*texts.items(), *texts.items()]))
    scores = UnigramModel.fit(training).score(docs, frequent_units)
    actual = collect_by_id(scores, "n_tokens", "n_known", "log10_probability")
    expected = brute_force.unigram_scores(TRAINING_TEXTS, texts)
    assert actual == {
        doc_id: pytest.approx(metrics) for doc_id, metrics in expected.items()
    }


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_docs = documents(spark, [])
    model = ContextTreeModel.fit(empty_docs)
    docs = with_conflicting_columns(
        documents(spark, [(1, "Two  words"), (2, "long " * 100_000)] * 2)
    )
    actual = collect_by_id(model.score(docs), "n_bytes", "bits_per_byte")
    assert actual == {1: pytest.approx((11, 8)), 2: pytest.approx((500_001, 8))}
    assert model.score(empty_docs).collect() == []
    assert UnigramModel.fit(empty_docs).score(docs).first()[3:] == (0, 0.0)


def test_job_excludes_held_out_split_from_training(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    training_texts = [texts[doc_id] for doc_id in texts.keys() - held_out]
    expected = brute_force.unigram_scores(training_texts, texts)
    rows = context_tree_scoring(spark, small_data).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out and len(
        rows
    ) == len(texts)
    assert {row.train_tokens for row in rows} == {
        sum(len(brute_force.tokens(t)) for t in training_texts)
    }
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id]
        )
        assert -math.inf < row.score < 0
    assert sum(row.bits_per_byte for row in rows if row.held_out) < 3 * len(held_out)

"""Tests for deduplication of repeated sentence spans."""

import random
import re

import pytest

from riskloom.llm.queries import sentence_span_dedup
from riskloom.llm.sentence_dedup import SpanRule, remove_repeated_sentences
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


def collect_texts_by_id(df):
    return {doc_id: text for doc_id, (text,) in collect_by_id(df, "text").items()}


def generate_unpunctuated_text(seed, num_words):
    return " ".join(re.findall(r"\w+", generate_text(seed, num_words)))


@pytest.mark.parametrize(
    "rule, broadcast_limit",
    [(SpanRule(3, 6, 9), "0"), (SpanRule(1, 1, 1), "1000000"), (SpanRule(), "1000000")],
)
def test_dedup_matches_brute_force_on_repetitive_texts(
    spark, configure, rule, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(5)
    sentences = [
        "Yes. ",
        "NO  way!\n",
        "no way! ",
        "é à ü ö?) ",
        "漢字。",
        "a line\n\n",
        "x " * 11 + ". ",
    ]
    texts = {
        doc_id: "".join(rng.choices(sentences, k=rng.randrange(25)))
        for doc_id in range(60)
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS * 2, start=100))
    deduped_df = remove_repeated_sentences(documents(spark, texts).repartition(5), rule)
    assert collect_texts_by_id(deduped_df) == brute_force.repeated_sentences(
        texts, rule
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text("shared", 55)
    contexts = {
        doc_id: (generate_text(doc_id, 40), generate_text(doc_id + 1000, 40))
        for doc_id in range(90)
    }
    clean_texts = {doc_id: "\n".join(context) for doc_id, context in contexts.items()}
    texts = clean_texts | {
        doc_id: f"\n{passage}\n".join(contexts[doc_id]) for doc_id in range(2, 90, 3)
    }
    deduped_df = remove_repeated_sentences(documents(spark, texts).repartition(7))
    assert collect_texts_by_id(deduped_df) == clean_texts | {2: texts[2]}


def test_detects_all_51_word_duplicates_in_unpunctuated_text(spark):
    contexts = {
        n: (
            generate_unpunctuated_text(n, 1 + n % 37),
            generate_unpunctuated_text(n + 999, 25),
        )
        for n in range(400)
    }
    passages = [generate_unpunctuated_text(f"passage {i}", 51) for i in range(200)]
    texts = {
        doc_id: f" {passages[doc_id // 2]} ".join(context)
        for doc_id, context in contexts.items()
    }
    deduped_texts = collect_texts_by_id(
        remove_repeated_sentences(documents(spark, texts).repartition(5))
    )
    assert deduped_texts == brute_force.repeated_sentences(texts, SpanRule())
    for first_id, second_id in zip(range(0, 400, 2), range(1, 400, 2)):
        prefix, suffix = contexts[second_id]
        assert deduped_texts[first_id] == texts[first_id]
        assert deduped_texts[second_id].startswith(prefix) and deduped_texts[
            second_id
        ].endswith(suffix)
        assert (
            len(deduped_texts[second_id].split()) <= len(texts[second_id].split()) - 30
        )


@pytest.mark.parametrize("sentence_words", [11, 12, 19, 20, 35, 50])
def test_detects_all_51_word_duplicates_starting_and_ending_mid_sentence(
    spark, sentence_words
):
    texts, contexts = {}, {}
    for doc_id in range(200):
        words = generate_unpunctuated_text(f"passage {doc_id // 2}", 51).split()
        prefix_len = 1 + doc_id // 2 % (sentence_words - 1)
        for position in range(sentence_words - prefix_len - 1, 51, sentence_words):
            words[position] += "."
        suffix_len = sentence_words - (prefix_len + 51) % sentence_words
        unique_words = [f"w{doc_id}x{i}" for i in range(prefix_len + suffix_len)]
        contexts[doc_id] = " ".join(unique_words[:prefix_len]), " ".join(
            unique_words[prefix_len:]
        )
        texts[doc_id] = f" {' '.join(words)} ".join(contexts[doc_id])
    deduped_texts = collect_texts_by_id(
        remove_repeated_sentences(documents(spark, texts).repartition(5))
    )
    assert deduped_texts == brute_force.repeated_sentences(texts, SpanRule())
    for first_id, second_id in zip(range(0, 200, 2), range(1, 200, 2)):
        prefix, suffix = contexts[second_id]
        assert deduped_texts[first_id] == texts[first_id]
        assert deduped_texts[second_id].startswith(prefix) and deduped_texts[
            second_id
        ].endswith(suffix)
        assert (
            len(deduped_texts[second_id].split()) <= len(texts[second_id].split()) - 30
        )


# These passages are synthetic test data.
@pytest.mark.parametrize(
    "passage",
    [
        "今天早上下了大雨。河水很快涨了起来。村民把船拉到岸边。孩子们留在家里。傍晚天空又放晴了。",
        "朝から雨が降っていた。川の水がふえた。ボートを岸に上げた。子どもは家にいた。夕方には晴れた。",
        "เช้านี้ฝนตกหนักมากที่หมู่บ้าน น้ำในแม่น้ำขึ้นสูงอย่างรวดเร็ว ชาวบ้านช่วยกันดึงเรือขึ้นฝั่ง"
        " เด็กทุกคนนั่งเล่นอยู่ที่บ้าน พอถึงตอนเย็นท้องฟ้าก็กลับมาแจ่มใสอีกครั้ง",
    ],
    ids=["Chinese", "Japanese", "Thai"],
)
def test_deduplicates_passages_but_not_short_phrases_in_unspaced_scripts(
    spark, passage
):
    phrase = passage[:12]
    texts = {
        1: passage,
        2: passage,
        3: f"前言。{passage}\n后记。",
        4: phrase,
        5: phrase,
    }
    deduped_texts = collect_texts_by_id(
        remove_repeated_sentences(documents(spark, texts))
    )
    assert deduped_texts == texts | {2: "", 3: "前言。后记。"}


def test_keeps_text_of_lowest_doc_id_and_preserves_other_columns(spark):
    text = generate_text(1, 40_000)
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text), (7, text), (5, text), (5, text)])
    )
    deduped_df = remove_repeated_sentences(
        docs_df.selectExpr("*", "1 AS removed")
    ).orderBy("doc_id")
    assert deduped_df.columns == [*docs_df.columns, "removed"]
    full_text_spans = [(0, len(text))]
    assert deduped_df.select("doc_id", "n_chars", "removed", "key").collect() == [
        (None, 0, full_text_spans, "key"),
        (5, len(text), [], "key"),
        (5, len(text), [], "key"),
        (7, 0, full_text_spans, "key"),
    ]
    assert remove_repeated_sentences(docs_df.limit(0)).collect() == []


def test_job_returns_deduplicated_text_and_removed_byte_count(spark, small_data):
    texts = collect_texts_by_id(read_table(spark, small_data, "documents"))
    expected = {
        doc_id: (text, len(texts[doc_id].encode()) - len(text.encode()))
        for doc_id, text in brute_force.repeated_sentences(texts, SpanRule()).items()
    }
    assert (
        collect_by_id(sentence_span_dedup(spark, small_data), "text", "n_removed")
        == expected
    )

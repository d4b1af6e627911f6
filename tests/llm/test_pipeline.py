"""End-to-end tests for the corpus pipeline, using documents that exercise every stage."""

import hashlib

import corpus_pipeline
from riskloom.llm.byte_pairs import decode
from riskloom.llm.queries import load_vocabulary
from riskloom.runtime import create_small_dataframe
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

# Dummy value for testing; not a real credential.
FAKE_TOKEN = hashlib.sha1(b"made up").hexdigest()


def write_tables(spark, folder, docs, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = create_small_dataframe(spark, items, "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    question = generate_text("question", 30)
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)} | {
        None: generate_text(99, 30_000)
    }
    text_with_secret = (
        f'{generate_text(40, 50)} token = "{FAKE_TOKEN}" {generate_text(41, 50)}'
    )
    pairs = [
        *clean_texts.items(),
        (0, clean_texts[0]),
        (20, None),
        (21, "12 34"),
        (22, clean_texts[1]),
    ]
    pairs += [
        (23, replace_random_words(clean_texts[2], 1, 1)),
        (24, f"{generate_text(24, 100)} {question}"),
        (25, text_with_secret),
    ]
    docs = with_conflicting_columns(documents(spark, pairs))
    input_dir = write_tables(spark, tmp_path / "in", docs, [(1, question)])

    tokens = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [len(pairs) - stage.count() for stage in stage_outputs] == [2, 5, 6, 6, 6]
    assert all(stage.dtypes == docs.dtypes for stage in stage_outputs[:-1])
    expected = clean_texts | {25: text_with_secret.replace(FAKE_TOKEN, "[SECRET]")}
    assert collect_by_id(stage_outputs[-2], "text", "n_chars") == {
        k: (t, len(t)) for k, t in expected.items()
    }
    decoded = collect_by_id(decode(tokens, load_vocabulary()), "decoded")
    assert decoded == {doc_id: (text.encode(),) for doc_id, text in expected.items()}


def test_empty_input_produces_empty_output(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, input_dir).collect() == []

"""Tests for the secret scanner. All credentials in this file are fake."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from riskloom.llm.forests import Forest
from riskloom.llm.queries import secret_scan
from riskloom.llm.secret_candidates import (
    build_corpus_dictionary,
    count_covered_characters,
)
from riskloom.llm.secret_scanner import SecretScanner
from riskloom.operators.classifiers import fit, random_forest, score
from riskloom.runtime import create_small_dataframe
from riskloom.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits
UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits


def random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def generate_fake_secrets(seed):
    """Return (line template, fake credential) pairs."""
    key_body = "\n".join(
        random_string(seed + line_no, MIXED + "+/", 64) for line_no in range(5)
    )
    return [
        ('token = "{}"', random_string(seed, HEX, 40)),
        ("password={}", random_string(seed, HEX, 18)),
        ("note: password={}", random_string(seed, HEX, 18)),
        (
            "url=https://a.invalid/?page=1&token={}&size=20",
            random_string(seed, MIXED, 24),
        ),
        ("DB_PASSWORD: {}", random_string(seed, MIXED, 14)),
        (
            "export AWS_SECRET_ACCESS_KEY={}",
            "w" + random_string(seed, MIXED + "/+", 39),
        ),
        ("it is {} for now", "AKIA" + random_string(seed, UPPER_ALPHANUMERIC, 16)),
        ("clone with {} today", "ghp_" + random_string(seed, MIXED, 36)),
        ("Authorization: Bearer {}", random_string(seed, MIXED, 32)),
        ("mysql://root:{}@db.invalid", random_string(seed, MIXED, 12)),
        (
            "{}",
            f"-----BEGIN RSA PRIVATE KEY-----\n{key_body}\n-----END RSA PRIVATE KEY-----",
        ),
    ]


def generate_non_secrets(seed):
    return [
        f"fixed in commit {random_string(seed, HEX, 40)}",
        f"sha256: {random_string(seed, HEX, 64)}",
        f"order {random_string(seed, string.digits, 22)}",
        "request_id="
        + "-".join(random_string(seed + size, HEX, size) for size in (8, 4, 4, 4, 12)),
        'api_key = "YOUR_TOKEN_HERE"',
        "password: xxxxxxxxxxxx",
        "secret = ${CLIENT_SECRET}",
        "see https://docs.invalid/guide/getting/started/quickly",
        "Donaudampfschifffahrtsgesellschaft",
    ]


def embed_in_text(seed, line):
    return f"{generate_text(seed, 20)} {line} {generate_text(-seed, 20)}"


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.for_corpus(
        documents(spark, {doc_id: generate_text(doc_id, 300) for doc_id in range(30)})
    )


def test_detects_unseen_secrets_with_few_false_positives(spark, scanner):
    cases = [pair for seed in range(20) for pair in generate_fake_secrets(100 * seed)]
    texts = [
        embed_in_text(doc_id, template.format(secret))
        for doc_id, (template, secret) in enumerate(cases)
    ]
    texts += [
        embed_in_text(seed, line)
        for seed in range(20)
        for line in generate_non_secrets(100 * seed)
    ]
    rows = (
        scanner.scan(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    detected = [
        [texts[row.doc_id][span.start : span.end] for span in row.secrets]
        for row in rows
    ]
    assert all(row.n_candidates for row in rows)
    assert sum(
        actual == [secret] for actual, (_, secret) in zip(detected, cases)
    ) >= 0.97 * len(cases)
    assert sum(map(bool, detected[len(cases) :])) <= 0.03 * len(detected[len(cases) :])


def redact_lines(spark, scanner, lines):
    rows = (
        scanner.redact(documents(spark, list(enumerate(lines))))
        .orderBy("doc_id")
        .collect()
    )
    return [row.text for row in rows]


def test_redacts_short_and_whitespace_padded_passwords(spark, scanner):
    templates = [
        "password={}",
        "password =  {}",
        "password:\t{}",
        'DB_PASSWORD   =   "{}"',
        '"password":\t\t"{}"',
        "password" + " " * 70 + "=" + " " * 300 + "'{}'",
        "SPRING_DATASOURCE_PASSWORD={}",
        'SPRING_DATASOURCE_PASSWORD="{}"',
    ]
    passwords = ["hunter2", "x7Kq2", random_string(3, MIXED, 14)]
    lines = [
        embed_in_text(1, template.format(password))
        for template in templates
        for password in passwords
    ]
    expected = [
        embed_in_text(1, template.format("[SECRET]"))
        for template in templates
        for _ in passwords
    ]
    non_secrets = [
        "password = None",
        "auth:   true",
        "max_tokens=512",
        "the key: a map",
        "page=a1",
    ]
    assert redact_lines(spark, scanner, lines + non_secrets) == expected + non_secrets


def test_fully_redacts_pgp_keys_and_keys_with_headers(spark, scanner):
    key_body = "\n".join(
        random_string(line_no, MIXED + "+/", 64) for line_no in range(25)
    )
    key_formats = [
        ("PGP PRIVATE KEY BLOCK", ""),
        (
            "PGP PRIVATE KEY BLOCK",
            "Version: GnuPG v1.4\nComment: https://keys.invalid\n",
        ),
        (
            "RSA PRIVATE KEY",
            f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{random_string(1, HEX, 32)}\n",
        ),
    ]
    keys = [
        f"-----BEGIN {key_type}-----\n{headers}\n{key_body}\n=k9Zq\n-----END {key_type}-----"
        for key_type, headers in key_formats
    ]
    keys += [
        key.replace("\n", line_break)
        for key in keys
        for line_break in ("\r\n", "\\n", " ")
    ]
    templates = ["see\n{}\nabove", 'private_key =  "{}"']
    lines = [template.format(key) for template in templates for key in keys]
    expected = [template.format("[SECRET]") for template in templates for _ in keys]
    assert redact_lines(spark, scanner, lines) == expected


def test_redaction_modifies_only_secrets(spark, scanner):
    secret = random_string(1, HEX, 40)
    many_secrets_text = f'é token = "{secret}" and more. ' * 1500
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"password={secret}"),
        (3, "x"),
        (50, many_secrets_text),
    ]
    rows += [(51, generate_text(1, 50_000)), (52, "z" * 100_000)]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "source", F.lit(None)
    )
    redacted_df = scanner.redact(docs_df)
    expected = [
        (doc_id, text and text.replace(secret, "[SECRET]")) for doc_id, text in rows
    ]
    assert redacted_df.columns == docs_df.columns
    assert redacted_df.drop("source").collect() == (
        with_conflicting_columns(documents(spark, expected)).drop("source").collect()
    )
    plan = get_physical_plan(redacted_df)
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "UDF")
    )

    spans = scanner.scan(docs_df.drop("source")).filter("doc_id = 50").first().secrets
    assert [many_secrets_text[span.start : span.end] for span in spans] == [
        secret
    ] * 1500
    assert scanner.scan(docs_df).filter("doc_id = 0").collect() == [(0, 0, [])]
    assert scanner.scan(docs_df.limit(0)).collect() == []


def test_learns_safe_paths_from_labeled_findings(spark):
    findings = [
        (random_string(seed, HEX, 40), "token = ", None, path, label)
        for seed in range(60)
        for path, label in [
            ("tests/data.py", 0),
            ("deploy/app.env", 1),
            ("skipped", None),
        ]
    ]
    schema = "value string, before string, after string, path string, label int"
    trained_scanner = SecretScanner.fit(
        create_small_dataframe(spark, findings, schema), []
    )
    text = f"token = {random_string(99, HEX, 40)}"
    rows = [(1, text, "test"), (2, text, ".env")]
    scanned_df = trained_scanner.scan(
        create_small_dataframe(spark, rows, "doc_id long, text string, source string")
    )
    assert [len(row.secrets) for row in scanned_df.collect()] == [0, 1]


def test_path_affects_only_ambiguous_values_without_labeled_findings(spark, scanner):
    def count_secrets(template, path):
        rows = [
            (i, embed_in_text(i, template.format(random_string(i, HEX, 40))), path)
            for i in range(20)
        ]
        docs_df = create_small_dataframe(
            spark, rows, "doc_id long, text string, source string"
        )
        return sum(len(row.secrets) for row in scanner.scan(docs_df).collect())

    templates = ["value = {}", "token = {}", "sha256 = {}"]
    assert [count_secrets(template, ".env") for template in templates] == [20, 20, 0]
    assert [count_secrets(template, "tests/data.py") for template in templates] == [
        0,
        20,
        0,
    ]


def test_dictionary_coverage_counts_overlapping_words_once(spark):
    docs_df = documents(spark, {1: "Pass word word sword pass sword rare at", 2: None})
    dictionary = build_corpus_dictionary(docs_df, size=3)
    assert {"pass", "word", "sword"} <= set(dictionary) and "rare" not in dictionary
    values_df = create_small_dataframe(
        spark, [("PassWord12",), ("x7q",), ("",)], "value string"
    )
    coverage_cols = [
        count_covered_characters(F.col("value"), words)
        for words in (["pass", "sword"], [])
    ]
    assert values_df.select(*coverage_cols).collect() == [(8, 0), (0, 0), (0, 0)]


def test_forest_expression_matches_model_probabilities(spark):
    df = spark.range(400).selectExpr(
        "double(hash(id) % 3 = 0) AS label",
        "array(sin(id), id % 7 * 1D, id * 1e-7) AS features",
    )
    model = fit(random_forest(5, 6), df)
    probability_expr = Forest.of(spark, model).probability(F.col("features"))
    scored_rows = score(model, df.withColumn("written_out", probability_expr)).collect()
    assert [row.written_out for row in scored_rows] == pytest.approx(
        [row.probability for row in scored_rows]
    )


def test_job_reports_secret_count_for_every_document(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    assignment_pattern = re.compile(
        r'(?:token = "|password=)[0-9a-f]{16}', re.IGNORECASE
    )
    secret_counts = dict(
        secret_scan(spark, small_data).select("doc_id", "n_secrets").collect()
    )
    assert secret_counts == {
        doc_id: len(assignment_pattern.findall(text)) for doc_id, text in texts.items()
    }

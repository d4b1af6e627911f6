"""Synthetic training data for the secret classifier, for use until reviewed findings are available.

All values are generated from hashes and dictionary words. None is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.expressions import array_literal
from riskloom.llm.secret_candidates import CREDENTIAL_WORDS, PLACEHOLDER_WORDS

# Names and phrases that precede credentials, benign opaque strings and other values.
_SECRET_NAMES = [
    "token",
    "api_key",
    "apiKey",
    "SECRET_KEY",
    "password",
    "passwd",
    "auth_token",
]
_SECRET_CONTEXTS = ["Authorization: Bearer ", "postgres://admin:", "use the token "]
_BENIGN_NAMES = [
    "sha256",
    "md5",
    "checksum",
    "commit",
    "etag",
    "request_id",
    "uuid",
    "integrity",
]
_NEUTRAL_NAMES = ["name", "url", "path", "version", "class", "contact", "value", "date"]
_SHORT_CONFIG_VALUES = [
    "None",
    "null",
    "nil",
    "true",
    "False",
    "yes",
    "no",
    "str",
    "{}",
    "[]",
    "%s",
]
_AUTH_SCHEMES = ["Bearer", "Basic", "Digest", "OAuth", "Token", "NTLM"]
_PEM_HEADERS = [
    "PRIVATE KEY-----",
    "RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n",
    "PGP PRIVATE KEY BLOCK-----\nVersion: GnuPG v2.0 (Linux)\n",
]
_ASSIGNMENTS = ["=", " = ", ' = "', "='", ": ", '": "']
_CONFIG_PATHS = [".env", "config/app.yaml"]
_EXAMPLE_PATHS = ["docs/setup.md", "tests/test_api.py"]
_NEUTRAL_PATHS = ["src/main.py", "web", ""]


def generate_findings(
    spark: SparkSession, dictionary: Sequence[str], n_rows: int = 6000
) -> DataFrame:
    """Generate labelled findings covering credentials and common false positives.

    Credentials are more common in config files, and false positives in example files. The path
    determines the label only when the text is ambiguous: an opaque value with a neutral name. Other
    categories use any path, so the model does not dismiss an obvious credential in a test file.

    The output is deterministic for a given dictionary.
    """
    no_prefix = F.lit("")
    secret_name = _assignment_prefix(_SECRET_NAMES)
    neutral_name = _assignment_prefix(_NEUTRAL_NAMES)
    secret_prefix = _random_choice(
        "lead", secret_name, secret_name, _random_literal(_SECRET_CONTEXTS, "phrase")
    )
    benign_prefix = _random_choice(
        "lead", _assignment_prefix(_BENIGN_NAMES), F.lit("commit "), no_prefix
    )
    any_path = _random_literal(_CONFIG_PATHS + _EXAMPLE_PATHS + _NEUTRAL_PATHS, "path")
    categories = [
        (1, secret_prefix, F.col("opaque"), any_path),
        (
            1,
            secret_prefix,
            _random_choice("short", "password", "hex_string", "uuid"),
            any_path,
        ),
        (
            1,
            _random_choice("lead", secret_name, neutral_name, no_prefix),
            _issued_credential(),
            any_path,
        ),
        (1, secret_name, _weak_password(), any_path),
        (1, neutral_name, F.col("opaque"), _random_literal(_CONFIG_PATHS, "path")),
        (0, neutral_name, F.col("opaque"), _random_literal(_EXAMPLE_PATHS, "path")),
        (0, secret_name, _short_config_value(), any_path),
        (
            0,
            benign_prefix,
            _random_choice("identifier", "opaque", "hex_string", "uuid"),
            any_path,
        ),
        (0, secret_prefix, _placeholder(), any_path),
        (
            0,
            _random_choice("lead", neutral_name, no_prefix, no_prefix),
            _readable_value(),
            any_path,
        ),
    ]
    findings = [
        F.struct(
            F.lit(label).alias("label"),
            prefix.alias("lead"),
            value.alias("value"),
            path.alias("path"),
        )
        for label, prefix, value, path in categories
    ]
    samples = _generate_base_values(spark, dictionary, n_rows).withColumn(
        "kind", _random_choice("kind", *findings)
    )
    return samples.select(
        "kind.value",
        F.concat_ws(" ", "word_4", "kind.lead").alias("before"),
        F.concat(F.lit(" "), "word_5").alias("after"),
        "kind.path",
        "kind.label",
    )


def _generate_base_values(
    spark: SparkSession, dictionary: Sequence[str], n_rows: int
) -> DataFrame:
    """Generate six dictionary words and random strings in several formats for each ``id``."""
    words = {f"word_{i}": _random_literal(dictionary, f"word {i}") for i in range(6)}
    hex_string = _random_upper(
        F.left("hex", _random_literal([16, 18, 24, 32, 40, 64], "size"))
    )
    uuid = F.regexp_replace(
        "hex", "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    opaque = _random_choice(
        "form",
        "hex_string",
        F.left("mixed", 16 + _random_int(40)),
        _first_chars("base64", 40),
    )
    password_chars = _random_choice(
        "signs", "mixed", F.translate("mixed", "AEIOU", "!#$%*")
    )
    return (
        spark.range(n_rows)
        .withColumns({**words, "hex": F.sha2(F.col("id").cast("string"), 512)})
        .withColumn("base64", F.regexp_replace(F.base64(F.unhex("hex")), r"[\s=]", ""))
        .withColumn("mixed", F.translate("base64", "+/", ""))
        .withColumn("digits", F.translate("hex", "abcdef", ""))
        .withColumns({"hex_string": hex_string, "uuid": uuid})
        .withColumns(
            {"opaque": opaque, "password": F.left(password_chars, 8 + _random_int(12))}
        )
    )


def _issued_credential() -> Column:
    pem_header = _random_literal(_PEM_HEADERS, "opening")
    return _random_choice(
        "issuer",
        F.format_string("AKIA%s", F.upper(_first_chars("mixed", 16))),
        F.concat(
            _random_literal(["ghp_", "sk-", "sk_live_", "AIza"], "prefix"),
            _first_chars("mixed", 36),
        ),
        F.format_string(
            "xoxb-%s-%s", _first_chars("digits", 12), _first_chars("mixed", 24)
        ),
        F.format_string(
            "eyJ%s.%s.%s", _first_chars("mixed", 33), "mixed", F.reverse("mixed")
        ),
        F.format_string(
            "-----BEGIN %s\n%s\n%s", pem_header, "base64", F.reverse("base64")
        ),
    )


def _weak_password() -> Column:
    word = _random_choice("capital", "word_0", "word_0", F.initcap("word_0"))
    word_with_digits = F.concat(word, F.left("digits", 1 + _random_int(3)))
    return _random_choice(
        "weak", word_with_digits, F.left("password", 5 + _random_int(3))
    )


def _short_config_value() -> Column:
    """Generate a short non-secret value that can follow a credential name in code or prose."""
    return _random_choice(
        "setting",
        _random_literal(_SHORT_CONFIG_VALUES, "literal"),
        _random_literal(_AUTH_SCHEMES, "scheme"),
        F.left("digits", 1 + _random_int(4)),
        F.concat(
            F.left("word_0", 1 + _random_int(7)),
            _random_literal(["", "", ".", ")", "()"], "end"),
        ),
        _random_upper(F.initcap(F.left("word_0", 2 + _random_int(6)))),
        F.upper(F.format_string("$%s", _first_chars("word_0", 6))),
        F.repeat(_random_literal("xX*.", "filler"), 3 + _random_int(5)),
    )


def _placeholder() -> Column:
    hint = _random_literal(PLACEHOLDER_WORDS, "hint")
    noun = _random_literal(CREDENTIAL_WORDS, "noun")
    masked_value = F.repeat(_random_literal("xX0*", "filler"), 8 + _random_int(32))
    return _random_choice(
        "placeholder",
        _random_upper(F.concat_ws("_", hint, noun)),
        F.format_string("<%s-%s>", hint, noun),
        F.upper(F.format_string("${%s_%s}", "word_0", noun)),
        F.format_string(
            "%s.%s.%s%s",
            "word_0",
            "word_1",
            noun,
            _random_literal(["", "()", "["], "end"),
        ),
        F.concat(_random_literal(["", "sk-"], "prefix"), masked_value),
    )


def _readable_value() -> Column:
    word_cols = [f"word_{i}" for i in range(4)]
    return _random_choice(
        "readable",
        _random_upper(F.concat(*word_cols)),
        _random_upper(F.concat(*map(F.reverse, word_cols[:3]), word_cols[3])),
        F.concat(*map(F.initcap, word_cols)),
        _random_upper(F.concat_ws("_", *word_cols)),
        F.concat_ws("/", *word_cols, F.left("digits", _random_int(5))),
        F.format_string("%s.%s@example.com", "word_0", _first_chars("digits", 2)),
        F.left("digits", 8 + _random_int(24)),
    )


def _assignment_prefix(names: Sequence[str]) -> Column:
    return F.concat(
        _random_literal(names, "name"), _random_literal(_ASSIGNMENTS, "assignment")
    )


def _first_chars(column: str, length: int) -> Column:
    return F.substring(column, 1, length)


def _random_upper(value: Column) -> Column:
    return F.when(_random_int(4, "case") == 0, F.upper(value)).otherwise(value)


def _random_literal(values: Sequence, salt: str) -> Column:
    return array_literal(values, "string")[_random_int(len(values), salt)]


def _random_choice(salt: str, *options: Column | str) -> Column:
    return F.array(*options)[_random_int(len(options), salt)]


def _random_int(upper_bound: int, salt: str = "length") -> Column:
    """Hash ``id`` to an integer in ``[0, upper_bound)``. Different salts give independent draws."""
    return F.expr(f"CAST(pmod(xxhash64(id, '{salt}'), {upper_bound}) AS INT)")

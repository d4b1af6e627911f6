"""Extract candidate credentials from text and compute the features used to classify them."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.expressions import frequency_threshold, let
from riskloom.runtime import checkpoint_to_shared_folder

# Keywords that indicate a credential, a benign opaque string such as a hash or id, or a
# placeholder value.
_SECRET_WORD_PATTERN = "secret|token|passw|pwd|credential|auth|bearer|private|key"
_BENIGN_WORD_PATTERN = (
    "sha[0-9]*|md5|hash|checksum|digest|commit|revision|uuid|id|etag|integrity|base64"
)
PLACEHOLDER_WORDS = [
    "change",
    "dummy",
    "example",
    "here",
    "placeholder",
    "sample",
    "your",
]
CREDENTIAL_WORDS = ["access", "client", "password", "private", "secret", "token"]
# Issuer-specific credential prefixes.
_ISSUER_PREFIX_PATTERN = "-----BEGIN|AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|hf_|sk-|sk_live_|xox[abp]-"
# Path substrings that indicate example files or configuration files.
_EXAMPLE_PATH_PATTERN = "test|example|sample|fixture|mock|doc|readme|lock"
_CONFIG_PATH_PATTERN = "env|conf|setting|secret|credential|deploy|ya?ml|propert"

_CONTEXT_CHARACTERS = 48
_SHORTEST_WORD, _LONGEST_WORD = 4, 12

_PEM_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Header lines such as "Proc-Type: 4,ENCRYPTED" or "Version: 2". Line breaks may be escaped.
_PEM_HEADERS = r"(?:(?:\s|\\[rn])++[A-Za-z-]++:(?:(?!-----|\\[rn])[^\r\n])*+)*+"
_PEM_BODY = rf"(?:[\w+/=\s\\]*+-----END {_PEM_LABEL}|(?:\s++[\w+/=]{{16,}}+)++)"
_PRIVATE_KEY = f"-----BEGIN {_PEM_LABEL}{_PEM_HEADERS}{_PEM_BODY}"
# The start of another assignment or a URL, which must not be consumed as part of a value.
_NESTED_KEY = r"[A-Za-z_.-]{1,64}+(?:=[^\s=]|://)"
_ASSIGNMENT_OPERATOR = r"""["']?[ \t]*+[=:]"""
_PADDING = r"""[ \t]*+["']?+"""
_VALUE_START = f"{_PADDING}(?![/=:]|{_NESTED_KEY}|{_PRIVATE_KEY})"
_VALUE_CHARACTER = rf"""(?:[^\s"'`,;&]|&(?!{_NESTED_KEY}))"""
# Candidate patterns: a private key, a URL password, any assigned value of eight or more
# characters, and any long run of key characters. These are deliberately broad; the random forest
# filters out false positives.
_CANDIDATE_ALTERNATIVES = [
    _PRIVATE_KEY,
    r"(?<=:)[^\s:@/]{6,256}+(?=@)",
    f"(?<=[=:]){_VALUE_START}{_VALUE_CHARACTER}{{8,}}+",
    r"""(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{20,}+){0,2}(?:={1,2}(?![^\s"'`,;]))?""",
]
# A shorter value is a candidate if its name contains a credential keyword. A long name matches as
# a candidate itself, and that match may already have consumed the "=".
_AFTER_SECRET_NAME = rf"(?<=(?i:{_SECRET_WORD_PATTERN})\w{{0,{_CONTEXT_CHARACTERS}}}=?)"
_SHORT_VALUE = (
    rf"(?:\b(?={_ASSIGNMENT_OPERATOR}){_AFTER_SECRET_NAME}{_ASSIGNMENT_OPERATOR}|\G(?<==){_AFTER_SECRET_NAME})"
    f"{_VALUE_START}{_VALUE_CHARACTER}{{1,7}}+(?!{_VALUE_CHARACTER})"
)
# Candidates never start mid-word, which rejects most positions early. A lookbehind cannot span
# unbounded padding, so a match may include the assignment operator and padding before its value.
CANDIDATE_PATTERN = rf"(?<!\w)(?:{'|'.join(_CANDIDATE_ALTERNATIVES)})|{_SHORT_VALUE}"
_VALUE_PREFIX_PATTERN = f"^(?:{_ASSIGNMENT_OPERATOR})?{_PADDING}"


def pieces(text: Column, path: Column) -> Column:
    """Split text into an array of segments, each a plain-text ``gap`` then a candidate ``value``.

    The last segment has a null value. Each segment also includes the ``path`` and the context
    ``before`` and ``after`` its value. Null text returns null.
    """

    def build_segments(matches: Column, gaps: Column) -> Column:
        def build_segment(gap: Column, index: Column) -> Column:
            match = F.get(matches, index)
            next_gap = F.get(gaps, index + 1)
            # In a URL password, a leading operator or quote is part of the value.
            in_url = next_gap.startswith("@")
            prefix = F.when(in_url, "").otherwise(
                F.regexp_extract(match, _VALUE_PREFIX_PATTERN, 0)
            )
            left_context = F.concat(
                F.concat_ws("", F.get(matches, index - 1), gap), prefix
            )
            normalized_context = F.regexp_replace(left_context, r"[ \t]{2,}", " ")
            return F.struct(
                F.concat_ws("", gap, prefix).alias("gap"),
                F.substr(match, F.length(prefix) + 1).alias("value"),
                F.right(normalized_context, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(next_gap, F.lit(_CONTEXT_CHARACTERS)).alias("after"),
                path.alias("path"),
            )

        return F.transform(gaps, build_segment)

    def split_on_matches(matches: Column) -> Column:
        split_text = F.split(text, CANDIDATE_PATTERN)
        gaps = F.when(F.size(matches) == 0, F.array(text)).otherwise(split_text)
        return let(gaps, lambda bound_gaps: build_segments(matches, bound_gaps))

    return let(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), split_on_matches
    )


def build_corpus_dictionary(docs: DataFrame, size: int = 5000) -> list[str]:
    """Return up to ``size`` most frequent corpus words, plus placeholder and credential words."""
    pattern = F.lit(
        rf"(?<![A-Za-z])[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![A-Za-z])"
    )
    words = docs.select(
        F.explode(F.regexp_extract_all("text", pattern, 0)).alias("word")
    )
    counts = checkpoint_to_shared_folder(
        words.groupBy(F.lower("word").alias("word")).count()
    )
    top_words = counts.filter(
        F.col("count") > frequency_threshold(counts, size)
    ).collect()
    return sorted(
        {row.word for row in top_words} | {*PLACEHOLDER_WORDS, *CREDENTIAL_WORDS}
    )


def features(candidate: Column, dictionary: Sequence[str]) -> Column:
    """Build the feature array for a struct with ``value``, ``before``, ``after`` and ``path``."""
    value = candidate["value"]
    before, after, path = (
        F.lower(F.coalesce(candidate[name], F.lit("")))
        for name in ("before", "after", "path")
    )
    context = F.concat_ws(" ", before, after)
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    shape = [
        length,
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio(r"[.(){}<>\[\]]"),
        value.rlike(f"^(?:{_ISSUER_PREFIX_PATTERN})"),
    ]
    transitions = [
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_ratio(r"(.)(?=\1)"),
    ]
    coverage = [count_covered_characters(value, dictionary) / length]
    path_flags = [path.rlike(_EXAMPLE_PATH_PATTERN), path.rlike(_CONFIG_PATH_PATTERN)]
    context_flags = [
        before.rlike(rf"(?:{_SECRET_WORD_PATTERN})\w*\W*$|://[^\s/]+:$"),
        before.rlike(rf"(?<![a-z])(?:{_BENIGN_WORD_PATTERN})\W*$"),
        before.rlike(r"[=:]\W*$"),
        context.rlike(_SECRET_WORD_PATTERN),
        context.rlike(f"(?<![a-z]){_build_trie_pattern(PLACEHOLDER_WORDS)}(?![a-z])"),
    ]
    all_features = shape + transitions + coverage + path_flags + context_flags
    return F.array(*[feature.cast("double") for feature in all_features])


def count_covered_characters(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters covered by dictionary words, in time linear in the value's length."""
    words = sorted(
        {word.lower() for word in dictionary if word.isascii() and word.isalpha()}
    )
    longest_matches = F.regexp_extract_all(
        F.lower(value), F.lit(f"(?=({_build_trie_pattern(words)})?)(?s:.)")
    )

    def update_coverage(acc: Column, word: Column) -> Column:
        remaining = F.greatest(acc["reach"], F.length(word))
        covered = acc["covered"] + (remaining > 0).cast("int")
        return F.struct(covered.alias("covered"), (remaining - 1).alias("reach"))

    initial = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reach"))
    return F.aggregate(longest_matches, initial, update_coverage)["covered"]


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a trie-based regex that matches the longest word. ``words`` must be sorted."""
    branches = [
        letter + _build_trie_pattern([word[1:] for word in group])
        for letter, group in groupby(filter(None, words), key=itemgetter(0))
    ]
    if "" in words:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"

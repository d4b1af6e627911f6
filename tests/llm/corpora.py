"""Small test corpora built from synthetic words and languages."""

import random

from riskloom.runtime import checkpoint_to_shared_folder, create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "ea", "st", "wh", "ly", "an"],
    "bb": ["eau", "é", "oi", "que", "ç", "ment", "ai", "le", "an"],
    "cc": ["sch", "ü", "keit", "ge", "ß", "ung", "ei", "ver", "er"],
    "dd": ["жи", "ов", "на", "ст", "щу", "ры", "ко"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "\0" * 130,
    "a" * 700,
    "ab " * 300,
    "İSTANBUL ΟΔΥΣΣΕΥΣ'S é   \x1c\x85 😀😀 漢字かな。次の文！",
    "it's we'll <|endoftext|>  two  spaces \n\n end  ",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "key",
        "row",
        "part",
        "block",
        "words",
        "pieces",
        "piece",
        "features",
        "count",
        "hash",
    ),
    *(
        "text_key",
        "rejected",
        "stays",
        "kept",
        "score",
        "unit",
        "value",
        "_salt",
        "a.b",
        "Gap",
    ),
]


def generate_text(seed, num_words, lang="aa"):
    """Generate a text of ``num_words`` words in sentences of varying length."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(parts).rstrip(" ,.\n") + "."


def replace_random_words(text, seed, num_edits):
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts, lang="aa"):
    """Create a documents DataFrame from an id-to-text dict or a list of (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, lang, "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return checkpoint_to_shared_folder(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.collect()
    values_by_id = {row.doc_id: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def get_physical_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

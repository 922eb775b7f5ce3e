"""Synthetic documents and shared helpers for tests."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from clickspark.sources.literals import literal_table
from clickspark.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    """row doc node cell first kept count lines removed cuts bytes place queue part draw
    level0 probability votes n_words _slot _bits a.b""".split()
)

_SYLLABLES = [
    onset + rime
    for onset in "bdfgklmnprstvz"
    for rime in ("a", "e", "i", "o", "ü", "an")
]
_COMMON_WORDS = "the of and to in is that with".split()


def make_sentence(rng, n_words=None):
    words = [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words or rng.randint(4, 18))
    ]
    return " ".join(words).capitalize() + "."


def make_prose(seed, n_sentences=12, per_line=3):
    rng = random.Random(seed)
    sentences = [make_sentence(rng) for _ in range(n_sentences)]
    lines = (
        sentences[start : start + per_line] for start in range(0, n_sentences, per_line)
    )
    return "\n".join(map(" ".join, lines))


def add_typos(text, seed, n_edits):
    """Prepend a random letter to `n_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice("hjqwxy") + words[index]
    return " ".join(words)


def edge_case_texts(first_id):
    """Return `(doc_id, text)` rows with nulls, blanks, a very long text and duplicate IDs and rows."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "Two words",
        "two  WORDS",
        "É\0   😀\n\n",
        "...",
    ]
    rows = list(enumerate([*texts, make_prose("very long", 4000, 2000)], first_id))
    dup_id = first_id + len(rows)
    rows += [
        (dup_id, make_prose("one")),
        (dup_id, make_prose("other")),
        (dup_id + 1, make_prose("twice")),
    ]
    return [
        *rows,
        rows[-1],
        (None, make_prose("one")),
        (None, make_prose("no id")),
        (None, None),
    ]


def documents(spark, rows, n_files=3):
    """Materialize a documents table from `(doc_id, text)` pairs, with some null languages and sources."""
    full_rows = [
        (
            doc_id,
            text,
            ["en", "en", "de", None][n % 4],
            ["a", "a", "b", "c", None][n % 5],
            -1,
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
    return materialize(
        literal_table(spark, full_rows, DOCUMENTS_SCHEMA).repartition(n_files)
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def rank(doc_id):
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def components(n_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    node_components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if node_components[left] is not node_components[right]:
            merged = node_components[left] | node_components[right]
            for node in merged:
                node_components[node] = merged
    return node_components

"""Test span deduplication on explicit cases and against a reference that compares words, not hashes."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pyarrow as pa

from clickspark.llm.sentence_spans import SpanRule, drop_repeated_spans
from clickspark.llm.words import Words
from tests.helpers import collect_rows
from tests.llm.made_up import (
    documents,
    edge_case_texts,
    make_prose,
    rank,
    make_sentence,
)


def test_removes_later_duplicate_spans_and_keeps_isolated_duplicate_sentences(spark):
    cases = {
        "A é. B b! (C c?) D d.": "A é. B b! (C c?) D d.",
        "Ö x. a  É. B b! Y y.": "Ö x. a  É. B b! Y y.",
        "Ö z. a  é.\nB B! (C c?) Y z.": "Ö z. Y z.",
        "D d. Q q. (C c?) D d.\nNext line": "D d. Q q. \nNext line",
        "One. Two. Three. One. Two.": "One. Two. Three. ",
        "A é. B b!": "",
    }
    deduplicated_df = drop_repeated_spans(
        documents(spark, enumerate(cases)), SpanRule(2, 1, 99)
    )
    assert collect_rows(
        deduplicated_df, "text", "n_chars", "n_removed_chars", order=["doc_id"]
    ) == [
        (after, len(after), len(before) - len(after)) for before, after in cases.items()
    ]


def split_into_chunks(words, rule):
    if len(words) <= rule.run_on_words:
        return [words] if words else []
    hashes = Words(pa.array([b" ".join(words).lower()])).hashes().tolist()
    boundaries = {0, len(words)}
    for start in range(len(words) - rule.piece_words + 1):
        window = hashes[start : start + rule.piece_words]
        boundaries.update(
            pos
            for pos, word_hash in enumerate(window, start)
            if word_hash == min(window)
        )
    return [words[start:end] for start, end in itertools.pairwise(sorted(boundaries))]


def get_sentence_spans(sentences, rule):
    def count_words(start, end):
        return sum(map(len, sentences[start:end]))

    n, spans = len(sentences), set()
    for pos in range(n + 1):
        forward_spans = ((pos, end) for end in range(pos + rule.sentences, n + 1))
        backward_spans = ((start, pos) for start in range(pos - rule.sentences, -1, -1))
        for candidates in (forward_spans, backward_spans):
            spans.add(
                next(
                    (
                        span
                        for span in candidates
                        if count_words(*span) >= rule.min_words
                    ),
                    None,
                )
            )
        shorter_spans = (
            (pos, end) for end in range(pos + 1, min(pos + rule.sentences, n + 1))
        )
        spans.update(
            span for span in shorter_spans if count_words(*span) >= rule.long_words
        )
    return sorted(spans - {None})


def deduplicate_spans_brute_force(rows, rule):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        parts = re.split(rb"\n|(?<=[.!?])\s", (text or "").encode())
        sentences = [
            chunk for part in parts for chunk in split_into_chunks(part.split(), rule)
        ]
        removed = set()
        for start, end in get_sentence_spans(sentences, rule):
            span = tuple(
                word.lower() for sentence in sentences[start:end] for word in sentence
            )
            if span in seen:
                removed.update(range(start, end))
            seen.add(span)
        retained_words = (
            word
            for n, sentence in enumerate(sentences)
            if n not in removed
            for word in sentence
        )
        results[doc_id, text] = doc_id, tuple(retained_words)
    return Counter(results[row] for row in rows)


def test_span_deduplication_matches_brute_force_and_preserves_clean_documents(spark):
    passages = [make_prose("passage", 7, 7), make_sentence(random.Random(0), 55)]
    overlapping_docs = [
        (n, f"{make_prose(n)}\n{passages[n % 2]} {make_prose(500 + n, 2)}")
        for n in range(1, 31)
    ]
    clean_docs = [
        (n, f"Home. About us. Contact.\n{make_prose(n)}") for n in range(100, 130)
    ]
    rows = [
        *overlapping_docs,
        *clean_docs,
        (200, "Again and again. " * 50),
        *edge_case_texts(1000),
    ]

    results = drop_repeated_spans(documents(spark, rows)).collect()

    actual = Counter(
        (row.doc_id, tuple((row.text or "").encode().split())) for row in results
    )
    assert actual == deduplicate_spans_brute_force(rows, SpanRule())
    assert {row.doc_id for row in results if row.n_removed_chars} == {
        *range(3, 31),
        200,
        None,
    }
    assert all(
        (row.doc_id, row.text) in rows for row in results if not row.n_removed_chars
    )


def test_detects_duplicate_passages_in_unpunctuated_text(spark):
    def make_unpunctuated(seed, n_words):
        return make_sentence(random.Random(seed), n_words)[:-1]

    passages = [make_unpunctuated(f"passage {n}", 49) for n in range(40)]
    rows = [
        (
            n,
            f"{make_unpunctuated(n, 1 + n)} {passages[n % 40]} {make_unpunctuated(500 + n, 30)}",
        )
        for n in range(80)
    ]
    rows += [
        (100, "la " * 5000 + "end"),
        (101, "Sing " + "la " * 60),
        (102, "tra la " * 200),
    ]
    rows += [
        (103, "ho " * 20),
        (104, "ho " * 45),
        (105, "ho " * 45),
        (106, make_unpunctuated(106, 900)),
    ]

    results = drop_repeated_spans(documents(spark, rows, n_files=1)).collect()

    actual = Counter((row.doc_id, tuple(row.text.encode().split())) for row in results)
    assert actual == deduplicate_spans_brute_force(rows, SpanRule())
    modified_ids = {row.doc_id for row in results if row.n_removed_chars}
    assert modified_ids == {*range(40, 80), 100, 101, 102, 104, 105}

"""Test text metrics against plain Python, and the label model against known and held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from clickspark.llm import jobs
from clickspark.llm.quality import LabelModel, drop_low_quality, score_quality
from tests.llm.made_up import documents, edge_case_texts, make_prose

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

CLEAN_DOCS = [(n, make_prose(n)) for n in range(60)]
# Synthetic low-quality patterns: all caps, symbols, menu separators and repeated words.
WORD_CORRUPTIONS = [
    lambda word: word.upper() + "!!",
    lambda word: word + "###",
    lambda word: word * 2 + " |",
    lambda word: " ".join([word] * 9),
]
LOW_QUALITY_DOCS = [
    (100 + n, " ".join(map(WORD_CORRUPTIONS[n % 4], make_prose(-n).split())))
    for n in range(12)
]
SINGLE_VIOLATION_DOC = (200, make_prose("odd") + "\nRead more." * 4)


def compute_expected_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *counts,
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_and_only_low_quality_documents_are_dropped(spark):
    edge_cases = enumerate(
        ["a b c\n \n \na b c\na b c \na b", "c a b c", "a a a a", "x" * 99], 300
    )
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        SINGLE_VIOLATION_DOC,
        *edge_cases,
        *edge_case_texts(1000),
    ]
    docs_df = documents(spark, rows, n_files=1)

    scored_rows = score_quality(docs_df).collect()

    expected_metrics = Counter(compute_expected_metrics(*row) for row in rows)
    assert (
        Counter(tuple(row[name] for name in COLUMNS) for row in scored_rows)
        == expected_metrics
    )
    expected_docs = Counter(
        row
        for row in rows
        if row not in LOW_QUALITY_DOCS and not compute_expected_metrics(*row)[-1]
    )
    retained_ids = Counter(row.doc_id for row in scored_rows if row.kept)
    assert retained_ids == Counter(doc_id for doc_id, _ in expected_docs.elements())
    assert (
        Counter((row.doc_id, row.text) for row in drop_low_quality(docs_df).collect())
        == expected_docs
    )
    assert [row.votes.repeated_lines for row in scored_rows if row.doc_id == 200] == [
        -1
    ]


def test_clean_corpus_is_fully_retained(spark):
    assert (
        drop_low_quality(documents(spark, [*CLEAN_DOCS, SINGLE_VIOLATION_DOC])).count()
        == len(CLEAN_DOCS) + 1
    )


def test_accuracies_are_recovered_without_labels():
    rng, n = np.random.default_rng(0), 200_000
    accuracy_on_good, accuracy_on_bad = np.array(
        [[0.95, 0.9, 0.7, 0.99, 0.5], [0.9, 0.6, 0.8, 0.4, 0.5]]
    )
    is_good = rng.random((n, 1)) < 0.8
    is_correct = rng.random((n, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((n, 5)) < 0.8)

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.good_share == pytest.approx(0.8, abs=0.01)
    np.testing.assert_allclose(model.accuracy_on_good, accuracy_on_good, atol=0.015)
    np.testing.assert_allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.015)


def test_predictions_agree_with_held_out_labels(spark, small_dir):
    labels_df = jobs.read_table(spark, small_dir, "labels")
    joined_df = (
        jobs.quality_verdicts(spark, small_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.kept == row.quality for row in joined_df.collect()]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97

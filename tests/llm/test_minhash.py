"""Test near-duplicate document detection against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickspark.llm.minhash import (
    MinMaxHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.helpers import side_by_side
from tests.llm.made_up import (
    components,
    documents,
    add_typos,
    edge_case_texts,
    make_prose,
    rank,
)


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def make_corpus():
    typo_variants = [
        add_typos(make_prose("crowd"), seed, seed % 5) for seed in range(90)
    ]
    shared_passage = [
        f"{make_prose('passage', 14)} {make_prose(seed, 3)}" for seed in range(40)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(8),
            lambda text, seed: add_typos(text, seed, 1),
            initial=make_prose("c"),
        )
    )
    # One pair shares 17 of 20 shingles (exactly the threshold), the other 16 of 19 (just below it).
    boundary_cases = [
        make_numbered_words(*bounds)
        for bounds in [(0, 24), (0, 21), (100, 123), (100, 120)]
    ]
    texts = [
        *typo_variants,
        *shared_passage,
        *edit_chain,
        *boundary_cases,
        make_prose("crowd").upper(),
    ]
    return [(500 - 3 * n, text) for n, text in enumerate(texts)] + edge_case_texts(1000)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def deduplicate_brute_force(rows, threshold_pct):
    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= threshold_pct * (len(a) + len(b) - n_shared)
    ]
    canonical_ids = [
        min((rows[n][0] for n in cluster), key=rank)
        for cluster in components(len(rows), edges)
    ]
    return [
        (doc_id, len(shingle_set), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingle_set, canonical_id in zip(
            rows, shingle_sets, canonical_ids
        )
    ]


@pytest.fixture(scope="module")
def found(spark):
    docs_df = documents(spark, make_corpus())
    runs = {
        "whole cells": lambda: near_duplicate_classes(docs_df, MinMaxHash(0.85)),
        "tiny blocks": lambda: near_duplicate_classes(
            docs_df, MinMaxHash(0.85, block_rows=4)
        ),
        "dropped": lambda: drop_near_duplicates(docs_df).select("doc_id", "text"),
    }
    with side_by_side(
        lambda name: Counter(map(tuple, runs[name]().collect())), runs
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("run", ["whole cells", "tiny blocks"])
def test_clusters_match_brute_force(found, run):
    expected = deduplicate_brute_force(make_corpus(), 85)
    assert 30 < sum(not is_canonical for *_, is_canonical in expected) < 90
    assert found(run) == Counter(expected)


def test_keeps_one_row_per_cluster(found):
    assignments = zip(make_corpus(), deduplicate_brute_force(make_corpus(), 80))
    assert found("dropped") == Counter(
        {row for row, (*_, is_canonical) in assignments if is_canonical}
    )


def test_min_max_hash_estimate_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHash(shingle_words=1)
    estimates = []
    for start in range(0, 20_000, 10):
        texts = [
            make_numbered_words(start, start + 3),
            make_numbered_words(start + 1, start + 4),
        ]
        left_sig, right_sig = hasher.signatures(
            hasher.shingle_sets(pa.array(texts, pa.binary()))
        )
        estimates.append((left_sig == right_sig).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.003)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / len(left_sig)

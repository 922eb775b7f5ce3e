"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from clickspark.llm.cross_polytope import CrossPolytopeTables, hadamard
from clickspark.llm.embeddings import CosineSearch, near_duplicate_vectors
from clickspark.sources.literals import literal_table
from tests.helpers import side_by_side
from tests.llm.made_up import components, rank, with_conflicting_columns


def make_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 24))
    large_cluster = (
        centroids[0]
        + rng.normal(size=(120, 24)) * np.linspace(0.02, 0.35, 120)[:, None]
    )
    small_clusters = centroids[1:].repeat(5, axis=0) + rng.normal(size=(55, 24)) * 0.22
    valid = [
        *large_cluster,
        *small_clusters,
        *rng.normal(size=(100, 24)),
        *large_cluster[:3],
        large_cluster[4] * 1e200,
    ]
    rows = [(900 - 2 * n, vector.tolist()) for n, vector in enumerate(valid)]
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    mixed_dimensions = [
        [1.0, 2.0],
        [1.0, 2.1],
        [1.0, 2.0, 0.0],
        [1.0] * 3000,
        [2.0] * 3000,
    ]
    rows += enumerate(invalid + mixed_dimensions, 1000)
    return [
        *rows,
        rows[200],
        (None, rows[201][1]),
        (rows[202][0], [-5.0]),
        (None, None),
    ]


def brute_force_clusters(rows):
    def normalise(vector):
        values = np.array(vector or [0], float)
        if np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            return values / np.linalg.norm(values)
        return np.zeros(0)

    unit_vectors = [normalise(vector) for _, vector in rows]
    edges = [
        (i, j)
        for i, a in enumerate(unit_vectors)
        for j, b in enumerate(unit_vectors)
        if i != j and len(a) == len(b) and a @ b >= 0.95
    ]
    degrees = Counter(i for i, _ in edges)
    canonical_ids = [
        min((rows[n][0] for n in cluster), key=rank)
        for cluster in components(len(rows), edges)
    ]
    return Counter(
        (vec_id, degrees[n], canonical_ids[n], vec_id == canonical_ids[n])
        for n, (vec_id, _) in enumerate(rows)
    )


SEARCH_CASES = {
    "whole cells": (make_vectors(), CosineSearch()),
    "tiny blocks and crowds": (make_vectors(), CosineSearch(block_rows=8)),
    "empty": ([], CosineSearch()),
}


@pytest.fixture(scope="module")
def found(spark):
    def run_case(name):
        rows, search = SEARCH_CASES[name]
        vectors_df = literal_table(
            spark, rows, "vec_id bigint, embedding array<double>"
        )
        result_df = near_duplicate_vectors(with_conflicting_columns(vectors_df), search)
        return Counter(map(tuple, result_df.collect()))

    with side_by_side(run_case, SEARCH_CASES) as get_result:
        yield get_result


@pytest.mark.parametrize("name", SEARCH_CASES)
def test_edge_counts_and_clusters_match_brute_force(found, name):
    assert found(name) == brute_force_clusters(SEARCH_CASES[name][0])


def test_fast_transform_matches_hadamard_matrix():
    matrix = [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    assert hadamard(np.eye(16)).tolist() == matrix


@pytest.mark.parametrize("n_vectors", [10**4, 10**8])
def test_recall_at_threshold_holds_across_corpus_sizes(n_vectors):
    tables = CrossPolytopeTables.sized_for(
        n_vectors, 64, 0.95, 0.01, n_probes=4, seed=0
    )
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).normal(size=(1500, 64, 2))
    ).Q.T
    left_buckets = tables.buckets(base.T)
    right_buckets = tables.buckets(
        (0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal).T
    )

    collisions = (left_buckets == right_buckets[..., :1]) | (
        right_buckets == left_buckets[..., :1]
    )
    assert collisions.any(axis=(1, 2)).mean() > 0.98
    assert collisions[..., 0].any(axis=1).mean() < 0.9
    assert (left_buckets[1:] == left_buckets[:-1]).mean() < 1e-4

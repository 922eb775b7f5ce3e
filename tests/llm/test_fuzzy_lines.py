"""Test fuzzy line deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import functools
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickspark.llm import fuzzy_lines
from clickspark.llm.arrays import mix64
from clickspark.llm.edit_distance import edit_distance, within_edits
from clickspark.llm.fuzzy_lines import (
    GRAM_BYTES,
    LineMatching,
    drop_repeated_lines,
    keep_new_lines,
    normalise_lines,
    compute_simhashes,
)
from clickspark.llm.line_keys import (
    SKETCH_GRAM,
    line_keys,
    may_be_similar,
    compute_sketches,
)
from clickspark.sources import scratch
from tests.helpers import collect_rows, side_by_side
from tests.llm.made_up import (
    components,
    documents,
    add_typos,
    edge_case_texts,
    make_prose,
    rank,
)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abé", max_size=5), st.text("abé", max_size=5)), max_size=4
    )
)
def test_edit_distance_matches_reference(differences):
    left, right = (
        " shared by both sides ".join(pair[n] for pair in differences) for n in (0, 1)
    )
    expected = reference_edit_distance(left, right)
    assert edit_distance(left, right) == expected
    assert within_edits(left, right, expected) and not within_edits(
        left, right, expected - 1
    )


def test_very_long_lines_are_compared_in_linear_time():
    left, right = (
        " ".join(random.Random(n).choices(make_prose(0).split(), k=100_000))
        for n in (1, 2)
    )
    assert within_edits(left, add_typos(left, 0, 2000)[500:], 2500)
    assert not within_edits(left, right, len(left) // 7)


def test_simhash_is_bitwise_majority_of_distinct_ngram_hashes():
    lines = [
        b"a",
        b"ab ab ab ab ab ab",
        *normalise_lines([make_prose(0, 40, 20).encode()]),
    ]
    for line, simhash in zip(lines, compute_simhashes(lines)):
        padded = line.center(len(line) + 2 * GRAM_BYTES - 2, b"\0")
        ngrams = {
            padded[start : start + GRAM_BYTES]
            for start in range(len(padded) - GRAM_BYTES + 1)
        }
        hashes = mix64(
            np.array([int.from_bytes(ngram, "little") for ngram in ngrams], np.uint64)
        )
        majority_bits = [
            2 * (hashes >> bit & 1).sum() > len(ngrams) for bit in range(64)
        ]
        actual_bits = (
            np.unpackbits(np.array([simhash]).view(np.uint8)).reshape(8, 8).T.ravel()
        )
        assert actual_bits.tolist() == majority_bits


@pytest.mark.parametrize("n_lines", [0, 10**7, 10**9, 10**12])
def test_close_simhashes_share_a_bucket_across_corpus_sizes(n_lines):
    config, rng = LineMatching(), random.Random(0)
    masks = [
        mask | block for mask, blocks in config.tables(n_lines) for block in blocks
    ]
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), config.max_bits))
        assert any(flipped_bits & mask == 0 for mask in masks)


def make_similar_line_pair(seed, n_chars):
    """Return a synthetic line and a copy with a substring overwritten up to the similarity limit."""
    line = (
        normalise_lines([make_prose(f"line {seed}", 40, 40).encode()])[0]
        .decode()[:n_chars]
        .strip()
    )
    n_edits = len(line) * 15 // 100
    start = random.Random(seed).randint(0, len(line) - n_edits)
    return line, line[:start] + "x" * n_edits + line[start + n_edits :]


def test_similar_lines_share_a_key_and_pass_prefilters_at_every_length():
    for n_chars in range(8, 800):
        line, variant = make_similar_line_pair(n_chars, n_chars)
        for pair in ([line, variant], [line, variant.replace("x", "")]):
            left, right = line_keys(pair, 0.85).to_pylist()
            assert set(left) & set(right) and may_be_similar(pair, 0.85)[1, 0]
            left, right = compute_sketches(pair).view(np.uint64)
            assert np.bitwise_count(left & ~right).sum() <= SKETCH_GRAM * variant.count(
                "x"
            )


def make_corpus():
    boilerplate = make_prose("notice", 5, 5)
    variants = (add_typos(boilerplate, n, n % 4) for n in range(70))
    texts = [
        f"{make_prose(n, 2)}\n{variant}\n\n{make_prose(99 + n, 1)}"
        for n, variant in enumerate(variants)
    ]
    # Reordering the same n-grams gives similar SimHashes but a large edit distance.
    halves = make_prose("left", 12, 12), make_prose("right", 12, 12)
    texts += [
        " ".join(halves),
        " ".join(halves[::-1]),
        "Posted 2019-03-01!\n---\n---\nEnd",
    ]
    texts += ["  posted 2024/12/31\r\n---", "end\nend"]
    texts += [line for n in range(40) for line in make_similar_line_pair(n, 8 + 3 * n)]
    return list(enumerate(texts)) + edge_case_texts(1000)


@functools.cache
def similar_pairs(lines, min_similarity):
    are_similar = LineMatching(min_similarity).are_similar
    pairs = itertools.combinations(enumerate(line.decode() for line in lines), 2)
    return [(i, j) for (i, left), (j, right) in pairs if are_similar(left, right)]


def deduplicate_lines_brute_force(rows, config):
    distinct_rows = sorted(set(rows), key=lambda row: rank(row[0]))
    normalised = {
        row: normalise_lines([(row[1] or "").encode()]) for row in distinct_rows
    }
    lines = sorted(
        {line for doc_lines in normalised.values() for line in doc_lines if line}
    )
    simhashes = compute_simhashes(lines).view(np.uint64).tolist()
    simhash_pairs = [
        (i, j)
        for i, j in itertools.combinations(range(len(lines)), 2)
        if (simhashes[i] ^ simhashes[j]).bit_count() <= config.max_bits
    ]
    edges = similar_pairs(tuple(lines), config.min_similarity)
    assert (
        30 < len(set(edges) & set(simhash_pairs)) < len(simhash_pairs)
        and len(set(edges) - set(simhash_pairs)) > 30
    )
    cluster_by_line = dict(zip(lines, map(min, components(len(lines), edges))))
    seen = set()
    results = {}
    for row in distinct_rows:
        retained_lines = []
        for line, normalised_line in zip((row[1] or "").split("\n"), normalised[row]):
            if not normalised_line or cluster_by_line[normalised_line] not in seen:
                retained_lines.append(line)
            seen.add(cluster_by_line.get(normalised_line))
        results[row] = (
            row[0],
            row[1] and "\n".join(retained_lines),
            len(normalised[row]) - len(retained_lines),
        )
    return Counter(results[row] for row in rows)


MATCHING_CONFIGS = {
    "whole": LineMatching(),
    "tiny blocks": LineMatching(bucket_rows=12, block_rows=4),
}


@pytest.fixture(scope="module")
def found(spark):
    docs_df = documents(spark, make_corpus())
    with side_by_side(
        lambda name: drop_repeated_lines(docs_df, MATCHING_CONFIGS[name]).collect(),
        MATCHING_CONFIGS,
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", MATCHING_CONFIGS)
def test_line_deduplication_matches_brute_force(found, name):
    actual = Counter((row.doc_id, row.text, row.n_removed_lines) for row in found(name))
    assert actual == deduplicate_lines_brute_force(
        make_corpus(), MATCHING_CONFIGS[name]
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in found(name)
    )


def test_matching_ignores_case_digit_and_punctuation_differences(found):
    texts = {row.doc_id: row.text for row in found("whole")}
    assert [texts[n] for n in (72, 73, 74)] == [
        "Posted 2019-03-01!\n---\n---\nEnd",
        "---",
        "",
    ]
    assert texts[71] == make_corpus()[71][1]


def test_document_with_many_lines_is_rewritten_in_linear_time(spark):
    rows = [(0, "Seen"), (1, "seen\n"), (2, "SEEN" + "\n-" * 200_000), (3, None)]
    deduplicated_df = keep_new_lines(documents(spark, rows))
    assert collect_rows(deduplicated_df, "doc_id", "n_chars") == [
        (0, 4),
        (2, 399_999),
        (3, None),
    ]


def test_candidate_search_frees_scratch_space_before_text_comparison(
    spark, tmp_path, monkeypatch
):
    docs_df = documents(
        spark, [(0, "A made-up line about a fox"), (1, "A made-up line about a box")]
    )
    link_cells, snapshots = fuzzy_lines.link_cells, []

    def spy_link_cells(members_df, *args, **kwargs):
        cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        success_markers = list(tmp_path.glob("*/*/_SUCCESS"))
        snapshots.append(
            (len(success_markers), members_df.sparkSession.conf.get(cleanup_key))
        )
        return link_cells(members_df, *args, **kwargs)

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(fuzzy_lines, "link_cells", spy_link_cells)
    duplicates_df = fuzzy_lines.repeated_lines(docs_df)

    assert snapshots == [(4, "true")]
    assert duplicates_df.sparkSession is spark
    assert [(row.doc.id, row.removed) for row in duplicates_df.collect()] == [(1, [0])]

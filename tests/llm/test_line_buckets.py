"""Test line grouping by blocking key and the size of the packed keys, using synthetic text."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from clickspark.llm import line_buckets
from clickspark.llm.line_buckets import compute_digests
from clickspark.llm.line_keys import line_keys


def make_random_string(seed, n_chars):
    return "".join(random.Random(seed).choices("abcdefghijklmnop", k=n_chars))


def pack_lines(lines, hot_key_threshold=256):
    batches = [[line.encode()] for line in lines]
    return pa.concat_batches(
        list(line_buckets._iter_key_packs(iter, 0.85, hot_key_threshold, 2, batches))
    )


def group_lines_by_cell(lines, hot_key_threshold=256):
    digest_low_bits = compute_digests([line.encode() for line in lines]) & 0xFFFFFFFF
    index_by_tag = {
        len(lines[n]) << 32 | int(low_bits): n
        for n, low_bits in enumerate(digest_low_bits)
    }
    packs = pack_lines(lines, hot_key_threshold)
    cells = defaultdict(set)
    for partition in np.unique(packs["part"]):
        group = packs.filter(packs["part"].to_numpy() == partition)
        for cell, tag, _ in line_buckets._match_packed_keys(
            0.85, hot_key_threshold, 2, group
        ).T.tolist():
            cells[cell].add(index_by_tag[tag])
    return list(cells.values())


def test_lines_shifted_by_edits_share_a_cell():
    for n_chars in range(14, 900, 3):
        line = make_random_string(n_chars, n_chars)
        n_edits = n_chars * 15 // 100
        shifted = line[n_edits // 2 :] + "x" * (n_edits // 2)
        for variant in (line[n_edits:], line[:-n_edits], shifted):
            assert group_lines_by_cell([line, variant]) == [{0, 1}]


def test_shared_phrase_at_opposite_ends_yields_no_candidates():
    phrase = make_random_string("phrase", 50)
    assert (
        group_lines_by_cell(
            [phrase + make_random_string(1, 200), make_random_string(2, 200) + phrase]
        )
        == []
    )


def test_hot_key_is_split_across_partitions_without_losing_lines(monkeypatch):
    monkeypatch.setattr(line_buckets, "_PACKED_KEYS", 500)
    lines = [
        make_random_string("phrase", 50) * (n < 60 or n % 20 == 0)
        + make_random_string(n, 170)
        for n in range(150)
    ]
    assert len(np.unique(pack_lines(lines, 4)["part"])) > 4
    assert {*range(60), *range(60, 150, 20)} in group_lines_by_cell(lines, 4)


def test_key_packing_limits_shuffle_rows_and_bytes():
    lines = [make_random_string(n, 300) for n in range(500)]
    packs = pack_lines(lines * 3)
    assert len(packs) == 2 and packs.nbytes < 14 * len(line_keys(lines, 0.85).values)

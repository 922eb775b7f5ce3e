"""Test packing and token files against the tokenizer and a reference deficit round-robin."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickspark.llm import jobs, pfor, tokens
from clickspark.llm.packing import RoundRobinSchedule, assemble_windows, pack_pieces
from clickspark.llm.token_files import Shard, read_token_files, write_token_files
from clickspark.llm.tokens import ID_TYPE, Encoder
from clickspark.session import MAX_BROADCAST_ROWS
from clickspark.sources.literals import literal_table
from clickspark.sources.scratch import materialize
from tests.helpers import collect_rows
from tests.llm.made_up import documents, edge_case_texts, make_prose, rank

ROWS = [(70 - 3 * n, make_prose(n, 1 + n % 9)) for n in range(40)] + edge_case_texts(
    1000
)
ROWS += [(2000, "It's <|endoftext|> \0 a\0 é ́ ΟΔΟΣ x\x1cy\xa0z 12'll")]


def tokenizer_path(name=jobs.WORD_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(rows, end_id, name=jobs.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]


def get_token_ids(row):
    return tuple(np.frombuffer(row.ids, ID_TYPE).tolist())


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(1, 99)), min_size=1, max_size=6)
)
def test_schedule_matches_deficit_round_robin(queues):
    totals, weights = (dict(enumerate(values)) for values in zip(*queues))
    schedule = RoundRobinSchedule(totals, weights, window_tokens=16)
    remaining = dict(totals)
    deficits = defaultdict(Fraction)
    for window in itertools.takewhile(
        lambda _: any(remaining.values()), itertools.count(1)
    ):
        capacity = min(16, sum(remaining.values()))
        for queue, _, share in schedule.turns:
            deficits[queue] += share * capacity
            sent = min(int(deficits[queue]), remaining[queue])
            deficits[queue] -= sent
            remaining[queue] -= sent
            capacity -= sent
        assert capacity == 0
        total_sent, _ = schedule.sent_before(
            np.full(len(totals), window), np.array(list(totals))
        )
        assert total_sent.tolist() == [
            totals[queue] - remaining[queue] for queue in totals
        ]


@pytest.mark.parametrize(
    "weights", [None, {"a": 5, "b": 3, "c": 0.01, "absent": 1, None: 2}]
)
def test_packing_fills_windows_with_each_token_exactly_once(spark, configure, weights):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [row for row in ROWS if len(row[1] or "") < 10_000 or weights is None]
    pieces_df = pack_pieces(
        documents(spark, rows), jobs.load_word_encoder(spark, 1), 100, weights
    )
    pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    positions = [100 * piece.sequence_id + piece.offset for piece in pieces]
    assert positions == [
        0,
        *itertools.accumulate(piece.length for piece in pieces[:-1]),
    ]
    assert all(0 < piece.length <= 100 - piece.offset for piece in pieces)
    complete_docs = Counter()
    partial_docs = defaultdict(tuple)
    for piece in pieces:
        assert piece.start == len(partial_docs[piece.source])
        partial_docs[piece.source] += get_token_ids(piece)
        if len(partial_docs[piece.source]) == piece.doc_tokens:
            complete_docs[piece.doc_id, partial_docs.pop(piece.source)] += 1
    assert not partial_docs and complete_docs == Counter(encode_documents(rows, 1))

    windows = sorted(assemble_windows(pieces_df, 100, pad_id=7).collect())
    stream = [token_id for piece in pieces for token_id in get_token_ids(piece)]
    assert [
        token_id for row in windows for token_id in get_token_ids(row)
    ] == stream + [7] * (-len(stream) % 100)
    assert [doc_id for row in windows for doc_id in row.doc_ids] == [
        piece.doc_id for piece in pieces
    ]


def test_windows_match_source_weights_regardless_of_partitioning(spark, configure):
    docs = documents(spark, ROWS[:40])
    encoder = jobs.load_word_encoder(spark, 1)
    weights = {"a": 0.415, "b": 0.333, "c": 0.2, None: 0.052}
    expected = collect_rows(pack_pieces(docs, encoder, 100, weights))

    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(MAX_BROADCAST_ROWS, 0)
    repartitioned_df = pack_pieces(docs, encoder, 100, weights)
    assert collect_rows(repartitioned_df) == expected

    pieces = repartitioned_df.collect()
    for n_windows, source in itertools.product(range(1, 20), weights):
        n_tokens = sum(
            p.length for p in pieces if p.source == source and p.sequence_id < n_windows
        )
        assert abs(n_tokens - 100 * n_windows * weights[source]) < 2


def test_windows_stay_proportional_with_hundreds_of_sources(spark):
    rows = [(n, make_prose(n, 3), f"source {n // 2}") for n in range(600)]
    rows += [
        (600, make_prose(600, 200), "one long document"),
        (601, make_prose(601, 9), None),
    ]
    docs = materialize(
        literal_table(spark, rows, "doc_id long, text string, source string")
    )
    pieces = pack_pieces(docs, jobs.load_word_encoder(spark, 1), 2048).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))

    positions = [2048 * piece.sequence_id + piece.offset for piece in pieces]
    assert positions == [
        0,
        *itertools.accumulate(piece.length for piece in pieces[:-1]),
    ]
    ids = defaultdict(tuple)
    counts = defaultdict(lambda: np.zeros(pieces[-1].sequence_id + 1))
    for piece in pieces:
        ids[piece.doc_id] += get_token_ids(piece)
        counts[piece.source][piece.sequence_id] += piece.length
    assert ids == dict(encode_documents([row[:2] for row in rows], 1))
    counts = np.array(list(counts.values()))
    expected_counts = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    assert abs((counts - expected_counts).cumsum(axis=1)).max() < 5
    assert abs(counts - expected_counts).max() < 4


@settings(deadline=None)
@given(
    st.integers(0, 32),
    st.integers(1, 600),
    st.sampled_from([1, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_any_slice(width, size, percentile, data):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 1 << width, size) + rng.integers(0, 2**32 - 2**width + 1)
    values[rng.random(size) < 0.05] = 2**32 - 1
    start = data.draw(st.integers(0, size - 1))
    stop = data.draw(st.integers(start + 1, size))

    blocks, index = pfor.encode(values.astype(np.uint32), percentile)

    decoded = pfor.decode(np.frombuffer(blocks, np.uint8), index, start, stop)
    assert decoded.tolist() == values[start:stop].tolist()


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = np.array([70_000, 70_001] * 64, np.uint32)
    values[3] += 1000
    blocks, index = pfor.encode(np.append(values, [9]).astype(np.uint32))
    header = (70_000).to_bytes(4, "little") + bytes([1, 1, 2])
    patch = bytes([3, 500 % 256, 1])
    assert blocks == header + b"\xaa" * 16 + patch + bytes([9, 0, 0, 0, 0, 0, 0])
    assert index.tolist() == [0, 26]


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.WORD_TOKENIZER, 1), ("byte_bpe_50k.json", 0)]
)
def test_token_files_round_trip_documents_in_order(
    spark, tmp_path, configure, name, by_word
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    token_dir = tmp_path / "tokens"
    encoder = Encoder(spark, tokenizer_path(name), 70_000, by_word)
    write_token_files(documents(spark, ROWS), encoder, str(token_dir), shard_tokens=500)

    rows = read_token_files(spark, str(token_dir)).orderBy("start").collect()

    expected = encode_documents(ROWS, 70_000, name)
    assert Counter((row.doc_id, get_token_ids(row)) for row in rows) == Counter(
        expected
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in ROWS), key=rank
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    first_shard, *other_shards = (
        file.read_bytes() for file in sorted(token_dir.glob("part-*"))
    )
    assert len(other_shards) > 8 and tuple(
        Shard(first_shard).ids(1, 2)
    ) == get_token_ids(rows[1])
    # Flip one bit to simulate corruption.
    with pytest.raises(ValueError, match="damaged"):
        Shard(first_shard[:99] + bytes([first_shard[99] ^ 1]) + first_shard[100:])


def test_word_encoding_matches_tokenizer_under_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x180)),
        *"  \n.,aJsß" * 40,
        *"\u030c\u0958Σ\u2003'" * 9,
    ]
    fragments.append("<|endoftext|>")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    batches = pa.table({"text": texts}).to_batches(100)

    actual = [ids for _, ids, _ in jobs.load_word_encoder(spark, 1).encode(batches)]

    expected = [ids for _, ids in encode_documents(enumerate(texts), 1)]
    assert np.concatenate(actual).tolist() == np.concatenate(expected).tolist()


def test_word_encoding_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="independently"):
        Encoder(spark, tokenizer_path("byte_bpe_50k.json"), 0, by_word=True)


def test_token_file_index_matches_sample_corpus(spark, small_dir):
    expected, start = [], 0
    for doc_id, ids in encode_documents(
        collect_rows(jobs.read_table(spark, small_dir), "doc_id", "text"), 2
    ):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, ID_TYPE).tobytes()))
        )
        start += len(ids)
    assert collect_rows(jobs.token_file_index(spark, small_dir)) == expected

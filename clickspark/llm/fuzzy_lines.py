"""Exact and fuzzy line-level deduplication across a corpus.

A line is normalised by lower-casing it, replacing every digit with 0, and collapsing each run of
ASCII punctuation and whitespace into one space. Two lines match if their edit similarity
(1 - edit distance / longer length) is at least `min_similarity`. Only the first occurrence in each
connected component is kept, ordered by document and then by line number.

Two lines are a candidate pair if their 64-bit SimHashes (Charikar, 2002), computed over distinct
byte n-grams, are within Hamming distance `max_bits`, or if they share a blocking key from
`line_keys`. Both methods miss a similar pair only if its edits are so dense that no long substring
is left intact.

Close SimHashes are found by the pigeonhole principle (Manku, Jain and Das Sarma, 2007): when split
into `max_bits + m + 1` blocks, they agree on at least m + 1 whole blocks. Lines are shuffled into
buckets by every combination of m blocks, and a task sorts its bucket by one more block. m grows
with the corpus to keep buckets small and does not affect which lines match.

- Null and empty texts are returned unchanged. Lines without a letter or digit are always kept.
- If all lines of a document are removed, its text becomes empty.
- Texts and lines are never truncated for hashing or comparison. Very long lines are processed in
  chunks.
- Null ids sort last, and a hash of the text breaks ties between ids.
- Rows with the same id and text count as one document and get the same result.
- Empty input gives empty output. Other columns pass through, except that `n_chars` is updated to
  match the text and `n_removed_lines` is overwritten.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from clickspark.llm.arrays import (
    split_batches,
    iter_runs,
    mix64,
    sorted_distinct,
    is_run_start,
)
from clickspark.llm.cells import link_cells, map_groups, text_load
from clickspark.llm.components import (
    deduplicate_content,
    assign_duplicate_classes,
    find_component_roots,
)
from clickspark.llm.documents import (
    attach,
    sql_let,
    column_ddl,
    fetch_rows_by_key,
    select_keyed_rows,
    select_keyed_texts,
    split_by_bloom_filter,
    with_text,
)
from clickspark.llm.edit_distance import pairs_within_edits, within_edits
from clickspark.llm.line_buckets import TAG_EXPR, compute_digests, find_key_cells
from clickspark.llm.line_keys import (
    SKETCH_GRAM,
    SKETCH_WORDS,
    max_edit_distances,
    may_be_similar,
    compute_sketches,
)
from clickspark.llm.words import sliding_uint64_view
from clickspark.session import bind_to_session, session_with_conf
from clickspark.sources.scratch import MaterializeFn, materialize, scratch_tables

GRAM_BYTES = 4

# The bucket key uses enough blocks to keep the average bucket within this many lines.
_TYPICAL_BUCKET_ROWS = 1 << 16
# Number of low bits in a bucket key that hold the hash table index.
_TABLE_BITS = 20
_NEIGHBOUR_BATCH_SIZE = 24
_HASH_BATCH_BYTES = 1 << 16
_KEY_BATCH_BYTES = 1 << 17
# Maximum cell size, in blocks of rows, for prefiltering its lines by sketch.
_SCREENED_BLOCKS = 32
# Longer lines saturate their sketch, so it would filter out almost nothing.
_SKETCHED_CHARS = 160
# Estimated keys per line: a base count, plus one for every `_CHARS_PER_KEY` characters.
_KEYS_PER_LINE, _CHARS_PER_KEY = 20, 20
# Lines per edit distance batch, and candidates checked per line in each successive round.
_ALIGNED_LINES, _TRIES = 16_384, (1, 4, math.inf)
_SKETCH_COLUMNS = [f"sketch{word}" for word in range(SKETCH_WORDS)]
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
# Every step is materialized, so shuffle files can be deleted without waiting for driver GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _normalise_byte(byte: int) -> int:
    if byte >= 0x80 or chr(byte).isalpha() or chr(byte) == "\n":
        return byte
    return ord("0" if chr(byte).isdigit() else " ")


_NORMALISATION_TABLE = bytes(map(_normalise_byte, range(256)))


@dataclass(frozen=True)
class LineMatching:
    """Configuration for fuzzy line matching.

    `max_bits` only generates candidate pairs and never rejects one. A larger value needs more hash
    tables. `bucket_rows` and `block_rows` cap the number of SimHashes and texts, respectively, that
    a task compares at once. They do not limit which pairs are compared.
    """

    min_similarity: float = 0.85
    max_bits: int = 6
    bucket_rows: int = 1 << 20
    block_rows: int = 256

    def tables(self, n_lines: int) -> list[tuple[int, list[int]]]:
        """Return each hash table's bucket bit mask and the masks of the blocks that follow it.

        Two SimHashes within `max_bits` are equal under some table's mask and one of its blocks.
        """
        key_bits, n_key_blocks = math.log2(max(1, n_lines / _TYPICAL_BUCKET_ROWS)), 1
        while (
            64 * n_key_blocks / (n_blocks := self.max_bits + n_key_blocks + 1)
            < key_bits
        ):
            n_key_blocks += 1
        blocks = [
            sum(1 << bit for bit in range(first, 64, n_blocks))
            for first in range(n_blocks)
        ]
        blocks = np.array(blocks, np.uint64).view(np.int64).tolist()
        return [
            (sum(key_blocks), blocks[blocks.index(key_blocks[-1]) + 1 :])
            for key_blocks in itertools.combinations(blocks[:-1], n_key_blocks)
        ]

    def are_similar(self, left: str, right: str) -> bool:
        """Return whether two normalised lines have edit similarity of at least `min_similarity`."""
        max_edits = round((1 - self.min_similarity) * max(len(left), len(right)), 6)
        return within_edits(left, right, int(max_edits))


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Remove duplicate lines from each text and add `n_removed_lines`, keeping all rows."""
    n_removed = expr("bigint(coalesce(array_size(removed), 0))")
    return with_text(_deduplicate_lines(docs, matching), n_removed_lines=n_removed)


def keep_new_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Deduplicate like `drop_repeated_lines`, but omit the count and drop rows it leaves blank."""
    return with_text(
        _deduplicate_lines(docs, matching).filter(
            r"removed IS NULL OR text RLIKE '\\S'"
        )
    )


def repeated_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Return each `doc` that has duplicate lines, with their zero-based indices in `removed`."""
    spark = session_with_conf(docs.sparkSession, _SHUFFLE_CLEANUP_CONF)
    texts = bind_to_session(spark, select_keyed_texts(docs))
    content_cols = ["digest", "simhash"]
    schema = (
        f"{column_ddl(texts, 'doc')}, line int, simhash long, digest long, length long"
    )
    schema += "".join(f", {column} long" for column in _SKETCH_COLUMNS)
    with scratch_tables(spark) as store:
        line_hashes = store(texts.mapInArrow(_hash_lines, schema))
        lines = line_hashes.selectExpr(*content_cols, "(doc, line) AS place")
        line_texts = texts.selectExpr(
            "doc", r"posexplode(split(string(text), '\n')) AS (line, text)"
        )
        line_texts = line_texts.selectExpr(
            "(doc, line) AS place", "binary(text) AS text"
        )
        # Blocking keys need the largest shuffle, so run it first, while disk usage is low. The
        # candidate search's scratch tables are dropped before texts are shuffled for comparison.
        with scratch_tables(spark) as store_temp:
            key_cells = _find_shared_key_cells(texts, line_hashes, matching, store_temp)
            nodes = store(deduplicate_content(lines, content_cols, "place"))
            members = split_by_bloom_filter(nodes, key_cells, "digest")[0].join(
                key_cells, "digest"
            )
            members = members.unionByName(
                _find_candidate_cells(nodes, matching, store_temp)
            )
            members = store(members.select("cell", "node"))
            candidates = split_by_bloom_filter(nodes, members, "node")[0].selectExpr(
                "first AS place", "node"
            )
            candidates = store_temp(
                candidates.join(members.select("node").distinct(), "node")
            )
            node_texts = fetch_rows_by_key(line_texts, candidates, "place")
            node_texts = store(
                node_texts.select("node", "text", text_load(matching.block_rows))
            )
        link_fn = partial(_link_similar_lines, matching)
        components = link_cells(
            members, node_texts, link_fn, store, joint_rows=_ALIGNED_LINES
        )

        classes = store(assign_duplicate_classes(nodes, components, store))
        duplicates = (
            split_by_bloom_filter(lines, classes, "digest")[0]
            .join(classes, content_cols)
            .filter("place <> first")
        )
        removed = collect_set("place.line").alias("removed")
        return bind_to_session(
            docs.sparkSession, materialize(duplicates.groupBy("place.doc").agg(removed))
        )


def normalise_lines(texts: Iterable[bytes]) -> list[bytes]:
    """Return the normalised lines of all texts, including any that end up empty."""
    lowered = b"\n".join(
        text.decode(errors="replace").lower().encode() for text in texts
    )
    data = np.frombuffer(lowered.translate(_NORMALISATION_TABLE), np.uint8)
    is_space = data == ord(" ")
    collapsed = data[~(is_space & np.roll(is_space, 1))].tobytes()
    return [line.strip() for line in collapsed.split(b"\n")]


def compute_simhashes(lines: list[bytes]) -> np.ndarray:
    """Return each normalised line's SimHash, the bitwise majority of its distinct n-gram hashes."""
    padding = bytes(GRAM_BYTES - 1)
    gram_bits = 8 * GRAM_BYTES
    line_prefixes = np.arange(len(lines) + 1, dtype=np.uint64) << gram_bits
    grams = np.repeat(line_prefixes[:-1], [len(line) + len(padding) for line in lines])
    gram_mask = np.uint64((1 << gram_bits) - 1)
    grams |= sliding_uint64_view(padding + padding.join(lines)) & gram_mask
    grams = sorted_distinct(grams)
    offsets = np.searchsorted(grams, line_prefixes)
    hashes = mix64(grams & gram_mask)
    # Count eight bit positions per addition, one per byte, in chunks too short to overflow a byte.
    chunk_starts = sorted_distinct(
        np.concatenate([offsets[:-1], np.arange(0, len(grams), 255)])
    )
    packed = [
        np.add.reduceat(hashes >> n & _LOWEST_BIT_OF_EACH_BYTE, chunk_starts)
        for n in range(8)
    ]
    counts = np.stack(packed, axis=1).view(np.uint8).astype(np.int32)
    bit_counts = np.add.reduceat(counts, np.searchsorted(chunk_starts, offsets[:-1]))
    return np.packbits(bit_counts > np.diff(offsets)[:, None] // 2).view(np.int64)


def _deduplicate_lines(docs: DataFrame, matching: LineMatching) -> DataFrame:
    rows = attach(select_keyed_rows(docs), repeated_lines(docs, matching), "doc")
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    text_sql = sql_let(
        "lines", r"split(row.text, '\n')", rf"array_join({kept_lines_sql}, '\n')"
    )
    return rows.withColumn("text", expr(f"if(removed IS NULL, row.text, {text_sql})"))


def _iter_normalised_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for batch in split_batches(batches, max_bytes=_KEY_BATCH_BYTES):
        yield normalise_lines(text or b"" for text in batch["text"].to_pylist())


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max_bytes=_HASH_BATCH_BYTES):
        texts = [text or b"" for text in batch["text"].to_pylist()]
        doc_idx = np.repeat(
            np.arange(len(texts)), [text.count(b"\n") + 1 for text in texts]
        )
        lines = normalise_lines(texts)
        non_empty = np.flatnonzero([len(line) for line in lines])
        if lines := [line for line in lines if line]:
            decoded = [line.decode() for line in lines]
            lengths = np.array([len(line) for line in decoded])
            is_long = lengths > _SKETCHED_CHARS
            sketch_words = compute_sketches(
                [line if len(line) <= _SKETCHED_CHARS else "" for line in decoded]
            ).T
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_idx[non_empty]),
                    "line": (
                        non_empty - np.searchsorted(doc_idx, doc_idx[non_empty])
                    ).astype(np.int32),
                    "simhash": compute_simhashes(lines),
                    "digest": compute_digests(lines),
                    "length": lengths,
                    **{
                        name: pa.array(word, mask=is_long)
                        for name, word in zip(_SKETCH_COLUMNS, sketch_words)
                    },
                }
            )


def _find_candidate_cells(
    nodes: DataFrame, matching: LineMatching, store: MaterializeFn
) -> DataFrame:
    """Return the SimHash candidate nodes, with one row per `cell` to search for matches."""
    masks, later_blocks = zip(*matching.tables(nodes.count()))
    buckets_sql = ", ".join(
        f"shiftleft(xxhash64(simhash & {mask}L), {_TABLE_BITS}) | {table_idx}"
        for table_idx, mask in enumerate(masks)
    )
    entries = nodes.selectExpr(f"explode(array({buckets_sql})) AS bucket", "simhash")
    oversized = store(
        entries.groupBy("bucket").count().filter(col("count") > matching.bucket_rows)
    )
    regular_entries = entries.join(oversized, "bucket", "left_anti")
    cluster_fn = partial(_cluster_simhashes, matching.max_bits, later_blocks)
    cells = map_groups(regular_entries, "bucket", cluster_fn, ["cell", "simhash"])
    # A bucket too large for one task is used directly as a cell and split into blocks later.
    cells = store(
        cells.union(entries.join(oversized, "bucket", "left_semi")).distinct()
    )
    return split_by_bloom_filter(nodes, cells, "simhash")[0].join(cells, "simhash")


def _find_shared_key_cells(
    texts: DataFrame,
    line_hashes: DataFrame,
    matching: LineMatching,
    store: MaterializeFn,
) -> DataFrame:
    """Return (`cell`, `digest`) rows for lines that share a blocking key with a possible match."""
    (n_keys,) = line_hashes.agg(
        expr(f"sum({_KEYS_PER_LINE} + length div {_CHARS_PER_KEY})")
    ).first()
    key_args = n_keys or 0, matching.min_similarity, matching.block_rows
    tags = store(
        find_key_cells(
            texts.select("text"), _iter_normalised_lines, *key_args, store
        ).distinct()
    )
    lines = line_hashes.selectExpr(
        f"{TAG_EXPR} AS tag", "digest", "length", *_SKETCH_COLUMNS
    )
    members = store(
        split_by_bloom_filter(lines, tags, "tag")[0]
        .distinct()
        .join(tags, "tag")
        .drop("tag")
    )
    cell_sizes = members.groupBy("cell").count()
    oversized = store(
        cell_sizes.filter(col("count") > _SCREENED_BLOCKS * matching.block_rows)
    )

    max_edits = (
        f"floor({1 - matching.min_similarity}D * greatest(a.length, b.length) + 1e-6)"
    )
    predicates = [f"abs(a.length - b.length) <= {max_edits}"]
    for left, right in ("ab", "ba"):
        missing_bits = " + ".join(
            f"bit_count({left}.{column} & ~{right}.{column})"
            for column in _SKETCH_COLUMNS
        )
        predicates.append(f"coalesce({missing_bits}, 0) <= {SKETCH_GRAM} * {max_edits}")
    join_condition = expr(
        " AND ".join(["a.cell = b.cell", "a.digest <> b.digest", *predicates])
    )
    regular_members = members.join(oversized, "cell", "left_anti")
    prefiltered = regular_members.alias("a").join(
        regular_members.hint("merge").alias("b"), join_condition, "left_semi"
    )
    # A cell too large for pairwise prefiltering passes through and is split into blocks later.
    candidates = prefiltered.unionByName(members.join(oversized, "cell", "left_semi"))
    return store(candidates.select("cell", "digest"))


def _cluster_simhashes(
    max_bits: int, later_blocks: Sequence[list[int]], bucket: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return (component minimum, SimHash) arrays for hashes with a close match in this bucket."""
    values, counts = np.unique(bucket["simhash"].to_numpy(), return_counts=True)
    roots = np.arange(len(values))
    for block_mask in later_blocks[bucket["bucket"][0].as_py() % (1 << _TABLE_BITS)]:
        for left, right in _find_close_pairs(values, block_mask, max_bits):
            roots = find_component_roots(len(values), roots[left], roots[right])[roots]
    has_match = np.bincount(roots, counts)[roots] > 1
    return values[roots[has_match]], values[has_match]


def _find_close_pairs(
    values: np.ndarray, block_mask: int, max_bits: int
) -> Iterator[np.ndarray]:
    """Yield index pairs within `max_bits` by sorting on a block and scanning runs that share it."""
    order = np.argsort(values & block_mask)
    run_ids = np.cumsum(is_run_start(values[order] & block_mask))
    run_length = np.bincount(run_ids)[run_ids]
    for min_offset in range(1, run_length.max(), _NEIGHBOUR_BATCH_SIZE):
        rows = order[run_length > min_offset]
        bits, pairs = values[rows].view(np.uint64), []
        for offset in range(min_offset, min_offset + _NEIGHBOUR_BATCH_SIZE):
            (matches,) = (
                np.bitwise_count(bits[:-offset] ^ bits[offset:]) <= max_bits
            ).nonzero()
            if len(matches):
                pairs.append([matches, matches + offset])
        if pairs:
            yield rows[np.hstack(pairs)]


def _link_similar_lines(matching: LineMatching, tiles: pa.RecordBatch) -> np.ndarray:
    """Link similar lines within each tile and return each line's component root.

    Pairs already known to be connected skip the edit distance check. Early rounds check only a few
    candidates per line, which is enough to connect near-duplicates.
    """
    lines = [
        line.decode()
        for batch_lines in _iter_normalised_lines([tiles])
        for line in batch_lines
    ]
    tile, label, side = (tiles[name].to_numpy() for name in ("tile", "label", "side"))
    _, first_idx, inverse = np.unique(label, return_index=True, return_inverse=True)
    roots, candidates = first_idx[inverse], []
    for start, end in iter_runs(tile):
        if end - start == 2:
            candidates.append([(start + 1, start)])
            continue
        rows = slice(start, end)
        pair_mask = np.tril(
            (label[rows, None] != label[rows]) & (side[rows, None] != side[rows])
        )
        is_candidate = may_be_similar(lines[rows], matching.min_similarity, pair_mask)
        candidates.append(np.argwhere(is_candidate) + start)
    max_edits = max_edit_distances(
        np.array([len(line) for line in lines]), matching.min_similarity
    )
    pending = np.concatenate(candidates)
    for n_candidates in _TRIES:
        pending = pending[roots[pending[:, 0]] != roots[pending[:, 1]]]
        in_round = (
            np.arange(len(pending)) - np.searchsorted(pending[:, 0], pending[:, 0])
            < n_candidates
        )
        pairs = pending[in_round]
        pending = pending[~in_round]
        edges = pairs[pairs_within_edits(lines, *pairs.T, max_edits[pairs].max(axis=1))]
        roots = find_component_roots(len(lines), *roots[edges].T)[roots]
    return roots

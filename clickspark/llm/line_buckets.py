"""Bucket lines that share a blocking key, using one shuffle proportional to the text size.

Each line has dozens of keys, most of which match no other line. Keys are therefore shuffled as
packed arrays, one row per batch of lines and key-space partition (`part`). A line is identified by
a compact `tag`: its length and the low 32 bits of its digest. Two lines that share a key are a
candidate pair if their lengths and key positions are consistent with the key being an unedited
substring.

Hot keys (more than `crowd_rows` lines) skip this filter: all their lines are passed on for
comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from clickspark.llm.arrays import sorted_distinct, is_run_start
from clickspark.llm.cells import group_buckets_into_cells, map_groups
from clickspark.llm.line_keys import (
    ANYWHERE,
    PLACES,
    max_edit_distances,
    line_keys_with_positions,
)
from clickspark.sources.scratch import MaterializeFn

TAG_EXPR = "shiftleft(length, 32) | digest & 4294967295"

_FIELDS = {
    "key": np.uint32,
    "digest": np.uint32,
    "length": np.uint32,
    "place": np.uint8,
}
_PACK_SCHEMA = "part long, " + ", ".join(f"{name} binary" for name in _FIELDS)
# Approximate number of keys per packed batch and per key-space partition.
_PACKED_KEYS, _PART_KEYS = 1 << 19, 1 << 19
_MIN_PARTITIONS = 64
# Sentinel position marking a hot key, whose other lines may have been sent to other tasks.
_HOT_KEY_MARKER = ANYWHERE + 1

LineExtractor = Callable[[Iterable[pa.RecordBatch]], Iterable[list[bytes]]]


def compute_digests(lines: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each line."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, lines)), np.int64)


def find_key_cells(
    texts_df: DataFrame,
    lines_of: LineExtractor,
    n_keys: int,
    min_similarity: float,
    crowd_rows: int,
    store: MaterializeFn,
) -> DataFrame:
    """Return a (`cell`, `tag`) row for each line and each cell where it has a candidate match.

    `lines_of` extracts normalised lines from batches of texts. `n_keys` is only used to choose the
    number of key-space partitions.
    """
    n_parts = max(_MIN_PARTITIONS, n_keys // _PART_KEYS)
    packed_df = texts_df.mapInArrow(
        partial(_iter_key_packs, lines_of, min_similarity, crowd_rows, n_parts),
        _PACK_SCHEMA,
    )
    match_fn = partial(_match_packed_keys, min_similarity, crowd_rows, n_parts)
    matches_df = store(
        map_groups(packed_df, "part", match_fn, ["bucket", "node", "is_crowded"])
    )
    hot_cells_df = group_buckets_into_cells(matches_df.filter("is_crowded = 1"), store)
    return hot_cells_df.union(
        matches_df.filter("is_crowded = 0").drop("is_crowded")
    ).toDF("cell", "tag")


def _iter_key_packs(
    lines_of: LineExtractor,
    min_similarity: float,
    crowd_rows: int,
    n_parts: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, seen, n_keys = [], {b""}, 0
    for lines in lines_of(batches):
        if lines := [line for line in dict.fromkeys(lines) if line not in seen]:
            seen.update(lines)
            decoded = [line.decode() for line in lines]
            line_idx, keys, positions = line_keys_with_positions(
                decoded, min_similarity
            )
            lengths = np.array([len(line) for line in decoded], np.uint32)
            buffer.append(
                (
                    keys,
                    compute_digests(lines).astype(np.uint32)[line_idx],
                    lengths[line_idx],
                    positions,
                )
            )
            n_keys += len(keys)
        if n_keys >= _PACKED_KEYS:
            yield _pack_by_partition(
                *map(np.concatenate, zip(*buffer)), crowd_rows, n_parts
            )
            buffer, seen, n_keys = [], {b""}, 0
    if n_keys:
        yield _pack_by_partition(
            *map(np.concatenate, zip(*buffer)), crowd_rows, n_parts
        )


def _pack_by_partition(
    key: np.ndarray,
    digest: np.ndarray,
    length: np.ndarray,
    place: np.ndarray,
    crowd_rows: int,
    n_parts: int,
) -> pa.RecordBatch:
    """Pack keys into one row per partition.

    Keys that are already hot in this batch are salted: only one line stays in the usual partition.
    """
    sorted_keys = np.sort(key)
    hot_keys = sorted_keys[crowd_rows:][
        sorted_keys[crowd_rows:] == sorted_keys[:-crowd_rows]
    ]
    hot_rows = np.flatnonzero(np.isin(key, sorted_distinct(hot_keys)))
    hot_rows = hot_rows[np.argsort(key[hot_rows], kind="stable")]
    key_quotient, partition = np.divmod(key, n_parts)
    partition[hot_rows[~is_run_start(key[hot_rows])]] += n_parts * (
        1 + int(np.bitwise_xor.reduce(digest))
    )
    place[hot_rows] = _HOT_KEY_MARKER
    # Sort by length within each partition, since runs of equal lengths compress very well.
    order = np.lexsort(
        (
            length.astype(np.uint16),
            partition.astype(np.min_scalar_type(partition.max())),
        )
    )
    starts = np.flatnonzero(is_run_start(partition[order]))
    columns = {"part": partition[order[starts]]}
    for (name, dtype), values in zip(
        _FIELDS.items(), (key_quotient, digest, length, place)
    ):
        chunks = np.split(values.astype(dtype)[order], starts[1:])
        columns[name] = [chunk.tobytes() for chunk in chunks]
    return pa.record_batch(columns)


def _match_packed_keys(
    min_similarity: float, crowd_rows: int, n_parts: int, packs: pa.RecordBatch
) -> np.ndarray:
    """Bucket candidate matches by their group's minimum tag, and hot-key lines by their key."""
    key, digest, length, position = (
        np.frombuffer(b"".join(packs[name].to_pylist()), dtype)
        for name, dtype in _FIELDS.items()
    )
    rows = np.argsort(key)
    is_new_key = is_run_start(key[rows])
    rows = rows[
        ~(is_new_key & np.roll(is_new_key, -1)) | (position[rows] == _HOT_KEY_MARKER)
    ]
    key = key[rows].astype(np.int64) * n_parts + packs["part"][0].as_py() % n_parts
    tag, position = length[rows].astype(np.int64) << 32 | digest[rows], position[rows]
    rows = np.lexsort((~position, tag, key))
    rows = rows[is_run_start(key[rows]) | is_run_start(tag[rows])]
    key, tag, position = key[rows], tag[rows], position[rows]

    bucket = np.cumsum(is_run_start(key)) - 1
    is_hot = (
        np.bincount(bucket, 1 + crowd_rows * (position == _HOT_KEY_MARKER)) > crowd_rows
    )[bucket]
    hot_members = key[is_hot], tag[is_hot], np.ones_like(key[is_hot])
    group_tags, tags = _find_candidate_matches(
        *(values[~is_hot] for values in (key, tag, position)), min_similarity
    )
    return np.hstack([hot_members, (group_tags, tags, np.zeros_like(tags))])


def _find_candidate_matches(
    key: np.ndarray, tag: np.ndarray, place: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group tag and line tag of each line that has a candidate match.

    Input must be sorted by key and tag. Candidate pairs with overlapping row ranges form a group,
    identified by the tag of its first line.
    """
    length = tag >> 32
    max_edits = max_edit_distances(length, min_similarity)
    char_offset = place * length / PLACES
    shorter = np.arange(len(key))
    last_match = np.arange(len(key))
    has_match, step = np.zeros(len(key), bool), 1
    while len(shorter := shorter[shorter + step < len(key)]):
        longer = shorter + step
        length_diff = length[longer] - length[shorter]
        is_candidate = (key[longer] == key[shorter]) & (
            length_diff <= max_edits[longer]
        )
        shorter = shorter[is_candidate]
        longer = longer[is_candidate]
        length_diff = length_diff[is_candidate]
        # Lower bound on the edits needed to align both the key positions and the line ends.
        min_edits = abs(2 * (char_offset[longer] - char_offset[shorter]) - length_diff)
        is_candidate = min_edits <= max_edits[longer] + 2 * length[longer] / PLACES
        is_candidate |= (place[shorter] == ANYWHERE) | (place[longer] == ANYWHERE)
        has_match[shorter[is_candidate]] = has_match[longer[is_candidate]] = True
        last_match[shorter[is_candidate]], step = longer[is_candidate], step + 1
    rows = np.flatnonzero(has_match)
    is_group_start = rows > np.append(-1, np.maximum.accumulate(last_match[rows]))[:-1]
    return tag[np.maximum.accumulate(rows * is_group_start)], tag[rows]

"""NumPy and Arrow building blocks for work inside tasks."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for chaining hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The arrays derived from this much text still fit a processor cache.
_CACHED_BYTES = 1 << 18
_MATRIX_CELLS = 1 << 22


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, by the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def random_bits(count: int, seed: int) -> np.ndarray:
    """Unsigned 64-bit values that are the same on every machine and NumPy version."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * HASH_MULTIPLIER + seed)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each stretch of equal values."""
    return itertools.pairwise(
        [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, ascending."""
    values = np.sort(values)
    return values[is_run_start(values)]


def find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """The positions of all values that occur more than once, ordered by value."""
    order = np.argsort(values)
    is_new = is_run_start(values[order])
    return order[~(is_new & np.roll(is_new, -1))]


def count_pairwise_overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many elements each two sets share, for sets laid end to end. Ignore the diagonal.

    This is the product of an incidence matrix with itself, built some columns at a time.
    """
    shared = find_duplicate_indices(elements)
    row = np.repeat(np.arange(len(sizes)), sizes)[shared]
    column = np.cumsum(is_run_start(elements[shared])) - 1
    width = max(1, _MATRIX_CELLS // len(sizes))
    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in iter_runs(column // width):
        columns = column[start:end] - column[start]
        incidence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        incidence[row[start:end], columns] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = _CACHED_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most `max_bytes` of the column, plus one whole row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        for start, end in iter_runs(lengths_to_offsets(sizes)[:-1] // max_bytes):
            yield batch.slice(start, end - start)

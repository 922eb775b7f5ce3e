"""Blocking keys for finding similar lines, and exact bounds for pruning dissimilar pairs.

The keying scheme for a pair depends on the length of the longer line, so a line near a length
boundary gets keys from both schemes. The shortest lines are keyed by their deletion variants, which
finds every similar pair. Longer lines are keyed by winnowed n-grams (Schleimer, Wilkerson and
Aiken, 2003): they are guaranteed to share a key if `ngram_size + window_size - 1` consecutive
characters are unedited, and may share one if at least `ngram_size` are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from clickspark.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    mix64,
    is_run_start,
)

SKETCH_WORDS, SKETCH_GRAM = 4, 3
# Key positions are scaled from 0 (line start) to `PLACES` (line end), or `ANYWHERE` if not unique.
PLACES, ANYWHERE = 253, 254

# Each entry is (exclusive upper bound on line length, n-gram size, n-grams per window).
_WINNOWING_PARAMS = (
    (40, 8, 1),
    (80, 11, 3),
    (160, 14, 7),
    (320, 18, 13),
    (640, 20, 25),
    (np.inf, 22, 41),
)
_SHORT_CHARS, _SHORT_EDITS = 20, 2
_FILTER_NGRAM_SIZES = 4, 5
_COMPARED_WORDS = 1 << 15
_PADDING = "\0\0"
_KEY_BITS = 40
_KEY_MASK = (1 << _KEY_BITS) - 1
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


def max_edit_distances(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance between similar lines, given the longer line's length."""
    return np.round((1 - min_similarity) * lengths, 6).astype(np.int64)


def line_keys(lines: list[str], min_similarity: float) -> pa.ListArray:
    """Return the distinct blocking keys of each normalised line."""
    line_idx, keys, _ = line_keys_with_positions(lines, min_similarity)
    offsets = np.searchsorted(line_idx, np.arange(len(lines) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), keys)


def line_keys_with_positions(
    lines: list[str], min_similarity: float
) -> tuple[np.ndarray, ...]:
    """Return the line index, key and relative position for each distinct key of each line."""
    lengths = np.array([len(line) for line in lines])
    max_edits = max_edit_distances(np.arange(_SHORT_CHARS), min_similarity)
    min_length = int((max_edits <= _SHORT_EDITS).sum())
    key_chunks = []
    for i in np.flatnonzero(lengths < min_length).tolist():
        variants = _deletion_variants(lines[i], max_edits[lengths[i]])
        keys = np.fromiter(
            (xxhash.xxh3_64_intdigest(variant.encode()) for variant in variants),
            np.uint64,
        )
        key_chunks.append(
            (keys & _KEY_MASK | i << _KEY_BITS, np.full(len(keys), ANYWHERE))
        )
    for length_limit, ngram_size, window_size in _WINNOWING_PARAMS:
        min_match_length = min_length - int(round((1 - min_similarity) * min_length, 6))
        selected, min_length = (
            np.flatnonzero((lengths >= min_match_length) & (lengths < length_limit)),
            length_limit,
        )
        if len(selected):
            line_idx, keys, starts = _winnow(
                [lines[i] for i in selected], ngram_size, window_size
            )
            keys = keys & _KEY_MASK | selected[line_idx].astype(np.uint64) << _KEY_BITS
            key_chunks.append((keys, starts * PLACES // lengths[selected[line_idx]]))
    keys, positions = map(np.concatenate, zip(*key_chunks))
    order = np.argsort(keys)
    is_new_key = is_run_start(keys[order])
    positions = np.where(np.roll(is_new_key, -1), positions[order], ANYWHERE)[
        is_new_key
    ]
    keys = keys[order[is_new_key]].view(np.int64)
    return keys >> _KEY_BITS, keys & _KEY_MASK, positions.astype(np.uint8)


def compute_sketches(
    lines: list[str], ngram_size: int = SKETCH_GRAM, n_words: int = SKETCH_WORDS
) -> np.ndarray:
    """Return a bitset of hashed n-grams per line. One edit clears at most `ngram_size` bits."""
    line_idx, hashes = _hash_ngrams(lines, ngram_size)
    is_within_line = line_idx[: len(hashes)] == line_idx[ngram_size - 1 :]
    ngrams = np.sort(
        (line_idx[: len(hashes)] << 32 | (hashes >> 32).view(np.int64))[is_within_line]
    )
    # Number the repeats of an n-gram within its line so that each occurrence counts separately.
    occurrence = np.arange(len(ngrams))
    occurrence -= np.maximum.accumulate(occurrence * is_run_start(ngrams))
    hashes = ngrams + occurrence * int(HASH_MULTIPLIER >> 32) & 0xFFFFFFFF
    n_bits = 64 * n_words
    bits = np.zeros(len(lines) * n_bits, bool)
    bits[(ngrams >> 32) * n_bits + (hashes * n_bits >> 32)] = True
    return np.packbits(bits).view(np.int64).reshape(len(lines), n_words)


def may_be_similar(
    lines: list[str], min_similarity: float, pair_mask: np.ndarray | bool = True
) -> np.ndarray:
    """Return a boolean matrix of candidate pairs, restricted to `pair_mask`.

    A pair in the mask is False only if its lengths or n-grams prove the lines dissimilar.
    """
    lengths = np.array([len(line) for line in lines])
    max_edits = max_edit_distances(lengths, min_similarity)
    is_length_compatible = (lengths - max_edits)[:, None] <= lengths
    is_candidate = is_length_compatible & is_length_compatible.T & pair_mask
    for ngram_size in _FILTER_NGRAM_SIZES:
        left, right = np.nonzero(is_candidate)
        has_candidate = is_candidate.any(axis=0) | is_candidate.any(axis=1)
        candidate_idx, sketch_row = (
            np.flatnonzero(has_candidate),
            np.cumsum(has_candidate) - 1,
        )
        # With few pairs left, aligning them directly is cheaper than sketching their lines.
        if len(left) <= len(candidate_idx):
            break
        n_words = min(int(lengths[candidate_idx].mean()) // 2 + 1, _COMPARED_WORDS)
        sketches = compute_sketches(
            [lines[i] for i in candidate_idx], ngram_size, n_words
        ).view(np.uint64)
        bit_counts = np.bitwise_count(sketches).sum(axis=1, dtype=int)
        step = _COMPARED_WORDS // n_words
        left_rows = sketch_row[left]
        right_rows = sketch_row[right]
        n_shared = np.empty(len(left), np.uint32)
        for start in range(0, len(left), step):
            overlap = sketches.take(left_rows[start : start + step], 0) & sketches.take(
                right_rows[start : start + step], 0
            )
            n_shared[start : start + step] = np.bitwise_count(overlap).sum(
                axis=1, dtype=np.uint32
            )
        n_unshared = (
            np.maximum(bit_counts[left_rows], bit_counts[right_rows]) - n_shared
        )
        is_candidate[left, right] = n_unshared <= ngram_size * np.maximum(
            max_edits[left], max_edits[right]
        )
    return is_candidate


def _deletion_variants(line: str, n_deletions: int) -> set[str]:
    variants = {line}
    for _ in range(n_deletions):
        variants |= {
            variant[:i] + variant[i + 1 :]
            for variant in variants
            for i in range(len(variant))
        }
    return variants


def _hash_ngrams(lines: list[str], ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the padded lines and return each character's line index and each n-gram hash."""
    text = _PADDING + (2 * _PADDING).join(lines) + _PADDING
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        code_points * np.full(len(code_points), HASH_MULTIPLIER).cumprod(),
        out=prefix_sums[1:],
    )
    hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    line_idx = np.repeat(
        np.arange(len(lines)), [len(line) + 2 * len(_PADDING) for line in lines]
    )
    return line_idx, mix64(
        hashes * np.full(len(hashes), _HASH_MULTIPLIER_INVERSE).cumprod() + ngram_size
    )


def _winnow(
    lines: list[str], ngram_size: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the line index, hash and start offset of the minimum-hash n-grams of the windows."""
    line_idx, hashes = _hash_ngrams(lines, ngram_size)
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window_size - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    minima = minima[line_idx[: len(minima)] == line_idx[ngram_size + window_size - 2 :]]
    selected = minima[is_run_start(minima)].view(np.int64) & 0xFFFFFFFF
    starts = (
        selected
        - lengths_to_offsets([len(line) + 2 * len(_PADDING) for line in lines])[
            line_idx[selected]
        ]
    )
    return line_idx[selected], hashes[selected], np.maximum(starts - len(_PADDING), 0)

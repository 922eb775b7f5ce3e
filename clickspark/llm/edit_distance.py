"""Check whether two strings are within a given Levenshtein distance.

Bit vectors use the usual notation for Myers's algorithm: `vp`/`vn` and `hp`/`hn` mark positive and
negative vertical and horizontal deltas in the dynamic programming (DP) table, and `d0` marks zero
diagonal deltas.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator

import numpy as np

# The full DP table takes quadratic time, so only a diagonal band is computed above this length.
FULL_TABLE_CHARS = 16_384
_STRIP_CHARS = 2048
# Maximum string length and batch size for vectorised alignment. It only pays off from a minimum
# number of pairs, which grows by one for every `_CHARS_PER_PAIR` characters.
_JOINT_CHARS, _JOINT_PAIRS = 2048, 2048
_FEWEST_PAIRS, _CHARS_PER_PAIR = 20, 16
# The cost of a step barely depends on batch size, so include pairs up to this many times shorter.
_BATCH_RATIO = 3
_MAX_POSITIONS = 1 << 22
_QUICK_CHARS = 32
_ANCHOR_CHARS = 12
_MISFIT_CHARS = 3


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between the strings is at most `max_edits`.

    The result is exact at any length. A lower bound quickly rejects unrelated strings, and an upper
    bound summed over aligned segments accepts scattered edits. Remaining pairs are fully aligned.
    """

    def upper_bound_passes(segment_chars: int) -> bool:
        edits = itertools.starmap(
            edit_distance, _split_differing_segments(left, right, segment_chars)
        )
        return all(total <= max_edits for total in itertools.accumulate(edits))

    if abs(len(left) - len(right)) > max_edits or _has_too_many_unmatched_segments(
        left, right, max_edits
    ):
        return False
    if any(map(upper_bound_passes, (_QUICK_CHARS, FULL_TABLE_CHARS))):
        return True
    return min(len(left), len(right)) > FULL_TABLE_CHARS and _within_band(
        left, right, max_edits
    )


def pairs_within_edits(
    strings: list[str], left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Evaluate `within_edits` for many pairs, given as indices into `strings`."""
    lengths = np.array([len(string) for string in strings])
    longer, shorter = np.where(
        lengths[left] < lengths[right], (right, left), (left, right)
    )
    order = np.argsort(lengths[longer])
    results = np.zeros(len(left), bool)
    widths, end = lengths[longer[order]], len(order)
    while end:
        start = np.searchsorted(widths, widths[end - 1] // _BATCH_RATIO)
        break_even_chars = (end - start - _FEWEST_PAIRS) * _CHARS_PER_PAIR
        if widths[end - 1] <= min(_JOINT_CHARS, break_even_chars):
            pairs = order[max(start, end - _JOINT_PAIRS) : end]
            results[pairs] = _within_band_vectorised(
                strings, longer[pairs], shorter[pairs], max_edits[pairs]
            )
            end -= len(pairs)
        else:
            pair, end = order[end - 1], end - 1
            longer_str = strings[longer[pair]]
            shorter_str = strings[shorter[pair]]
            results[pair] = within_edits(longer_str, shorter_str, int(max_edits[pair]))
    return results


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with Myers's bit-vector algorithm on unbounded integers."""
    pattern, text = sorted((left, right), key=len)
    if not pattern:
        return len(text)
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    vp, vn = _advance_column(full_mask, 0, text, char_masks, full_mask)
    return len(text) + vp.bit_count() - vn.bit_count()


def _advance_column(
    vp: int, vn: int, text: str, char_masks: dict[str, int], full_mask: int
) -> tuple[int, int]:
    """Advance the DP column over `text` and return its +1 and -1 vertical delta bit vectors."""
    for char in text:
        matches = char_masks.get(char, 0) | vn
        d0 = (((matches & vp) + vp) ^ vp) | matches
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return vp, vn


def _within_band_vectorised(
    strings: list[str], longer: np.ndarray, shorter: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Run a vectorised `_within_band` with one array element per pair, in strips of 64 rows."""
    used_ids, inverse = np.unique([longer, shorter], return_inverse=True)
    strings, (longer, shorter) = [
        strings[index] for index in used_ids
    ], inverse.reshape(2, -1)
    lengths = np.array([len(string) for string in strings])
    width = max(1, *map(len, strings))
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    in_alphabet = np.zeros(codes.max(initial=0) + 1, bool)
    in_alphabet[0] = in_alphabet[codes] = True
    ranks = np.cumsum(in_alphabet) - 1
    n_symbols = int(ranks[-1]) + 1
    if len(strings) * n_symbols > _MAX_POSITIONS:
        halves = zip(
            *(np.array_split(array, 2) for array in (longer, shorter, max_edits))
        )
        return np.concatenate(
            [_within_band_vectorised(strings, *half) for half in halves]
        )
    symbols = ranks.astype(np.min_scalar_type(n_symbols))[codes]
    codes = np.zeros((len(strings), width), symbols.dtype)
    codes[np.arange(width) < lengths[:, None]] = symbols
    offsets = np.arange(len(strings)) * n_symbols
    deltas = np.ones((len(longer), width), np.int8)
    active = np.arange(len(longer))
    results = np.zeros(len(longer), bool)
    top = 0
    while len(active):
        pattern_ids = longer[active]
        text_ids = shorter[active]
        char_masks = np.zeros(len(strings) * n_symbols, np.uint64)
        for bit, row in enumerate(
            codes[pattern_ids, top : top + 64].T.copy() + offsets[pattern_ids]
        ):
            char_masks[row] |= 1 << bit
        length_diff = lengths[pattern_ids] - lengths[text_ids]
        bottom = np.minimum(lengths[pattern_ids], top + 64)
        slack = (max_edits[active] - length_diff).clip(0) // 2
        band = slice(max(0, top - (length_diff + slack).max()), (bottom + slack).max())
        text = codes[text_ids, band].T.copy() + offsets[pattern_ids]
        top_deltas = deltas[active, band].T.copy()
        deltas[active, band] = _compute_strip_deltas(
            top_deltas, char_masks.take(text), (bottom - top - 1).clip(0)
        ).T
        prefix_deltas = deltas[active, : top + 64]
        prefix_deltas *= (
            np.arange(prefix_deltas.shape[1]) < (bottom - length_diff)[:, None]
        )
        results[active] = (
            bottom + prefix_deltas.sum(axis=1, dtype=np.int16) <= max_edits[active]
        )
        active = active[results[active] & (bottom < lengths[pattern_ids])]
        top = top + 64
    return results


def _compute_strip_deltas(
    top_deltas: np.ndarray, match_masks: np.ndarray, last_row: np.ndarray
) -> np.ndarray:
    """Propagate horizontal deltas from the row above a strip to its last row, by column and pair."""
    hp_carries = (top_deltas > 0).astype(np.uint64)
    hn_carries = (top_deltas < 0).astype(np.uint64)
    last_bit = 1 << last_row.astype(np.uint64)
    vp = ~np.zeros_like(last_bit)
    vn = np.zeros_like(last_bit)
    for matches, hp_carry, hn_carry in zip(match_masks, hp_carries, hn_carries):
        matches |= vn
        matches_with_carry = matches | hn_carry
        d0 = (((matches_with_carry & vp) + vp) ^ vp) | matches_with_carry
        hp, hn = vn | ~(d0 | vp), vp & d0
        hp_shifted = hp + hp | hp_carry
        vp = hn + hn | hn_carry | ~(matches | hp_shifted)
        vn = hp_shifted & matches
        np.bitwise_and(hp, last_bit, hp_carry)
        np.bitwise_and(hn, last_bit, hn_carry)
    return hp_carries.astype(bool).view(np.int8) - hn_carries.astype(bool)


def _has_too_many_unmatched_segments(left: str, right: str, max_edits: int) -> bool:
    """Return whether over `max_edits` segments have no match in the band. Each costs an edit."""
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    slack = (max_edits - length_diff) // 2
    start = 0
    search_start = 0
    end = _MISFIT_CHARS
    while end <= len(longer) and max_edits >= 0:
        if shorter.find(longer[start:end], search_start, end + slack) >= 0:
            end += 1 + (end - start) // 8
        else:
            start = end
            search_start = max(0, end - length_diff - slack)
            end = end + _MISFIT_CHARS
            max_edits = max_edits - 1
    return max_edits < 0


def _within_band(left: str, right: str, max_edits: int) -> bool:
    """Check the distance in strips, using only diagonals that `max_edits` reach (Ukkonen, 1985)."""
    text, pattern = sorted(_strip_common_affixes(left, right), key=len)
    codes = np.fromiter(map(ord, pattern), np.uint32)
    length_diff = len(pattern) - len(text)
    slack = (max_edits - length_diff) // 2
    top = bottom = top_distance = vp = vn = 0

    def distance_at(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(text), _STRIP_CHARS):
        strip = text[start : start + _STRIP_CHARS]
        diagonal = start + len(strip) + length_diff
        next_top = max(0, start - slack)
        next_bottom = min(len(pattern), diagonal + slack)
        vp |= (1 << next_bottom - top) - (1 << bottom - top)
        top_distance = distance_at(next_top) + len(strip)
        vp, vn, top, bottom = (
            vp >> next_top - top,
            vn >> next_top - top,
            next_top,
            next_bottom,
        )
        char_masks = {
            char: _to_bitmask(codes[top:bottom] == ord(char)) for char in set(strip)
        }
        vp, vn = _advance_column(vp, vn, strip, char_masks, (1 << bottom - top) - 1)
        # Exit early: distances never decrease along the diagonal that ends in the final DP cell.
        if distance_at(diagonal) > max_edits:
            return False
    return True


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _split_differing_segments(
    left: str, right: str, segment_chars: int
) -> Iterator[tuple[str, str]]:
    """Yield differing segment pairs, split recursively until one side fits in `segment_chars`."""
    left, right = _strip_common_affixes(left, right)
    if min(len(left), len(right)) <= segment_chars:
        yield left, right
    else:
        left_pos, right_pos = _find_split_points(left, right)
        yield from _split_differing_segments(
            left[:left_pos], right[:right_pos], segment_chars
        )
        yield from _split_differing_segments(
            left[left_pos:], right[right_pos:], segment_chars
        )


def _find_split_points(left: str, right: str) -> tuple[int, int]:
    """Return the positions of a shared anchor substring, falling back to the midpoints."""
    for left_pos in (len(left) // 2, len(left) // 3):
        anchor, expected = left[left_pos : left_pos + _ANCHOR_CHARS], left_pos * len(
            right
        ) // len(left)
        nearest = {
            right.find(anchor, expected),
            right.rfind(anchor, 0, expected + len(anchor)),
        }
        if matches := nearest - {-1}:
            return left_pos, min(
                matches, key=lambda right_pos: abs(right_pos - expected)
            )
    return len(left) // 2, len(right) // 2


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _common_prefix_length(left: str, right: str) -> int:
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect.bisect_left(lengths, True, key=lambda n: left[:n] != right[:n])

"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from clickspark.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Longer words are hashed individually to limit the number of vectorised passes.
_LONG_WORD_BYTES = 32


def sliding_uint64_view(raw: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(raw), "<u8", raw + bytes(7), strides=1)


class Words:
    """A batch of UTF-8 texts split into words on ASCII whitespace. Null texts have no words.

    `data` holds all texts, each followed by a newline. Word i is `data[starts[i]:ends[i]]` and
    belongs to text `owner[i]`; text t contains the words in `[bounds[t], bounds[t + 1])`.
    """

    def __init__(self, texts: pa.BinaryArray, lower_ascii: bool = False) -> None:
        self.texts: list[bytes] = [text or b"" for text in texts.to_pylist()]
        raw = b"\n".join(self.texts) + b"\n"
        self._raw = raw.lower() if lower_ascii else raw
        self.data = np.frombuffer(self._raw, np.uint8)
        self.text_bounds = lengths_to_offsets([len(text) + 1 for text in self.texts])
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        word_boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(self.texts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.owner] - np.arange(len(self.owner))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = sliding_uint64_view(self._raw)
        lengths = self.ends - self.starts
        first_chunks = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(mix64(first_chunks) + lengths.astype(np.uint64))
        active_idx = np.arange(len(lengths))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active_idx = active_idx[lengths[active_idx] > offset]
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[active_idx] - offset, 8)]
            hashes[active_idx] = mix64(
                hashes[active_idx] ^ (chunks[self.starts[active_idx] + offset] & mask)
            )
        for i in active_idx[lengths[active_idx] > _LONG_WORD_BYTES]:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._raw[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
        ngram_hashes = hashes.copy()
        remaining = self.remaining()
        for offset in range(1, width):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
        return mix64(ngram_hashes)
